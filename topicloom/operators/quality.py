"""Data quality checks for landed and staged data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from topicloom.operators.changes import first_deliveries
from topicloom.operators.distribution import find_hot_keys, salted_join
from topicloom.operators.posts import deduplicate_posts
from topicloom.sources.landing import FILE_SUFFIX, POSTS_FOLDER

# Maps each foreign key column in posts to the table it references.
FOREIGN_KEYS = {
    "posttypeid": "posttypes",
    "owneruserid": "users",
    "lasteditoruserid": "users",
    "parentid": "posts",
    "acceptedanswerid": "posts",
}

# A row is late if it is delivered more than this many days after it was last modified.
MAX_DELAY_DAYS = 1

_DIGEST_LENGTH = 64


def find_foreign_key_violations(
    posts: DataFrame, post_types: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``id, link, missing_id`` for each foreign key in posts that references a missing row.

    All foreign keys are checked in a single join, with hot keys salted to mitigate skew.
    """
    referenced_tables = {
        "posttypes": post_types,
        "users": users,
        "posts": deduplicate_posts(posts),
    }
    join_keys = ["table", "missing_id"]
    primary_keys = [
        df.select(F.lit(name), "id").toDF(*join_keys)
        for name, df in referenced_tables.items()
    ]
    is_hot_key = find_hot_keys(_unpivot_foreign_keys(posts), "missing_id")
    foreign_keys = _unpivot_foreign_keys(deduplicate_posts(posts, *FOREIGN_KEYS))
    violations = salted_join(
        foreign_keys,
        reduce(DataFrame.union, primary_keys),
        join_keys,
        is_hot_key,
        "anti",
    )
    return violations.select("id", "link", "missing_id")


def audit_landing(deliveries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count rows, posts, new posts and late-arriving rows per landed file.

    ``copied`` indicates whether the copy job picks up the file.
    """
    delay_days = F.datediff(
        F.to_date("delivered_at"), F.coalesce("lasteditdate", "creationdate")
    )
    per_post = deliveries.groupBy("file_path", "id").agg(
        F.count("*").alias("rows"),
        F.count_if(delay_days > MAX_DELAY_DAYS).alias("late_rows"),
        F.min("delivered_at").alias("first_delivered_at"),
    )
    new_posts = first_deliveries(deliveries, snapshot).withColumn("is_new", F.lit(True))
    path = F.col("file_path")
    is_copied = path.startswith(f"{POSTS_FOLDER}/") & path.endswith(FILE_SUFFIX)
    return (
        per_post.join(new_posts, ["id", "first_delivered_at"], "left")
        .groupBy(path, is_copied.alias("copied"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("post_count"),
            F.count("is_new").alias("new_posts"),
            F.sum("late_rows").alias("late_rows"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the given tables.

    All columns are unpivoted into a single two-stage aggregation, so each table is scanned once.
    """
    group_keys = ["table_name", "column_name"]
    value, row_count = F.col("value"), F.col("rows")
    unpivoted = reduce(
        DataFrame.union, [_unpivot_table(name, table) for name, table in tables.items()]
    )
    return (
        unpivoted.groupBy(*group_keys, value)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def _unpivot_foreign_keys(posts: DataFrame) -> DataFrame:
    """Return one row per non-null foreign key (``link``), with the referenced ``table`` and id."""
    table_by_fk = F.create_map(
        *[F.lit(name) for entry in FOREIGN_KEYS.items() for name in entry]
    )
    return (
        posts.unpivot("id", list(FOREIGN_KEYS), "link", "missing_id")
        .filter(F.col("missing_id").isNotNull())
        .withColumn("table", table_by_fk[F.col("link")])
    )


def _unpivot_table(table_name: str, table: DataFrame) -> DataFrame:
    """Unpivot a table to one row per value.

    Each column also gets a null placeholder with a count of 0, so empty tables are still profiled.
    """
    column_names = F.lit(table.columns)
    values = F.array(*[_to_comparison_key(field) for field in table.schema])
    unpivoted = table.select(
        F.lit(table_name), F.explode(F.map_from_arrays(column_names, values)), F.lit(1)
    )
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        F.lit(table_name), F.explode(column_names), F.lit(None), F.lit(0)
    )
    return unpivoted.union(placeholders).toDF(
        "table_name", "column_name", "value", "rows"
    )


def _to_comparison_key(field: StructField) -> Column:
    """Build a short string key that preserves equality. Long strings are hashed with SHA-256."""
    value = F.col(field.name)
    if field.dataType == StringType():
        return F.when(
            F.octet_length(value) >= _DIGEST_LENGTH, F.sha2(value, 256)
        ).otherwise(value)
    if isinstance(field.dataType, FractionalType):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0).cast("string")
    return value.cast("string")
