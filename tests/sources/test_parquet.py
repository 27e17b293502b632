from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import plan_of
from tests.support.tables import POST_TYPES, post, write_parquet_file
from topicloom import schemas
from topicloom.sources import parquet


def test_glob_reads_matching_files_and_folders(spark, at):
    for post_id, path in enumerate(
        ["Posts/a.parquet", "Posts/more/b.parquet", "Other/c.parquet"]
    ):
        write_parquet_file(at(path), [post(post_id)], schemas.POSTS)
    assert collect_sorted_rows(
        parquet.read_parquet(spark, at("Posts/*"), schemas.POSTS), "id"
    ) == [(0,), (1,)]


def test_posts_are_read_recursively(spark, at):
    for post_id, path in enumerate(
        ["a", "2024/b", "2024/03/c", "day=03-01/d", "_temporary/e"]
    ):
        write_parquet_file(
            at("posts", f"{path}.parquet"), [post(post_id)], schemas.POSTS
        )
    posts_df = parquet.read_posts(spark, at("posts"))
    assert (posts_df.schema, collect_sorted_rows(posts_df, "id")) == (
        schemas.POSTS,
        [(0,), (1,), (2,), (3,)],
    )


def test_reads_schema_column_from_partition_path(spark, at):
    write_parquet_file(
        at("PostTypeId=2", "a.parquet"), [{"id": 1}], StructType.fromDDL("id bigint")
    )
    assert collect_sorted_rows(parquet.read_posts(spark, at()), "id", "posttypeid") == [
        (1, 2)
    ]


def test_matches_columns_by_name_and_widens_int_ids(spark, at):
    source_schema = StructType.fromDDL(
        "Body string, PostTypeId int, id int, Extra string"
    )
    write_parquet_file(
        at("Posts", "a.parquet"),
        [{"Body": "", "PostTypeId": 1, "id": 7}],
        source_schema,
    )
    landed_df = parquet.read_posts(spark, at(), schemas.LANDED_POSTS)
    assert landed_df.schema == schemas.LANDED_POSTS
    assert collect_sorted_rows(landed_df, "id", "posttypeid", "body", "tags") == [
        (7, 1, "", None)
    ]


def test_writes_snappy_regardless_of_session_codec(spark, configure, at):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    parquet.write_parquet(spark.range(1, numPartitions=1), at("table"))
    (file,) = Path(at("table")).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, monkeypatch, at):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = write_parquet_file(at("types.parquet"), POST_TYPES, schemas.POST_TYPES)
    under_limit_df = spark.range(3).join(
        parquet.read_lookup(spark, path, schemas.POST_TYPES), "id"
    )
    monkeypatch.setattr(parquet, "MAX_BROADCAST_BYTES", 10)
    over_limit_df = spark.range(3).join(
        parquet.read_lookup(spark, path, schemas.POST_TYPES), "id"
    )
    assert "Broadcast" in plan_of(under_limit_df)
    assert "Broadcast" not in plan_of(over_limit_df)
    assert (
        collect_sorted_rows(under_limit_df)
        == collect_sorted_rows(over_limit_df)
        == [(1, "Question"), (2, "Answer")]
    )
