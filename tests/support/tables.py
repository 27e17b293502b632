"""Helpers for building test rows and writing them as tables without a Spark job."""

from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from topicloom import schemas

QUESTION, ANSWER = 1, 2

POST_TYPES = [
    {"id": QUESTION, "type": "Question"},
    {"id": ANSWER, "type": "Answer"},
    {"id": 3, "type": "question"},
    {"id": 4, "type": "Question"},
    {"id": 5, "type": None},
    {"id": 6, "type": 'Poll, "open"'},
    {"id": 7, "type": ""},
]

STOP_WORDS = ("the", "a", "is", "And")

_LEGACY_TYPES = {
    **{
        field.name: field.dataType
        for field in schemas.POSTS
        if field.name != "favoritecount"
    },
    "creationdate": TimestampNTZType(),
    "lasteditdate": StringType(),
    "score": StringType(),
    "answercount": StringType(),
    "commentcount": DoubleType(),
    "viewcount": LongType(),
    "isclosed": BooleanType(),
}

SCHEMAS = {
    "posts": schemas.POSTS,
    "daily_posts": schemas.DELIVERIES,
    "legacy_posts": StructType(
        [StructField(*field) for field in sorted(_LEGACY_TYPES.items())]
    ),
    "users": schemas.USERS,
    "user_export": schemas.TEXT_RECORDS,
    "posttypes": schemas.POST_TYPES,
    "stop_words": schemas.STOP_WORDS,
}


def day(day_of_month):
    """Return the given day of March 2024 as a date."""
    return date(2024, 3, day_of_month)


def post(post_id, body="<p>text</p>", tags="<a>", **columns):
    """Build a post row, a question unless ``columns`` overrides it. Omitted columns are null."""
    defaults = {"posttypeid": QUESTION, "creationdate": day(1)}
    return {"id": post_id, "body": body, "tags": tags, **defaults, **columns}


def make_delivery(row_id, state, on=2, file_path=None):
    """Build a delivery row for the post record ``state``, landed on day ``on`` of March 2024."""
    return {
        "row_id": row_id,
        "delivered_at": datetime(2024, 3, on, 23, 30),
        "file_path": file_path or f"Posts/{on}.parquet",
        **state,
    }


def write_parquet_file(path, rows, schema):
    """Write one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all tables to ``folder``. Each defaults to empty, except post types and stop words."""
    lookups = {
        "posttypes": POST_TYPES,
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            Path(folder) / f"{name}.parquet", (lookups | tables).get(name, []), schema
        )
    return str(folder)


def write_landing_files(folder, deliveries):
    """Write delivery rows to Parquet files under ``folder``, grouped by ``file_path``."""
    for path in {row["file_path"] for row in deliveries}:
        rows = [row for row in deliveries if row["file_path"] == path]
        write_parquet_file(Path(folder) / path, rows, schemas.LANDED_POSTS)
    return str(folder)


def read_table(folder, name):
    """Read a table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def create_df(spark, rows, schema=schemas.POSTS):
    """Create a DataFrame from a list of dictionaries."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_examples_df(spark, rows):
    """Aggregate ``(id, text, tag)`` rows into a DataFrame of training examples."""
    labels = defaultdict(list)
    for (post_id, text, tag), copies in Counter(rows).items():
        labels[post_id, text].append({"tag": tag, "copies": copies})
    schema_ddl = (
        "id bigint, text string, labels array<struct<tag: string, copies: bigint>>"
    )
    questions = [
        {"id": id_, "text": text, "labels": tags}
        for (id_, text), tags in labels.items()
    ]
    return create_df(spark, questions, StructType.fromDDL(schema_ddl))


def files_below(folder):
    """Return the modification time of each file under ``folder``, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
