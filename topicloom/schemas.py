"""Declared schemas of the input tables.

File columns are matched by name, case-insensitively. IDs are 64-bit integers; 32-bit IDs are
widened on read.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


POSTS = StructType(
    _build_fields(
        id=_ID,
        acceptedanswerid=_ID,
        answercount=_INT,
        body=_TEXT,
        commentcount=_INT,
        creationdate=_DATE,
        favoritecount=_INT,
        lasteditdate=_DATE,
        lasteditordisplayname=_TEXT,
        lasteditoruserid=_ID,
        owneruserid=_ID,
        parentid=_ID,
        posttypeid=_ID,
        score=FloatType(),
        tags=_TEXT,
        title=_TEXT,
        viewcount=_INT,
    )
)

# One version of a post in a landing file. row_id distinguishes repeated deliveries of a post.
LANDED_POSTS = StructType(_build_fields(row_id=_ID) + POSTS.fields)

# Landed rows with their source file path and its arrival time in UTC.
DELIVERIES = StructType(
    _build_fields(row_id=_ID, file_path=_TEXT, delivered_at=TimestampNTZType())
    + POSTS.fields
)

POST_TYPES = StructType(_build_fields(id=_ID, type=_TEXT))

USERS = StructType(
    _build_fields(
        id=_ID,
        age=_INT,
        creationdate=_DATE,
        displayname=_TEXT,
        downvotes=_INT,
        emailhash=_TEXT,
        location=_TEXT,
        reputation=_INT,
        upvotes=_INT,
        views=_INT,
        websiteurl=_TEXT,
        accountid=_ID,
    )
)

# A text export with one row per file record. Record 1 of each file is its header.
TEXT_RECORDS = StructType(
    _build_fields(record_id=_ID, file_name=_TEXT, record_no=_INT, record_text=_TEXT)
)

STOP_WORDS = StructType(_build_fields(word=_TEXT))
