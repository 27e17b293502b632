"""Readers for a folder of named Parquet tables, such as the staging area."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom import schemas
from topicloom.sources.parquet import read_lookup, read_parquet, read_posts
from topicloom.sources.storage import join
from topicloom.sources.versions import resolve_current_path

# Stop words are embedded in query plans and saved models, so the list size is capped.
MAX_STOP_WORDS = 100_000


def resolve_table_path(folder: str, name: str) -> str:
    """Return the file or folder path of table ``name``."""
    return join(folder, f"{name}.parquet")


class Tables:
    """Reads the tables in a folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = resolve_current_path(spark, folder)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``, inferring the schema from its files if none is given."""
        return read_parquet(self.spark, resolve_table_path(self.folder, name), schema)

    def posts(self) -> DataFrame:
        """Read the posts snapshot: one version per post, possibly with duplicate rows."""
        return read_posts(self.spark, resolve_table_path(self.folder, "posts"))

    def deliveries(self) -> DataFrame:
        """Read the post versions delivered since the snapshot."""
        return read_posts(
            self.spark,
            resolve_table_path(self.folder, "daily_posts"),
            schemas.DELIVERIES,
        )

    def post_types(self) -> DataFrame:
        """Read the post type lookup table."""
        return read_lookup(
            self.spark, resolve_table_path(self.folder, "posttypes"), schemas.POST_TYPES
        )

    def users(self) -> DataFrame:
        return self.read("users", schemas.USERS)

    def user_records(self) -> DataFrame:
        """Read the text records from the latest user export."""
        return self.read("user_export", schemas.TEXT_RECORDS)

    def stop_words(self) -> tuple[str, ...]:
        return load_stop_words(
            self.spark, resolve_table_path(self.folder, "stop_words")
        )


def load_stop_words(spark: SparkSession, location: str | None) -> tuple[str, ...]:
    """Load a Parquet table's ``word`` column, or Spark's English list if ``location`` is None."""
    if location is None:
        return tuple(StopWordsRemover.loadDefaultStopWords("english"))
    rows = (
        read_parquet(spark, location, schemas.STOP_WORDS)
        .dropna()
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{location} holds more than {MAX_STOP_WORDS:,} stop words")
    return tuple(sorted(row.word for row in rows))
