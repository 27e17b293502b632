"""Read and write CSV files with a header row, the data lake's format for database tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicloom.functions.convert import parse_field
from topicloom.sources.published import PublishedFolder

# CSV dialect of the data lake's text files.
CSV_OPTIONS = {"header": True, "sep": ",", "quote": '"', "escape": "\\"}
EXTENSION = "txt"

# Values may contain newlines, so the files are not splittable. Cap the rows per file to preserve
# read parallelism.
MAX_ROWS_PER_FILE = 1_000_000


def write_quoted_text(rows: DataFrame, location: str) -> None:
    """Replace the data at ``location`` with ``rows`` as CSV, quoting every value.

    Nulls and empty strings are both written as ``""``. All other values round-trip exactly.
    """
    string_df = rows.select([F.col(name).cast("string") for name in rows.columns])
    writer = string_df.write.options(
        **CSV_OPTIONS,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        extension=EXTENSION,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )
    with PublishedFolder(rows.sparkSession, location).update() as staging_path:
        writer.csv(staging_path, mode="append")


def read_quoted_text(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read CSV files with a header, mapping quoted or unquoted fields to ``schema`` by position.

    Empty, missing and malformed fields become null; the rest of the record is preserved.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
        location, schema=string_schema
    )
    return raw_df.select(
        [parse_field(raw_df[f.name], f.dataType).alias(f.name) for f in schema]
    )
