"""Parsing and validation of a delimited text export stored as one row per record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from topicloom.functions.convert import parse_field
from topicloom.functions.delimited import split_record, unquote

HEADER_RECORD_NO = 1


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a validation result to each data record.

    Headers and empty records are skipped. Empty, missing and malformed fields become null.
    ``reason`` is null for a valid record, otherwise the first failed check among ``field_count``,
    ``bad_value`` and ``missing_id``. For ``bad_value``, ``bad_column`` names the leftmost
    malformed column.
    """
    has_data = (F.col("record_no") != HEADER_RECORD_NO) & (F.col("record_text") != "")
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(schema.names)
    }
    parsed = (
        records.filter(has_data)
        .withColumn("fields", F.transform(split_record("record_text"), unquote))
        .withColumns(
            {f.name: parse_field(raw_fields[f.name], f.dataType) for f in schema}
        )
    )

    def name_if_invalid(name: str) -> Column:
        return F.when((raw_fields[name] != "") & F.col(name).isNull(), name)

    field_count_matches = F.size("fields") == len(schema)
    first_invalid_col = F.coalesce(
        *[name_if_invalid(f.name) for f in schema if f.dataType != StringType()]
    )
    reason = (
        F.when(~field_count_matches, "field_count")
        .when(F.col("bad_column").isNotNull(), "bad_value")
        .when(F.col("id").isNull(), "missing_id")
    )
    return parsed.withColumn(
        "bad_column", F.when(field_count_matches, first_invalid_col)
    ).select(*records.columns, *schema.names, reason.alias("reason"), "bad_column")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return ``record_id`` and the typed fields of every data record, including invalid ones."""
    return validate_records(records, schema).select("record_id", *schema.names)
