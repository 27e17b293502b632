"""Conform a DataFrame to a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicloom.functions.convert import convert, is_truncated

_CONVERSION_LOSSES_TYPE = (
    "array<struct<column_name:string,filled:bigint,nulled:bigint,truncated:bigint>>"
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name, ignoring case, and convert them to the declared types.

    Undeclared columns are dropped. Missing columns and values that can't be converted become null.
    """

    def convert_field(target: StructField) -> Column:
        source = _find_source_field(df, target)
        if source is None:
            return F.lit(None).cast(target.dataType)
        return convert(df[source.name], source.dataType, target.dataType)

    return df.select([convert_field(field).alias(field.name) for field in schema])


def count_conversion_losses(df: DataFrame, schema: StructType) -> DataFrame:
    """Count non-null, nulled and truncated values per column that ``conform_to_schema`` casts."""
    counts = []
    for target in schema:
        source = _find_source_field(df, target)
        if source is None or source.dataType == target.dataType:
            continue
        source_col = df[source.name]
        types = (source.dataType, target.dataType)
        non_null_count = F.count(source_col)
        converted_count = F.count(convert(source_col, *types))
        truncated_count = F.count_if(is_truncated(source_col, *types))
        counts.append(
            F.struct(
                F.lit(target.name),
                non_null_count,
                non_null_count - converted_count,
                truncated_count,
            )
        )
    return df.agg(
        F.array(*counts).cast(_CONVERSION_LOSSES_TYPE).alias("losses")
    ).select(F.inline("losses"))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching a round trip through the data lake's text files."""
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_cols})


def _find_source_field(df: DataFrame, target: StructField) -> StructField | None:
    return next((f for f in df.schema if f.name.lower() == target.name.lower()), None)
