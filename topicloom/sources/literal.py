"""Small DataFrames built from driver-side values, such as one row per trial."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    column_values = {
        name: [record[name] for record in records] for name in schema.names
    }
    return spark.createDataFrame(pa.table(column_values), schema)
