"""Helpers for inspecting Spark query plans and partitioning."""

import contextlib
import io
import re
from collections import Counter

from pyspark.sql import functions as F


def plan_of(result):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def count_plan_operators(result):
    """Count the occurrences of each operator in the physical plan."""
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan_of(result), re.MULTILINE))


def columns_read(result):
    """Return the names of the columns read by the plan's file scans."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(result))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def partition_sizes(result):
    """Return the row count of each non-empty partition."""
    partition_ids = result.select(F.spark_partition_id().alias("number")).toArrow()[
        "number"
    ]
    return list(Counter(partition_ids.to_pylist()).values())


def shuffled_columns(result):
    """Return the input column names of each shuffle in the plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*: \[(.*)\]", plan_of(result), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
