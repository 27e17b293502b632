"""Date keys for reporting and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNKNOWN_MONTH))
