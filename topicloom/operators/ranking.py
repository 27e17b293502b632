"""Rankings and totals that never shuffle an unbounded number of rows into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.session import get_shuffle_partitions
from topicloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Maximum number of candidate rows that a single task merges into the global top N.
MAX_TOP_N_CANDIDATES = 2**24


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, name: str = "place", first: int = 1
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from ``first`` in column ``name``.

    Each partition emits only its local top rows, and the window sees at most ``n``. If thousands
    of partitions would emit too many candidates in total, the partition count is reduced first.
    """
    max_partitions = max(MAX_TOP_N_CANDIDATES // max(n, 1), 1)
    if get_shuffle_partitions(df.sparkSession) > max_partitions:
        df = df.repartition(max_partitions)
    row_number = F.row_number().over(Window.orderBy(*order_by)) + (first - 1)
    return df.orderBy(*order_by).limit(n).withColumn(name, row_number)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a one-based row number in ``place``.

    Spark also applies this limit before the shuffle, which reduces skew from large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    name: str,
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add a zero-based global row number at any scale. ``order_by`` must be a total ordering.

    Each task numbers one sorted range partition. The partitions are persisted by
    ``materialize_fn``, and each is then offset by the row count of the preceding partitions. The
    offsets table has one row per partition.
    """
    sorted_df = materialize_fn(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        ),
        "sorted-ranges",
    )
    last_row_number = F.sum("size").over(Window.orderBy("range_no")) - 1
    offsets = (
        sorted_df.groupBy("range_no")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select("range_no", (last_row_number - F.col("last_serial")).alias("shift"))
    )
    row_number = F.col("serial") + F.col("shift")
    return sorted_df.join(F.broadcast(offsets), "range_no").select(
        *df.columns, row_number.alias(name)
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row aggregate ``totals`` to every row."""
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("totals", totals_struct).select(*df.columns, "totals.*")
