"""Run vectorized code in Spark tasks on Arrow batches of bounded size.

Functions passed to these helpers yield ``Columns``, which map column names to equal-length arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.sources.task_files import ship_library

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 2**19
# Spark builds each batch off-heap and copies it to the worker. The JVM pools buffers of up to
# 4 MiB, while larger ones inflate the process's memory usage even after they are freed.
ARROW_BATCH_BYTES = 2**21

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Cap the row count when coalescing batches, since even empty texts use working memory.
_MAX_COALESCED_ROWS = 10_000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over its batches."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused across tasks and would otherwise retain freed Arrow memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Call ``func`` on each batch from ``rebatch_by_bytes``. Requires a ``text`` column."""

    def process_partition(batches):
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield from func(batch)

    return map_batches(texts, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and call ``func`` on each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames. Either side of a group may be empty."""
    arrow_schema = _prepare_arrow_task(left_df.sparkSession, schema)
    groups = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return groups.applyInArrow(
        lambda left, right: _to_arrow_table(func(left, right), arrow_schema), schema
    )


def rebatch_by_bytes(
    batches: Batches, batch_bytes: int = TEXT_BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split or coalesce batches at row boundaries to about ``batch_bytes`` of ``column`` each."""

    def split_batch(record_batch: pa.RecordBatch, evenly: bool) -> list[pa.RecordBatch]:
        end_offsets = np.cumsum(
            pc.binary_length(record_batch[column]).to_numpy() + 1, dtype=np.int64
        )
        num_chunks = -(-end_offsets[-1] // batch_bytes)
        capacity = end_offsets[-1] if evenly else num_chunks * batch_bytes
        splits = np.flatnonzero(np.diff((end_offsets - 1) * num_chunks // capacity)) + 1
        return [
            record_batch.slice(start, stop - start)
            for start, stop in pairwise([0, *splits, len(record_batch)])
        ]

    non_empty_batches = filter(len, batches)
    if (buffered := next(non_empty_batches, None)) is None:
        return
    for batch in non_empty_batches:
        *full_batches, remainder = split_batch(buffered, evenly=False)
        yield from full_batches
        if (
            remainder.nbytes < batch_bytes
            and len(remainder) + len(batch) <= _MAX_COALESCED_ROWS
        ):
            buffered = pa.concat_batches([remainder, batch])
        else:
            yield remainder
            buffered = batch
    yield from split_batch(buffered, evenly=True)


def iter_records(batches: Batches) -> Iterator[dict[str, Any]]:
    """Yield each row of the batches as a dict of Python values keyed by column name."""
    for batch in batches:
        chunk_rows = max(1, TEXT_BATCH_BYTES * len(batch) // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_rows):
            yield from batch.slice(start, chunk_rows).to_pylist()


def records_to_columns(
    records: Iterable[Mapping[str, Any]], batch_rows: int = 1024
) -> Iterator[Columns]:
    """Convert records to columnar batches. This is the inverse of ``iter_records``."""
    record_iter = iter(records)
    while batch := list(islice(record_iter, batch_rows)):
        yield {name: [record[name] for record in batch] for name in batch[0]}


def _to_arrow_table(
    column_batches: Iterable[Columns], arrow_schema: pa.Schema
) -> pa.Table:
    batches = [
        pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in column_batches
    ]
    return pa.Table.from_batches(batches, arrow_schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    # Spark reads this config only at execution time, so it must remain set on the session.
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, ARROW_BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))
