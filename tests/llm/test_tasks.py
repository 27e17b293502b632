import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicloom.llm.tasks import map_batches, rebatch_by_bytes

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_batch_sizes(spark):
    """Send 20 MB of text to one task and return each Arrow batch's row count and byte size."""
    text_col = F.repeat(F.format_string("%010d", "id"), 1_000).alias("text")

    def measure(batches):
        for batch in batches:
            yield {"rows": [len(batch)], "size": [batch.nbytes]}

    texts_df = spark.range(2_000, numPartitions=1).select(text_col)
    return map_batches(texts_df, measure, "rows long, size long").collect()


def make_batches(texts, rows_per_batch):
    return pa.table({"number": range(len(texts)), "text": texts}).to_batches(
        rows_per_batch
    )


def test_long_texts_use_small_arrow_batches_by_default(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "64m"})
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    batch_sizes = measure_batch_sizes(spark)
    assert sum(batch.rows for batch in batch_sizes) == 2_000
    assert max(batch.size for batch in batch_sizes) < 4 * 2**20


def test_respects_batch_size_from_session_config(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "64m"})
    assert [batch.rows for batch in measure_batch_sizes(spark)] == [2_000]


@pytest.mark.parametrize("rows", [1, 7, 100, 130, 1_000])
def test_rebatch_fills_batches_and_preserves_rows_for_any_input_batch_size(rows):
    batches = list(rebatch_by_bytes(make_batches(["x" * 99] * 1_000, rows), 10_000))
    assert [n for batch in batches for n in batch["number"].to_pylist()] == list(
        range(1_000)
    )
    assert len(batches) <= 11 and max(map(len, batches)) <= 100


def test_rebatch_caps_row_count_for_empty_texts():
    batches = list(rebatch_by_bytes(make_batches([""] * 50_000, 5_000)))
    assert [len(batch) for batch in batches] == [10_000] * 5


def test_rebatch_yields_no_batches_for_empty_input():
    assert not list(
        rebatch_by_bytes([pa.record_batch({"text": pa.array([], pa.string())})])
    )
