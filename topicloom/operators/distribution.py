"""Utilities for balancing partitions and handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.session import get_shuffle_partitions

# With this many input splits per core, differences in split size average out.
SUFFICIENT_SPLITS_PER_CORE = 16
# Maximum number of copies of a row generated in one block.
COPIES_PER_BLOCK = 10_000
# A key is hot if it accounts for more than this fraction of rows, so fewer than 100 keys are hot.
HOT_KEY_THRESHOLD = 0.01
# Bloom filter size in 64-bit words. The false positive rate is 2% at 20 million keys.
BLOOM_FILTER_WORDS = 2**22


def repartition_if_needed(scan_df: DataFrame) -> DataFrame:
    """Repartition a skewed Parquet scan across all cores before expensive per-row work.

    A row group is read by one task, so too few or unevenly sized files leave most cores idle. A
    scan whose splits already keep all cores busy, as in a large table, is returned unchanged.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if _has_skewed_splits(scan_df, num_cores)
        else scan_df
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, reversing ``collapse_duplicates``.

    Large counts are first split into blocks and repartitioned, so no single task has to emit
    all the copies of a frequent row.
    """
    columns = [name for name in counts_df.columns if name != "copies"]
    copies = F.col("copies")
    block_size = F.lit(COPIES_PER_BLOCK)
    blocks_df = counts_df.filter(copies > 0).withColumn(
        "remaining", F.explode(F.sequence(copies, F.lit(1), -block_size))
    )
    return (
        blocks_df.repartition(
            get_shuffle_partitions(counts_df.sparkSession), *columns, "remaining"
        )
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("remaining", block_size)))
        )
        .select(columns)
    )


def split_by_bloom_filter(
    rows: DataFrame, members_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``members_df`` and definite non-matches.

    The rows are not shuffled. The filter is broadcast as a table of its non-zero words, bounded
    by ``BLOOM_FILTER_WORDS``; more members only increase the false positive rate.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(shifted_hash, F.lit(64)).cast("int"),
        )
        for shifted_hash in (
            key_hash,
            F.shiftright(key_hash, 6),
            F.shiftright(key_hash, 12),
        )
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = members_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined_df.filter(condition).select(rows.columns)
        for condition in (might_contain, ~might_contain)
    )


def find_hot_keys(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching all hot values of ``key``, possibly with a few false positives.

    Uses a fixed-size sketch built in a single pass over the column, so nothing else is shuffled.
    """
    (candidates,) = (
        rows.select(key).dropna().freqItems([key], HOT_KEY_THRESHOLD).first()
    )
    return F.col(key).isin(sorted(candidates))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    how: str = "inner",
    part_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across partitions.

    Hot rows are salted by a hash of ``part_by``, and only their matches in ``lookup_df`` are
    replicated for every salt. The result equals the unsalted join, whichever keys are marked hot.
    """
    num_salts = F.when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted_df = rows.withColumn("salt", F.pmod(F.hash(*part_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def _has_skewed_splits(scan_df: DataFrame, num_cores: int) -> bool:
    """Return whether any split is likely to hold at least twice the average rows per core."""
    num_splits = scan_df.rdd.getNumPartitions()
    if 2 * num_splits <= num_cores:
        return True
    if num_splits >= SUFFICIENT_SPLITS_PER_CORE * num_cores:
        return False
    # Counting rows reads only the Parquet footers.
    split_sizes_df = scan_df.groupBy(F.spark_partition_id()).count()
    return bool(
        split_sizes_df.agg(F.max("count") * num_cores >= 2 * F.sum("count")).first()[0]
    )
