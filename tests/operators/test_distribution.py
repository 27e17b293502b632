import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import partition_sizes, shuffled_columns
from tests.support.tables import post, write_parquet_file
from topicloom import schemas
from topicloom.operators import distribution
from topicloom.operators.distribution import (
    collapse_duplicates,
    expand_duplicates,
    find_hot_keys,
    salted_join,
    split_by_bloom_filter,
    repartition_if_needed,
)
from topicloom.sources.literal import create_literal_df

NUM_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are 7, a few are null, and the rest are unique."""
    id_col = F.col("id")
    key = F.when(id_col % 2 == 0, 7).when(id_col % 101 > 0, id_col)
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(1, NUM_ROWS, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


def test_repartitions_single_file_to_default_parallelism(spark, at):
    df = spark.read.parquet(
        write_parquet_file(at("a.parquet"), [post(1)] * 1_000, schemas.POSTS)
    )
    assert (
        len(partition_sizes(repartition_if_needed(df)))
        == spark.sparkContext.defaultParallelism
    )


def test_repartitions_skewed_input_files(spark, at):
    parallelism = spark.sparkContext.defaultParallelism
    for i, row_count in enumerate([NUM_ROWS] + [10] * parallelism):
        write_parquet_file(at(f"{i}.parquet"), [post(i)] * row_count, schemas.POSTS)
    sizes = partition_sizes(repartition_if_needed(spark.read.parquet(at())))
    assert max(sizes) < 1.1 * sum(sizes) / parallelism


def test_skips_repartition_when_scan_has_enough_splits(spark, at):
    spark.range(
        1_000, numPartitions=spark.sparkContext.defaultParallelism
    ).write.parquet(at("t"))
    df = spark.read.parquet(at("t"))
    assert repartition_if_needed(df) is df


def test_collapse_and_expand_duplicates_round_trip(spark, monkeypatch):
    monkeypatch.setattr(distribution, "COPIES_PER_BLOCK", 3)
    names = [None] * 2 + ["once"] + ["a block"] * 3 + ["blocks and a rest"] * 7
    df = create_literal_df(spark, "name string", [(name,) for name in names])
    assert collect_sorted_rows(
        expand_duplicates(collapse_duplicates(df))
    ) == collect_sorted_rows(df)


def test_expand_duplicates_distributes_hot_row_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(distribution, "COPIES_PER_BLOCK", 10)
    collapsed_df = create_literal_df(
        spark, "name string, copies bigint", [("hot", NUM_ROWS)]
    )
    assert max(partition_sizes(expand_duplicates(collapsed_df))) < NUM_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = salted_join(skewed, lookup, ["key"], find_hot_keys(skewed, "key"), how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(configure, skewed, lookup):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    salted_df = salted_join(
        skewed, lookup, ["key"], find_hot_keys(skewed, "key"), "left"
    )
    assert max(partition_sizes(skewed.join(lookup, "key", "left"))) >= NUM_ROWS / 2
    assert max(partition_sizes(salted_df)) < NUM_ROWS / 5


@pytest.mark.parametrize(
    ("words", "most"), [(distribution.BLOOM_FILTER_WORDS, 100), (4, NUM_ROWS)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(distribution, "BLOOM_FILTER_WORDS", words)
    df = spark.range(NUM_ROWS).withColumn("body", F.rand(0))
    keys_df = spark.range(0, NUM_ROWS, 60)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id")
    candidate_ids = collect_sorted_rows(candidates_df, "id")
    unmatched_ids = collect_sorted_rows(unmatched_df, "id")
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidate_ids)
        and len(candidate_ids) <= most
    )
    assert sorted(candidate_ids + unmatched_ids) == collect_sorted_rows(df, "id")
    assert not any("body" in columns for columns in shuffled_columns(unmatched_df))
