import math

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from topicloom.operators.examples import explode_labels
from topicloom.operators.splits import (
    TEST,
    TRAIN,
    select_split,
    split_by_post,
    split_by_row,
)


def examples(spark, posts, copies=1):
    labels = [
        F.struct(F.lit(tag).alias("tag"), F.lit(copies).alias("copies")) for tag in "ab"
    ]
    return spark.range(posts).withColumns(
        {"text": F.lit(""), "labels": F.array(labels)}
    )


def approx_ten_percent(count):
    return pytest.approx(count / 10, abs=1.5 * math.sqrt(count))


def test_split_by_post_holds_out_ten_percent_of_posts_with_all_their_rows(spark):
    holdout_ids = collect_sorted_rows(
        explode_labels(select_split(split_by_post(examples(spark, 10_000)), TEST)), "id"
    )
    assert len(holdout_ids) == 2 * len(set(holdout_ids))
    assert len(set(holdout_ids)) == approx_ten_percent(10_000)


def test_split_assignment_is_stable_when_posts_are_added_or_reordered(spark):
    subset_df = examples(spark, 500)
    full_df = examples(spark, 900).repartition(5)
    assert collect_sorted_rows(split_by_post(subset_df)) == collect_sorted_rows(
        split_by_post(full_df).filter("id < 500")
    )
    assert collect_sorted_rows(split_by_post(subset_df)) != collect_sorted_rows(
        split_by_post(subset_df, seed=1)
    )


@pytest.mark.parametrize(("posts", "copies"), [(5_000, 1), (2_000, 3), (1, 1_000_003)])
def test_split_by_row_holds_out_ten_percent_regardless_of_duplicates(
    spark, posts, copies
):
    split_df = split_by_row(examples(spark, posts, copies))
    row_counts = dict(
        collect_sorted_rows(explode_labels(split_df).groupBy("split").sum("copies"))
    )
    assert row_counts[TRAIN] + row_counts[TEST] == 2 * posts * copies
    assert row_counts[TEST] == approx_ten_percent(2 * posts * copies)
