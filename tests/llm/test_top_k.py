import math
import random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from topicloom.llm.top_k import TILE_CANDIDATES, top_k_search
from topicloom.sources.literal import create_literal_df


def vectors(spark, rows, element_type="long"):
    return with_conflicting_columns(
        create_literal_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force(queries, candidates, k, exclude_self=True):
    def find_top_k(query_id, query):
        eligible_rows = [
            row
            for row in dict(candidates).items()
            if row[0] != query_id or not exclude_self
        ]
        return sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in eligible_rows
        )[:k]

    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in dict(queries).items()
        for rank, (neg_score, vec_id) in enumerate(find_top_k(query_id, query), 1)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_rows": 5, "shard_rows": 500, "fan_in": 2}]
)
def test_tiled_and_sharded_search_matches_brute_force_with_many_ties(spark, sizes):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=4))
        for vec_id in range(-9, TILE_CANDIDATES + 300)
    ]
    rows += [*rows[:40], (5000, [9]), (5001, []), (5002, [1, 1, 1, 1, 1, 1])]
    queries = rows[::200] + rows[-3:] + rows[:1]
    result_df = top_k_search(vectors(spark, queries), vectors(spark, rows), 7, **sizes)
    assert collect_sorted_rows(result_df) == brute_force(queries, rows, 7)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [-1.0, 0.25])]
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows, "double")
    result_df = top_k_search(vectors_df, vectors_df, 5, exclude_self=False)
    assert collect_sorted_rows(result_df) == brute_force(
        valid_rows, valid_rows, 5, exclude_self=False
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_at_int64_max(
    spark,
):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [2**62, 0])]
    result_df = top_k_search(vectors(spark, rows[:1]), vectors(spark, rows), 2)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, 2**60 + 3),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k_search(non_empty_df, empty_df, 1)
        .union(top_k_search(empty_df, non_empty_df, 1))
        .collect()
        == []
    )
