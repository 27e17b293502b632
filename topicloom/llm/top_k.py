"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies one block
by one shard, tile by tile, and keeps the top ``k`` per query. The per-shard results are then
merged in a tree, so no task holds more than ``fan_in`` result lists for a query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from topicloom.llm.tasks import Columns, map_cogroups

# The score matrix for one tile takes 4 MiB.
TILE_QUERIES = 256
TILE_CANDIDATES = 2048
_MAX_SCORE = 2**63 - 1


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = 4096,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` candidates of each query.

    Ranks start at 1, and ties go to the smaller id. A query with fewer than ``k`` candidates gets
    all of them, or no rows if there are none. ``exclude_self`` skips candidates with the query's id.

    Integer vectors produce exact integer scores clamped to 64 bits; other types produce doubles.
    Shorter vectors are zero-padded. Rows with a null id or an invalid vector are dropped, and the
    rest are deduplicated by id.
    """
    if min(k, block_rows, shard_rows) < 1 or fan_in < 2:
        raise ValueError("k and the sizes must be positive, and fan_in at least 2")
    is_integral = all(
        isinstance(df.select(vector_col).schema[0].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    valid_queries, valid_candidates = (
        _select_valid_vectors(df, id_col, vector_col, element_type)
        for df in (queries, candidates)
    )
    num_blocks = max(1, -(-valid_queries.count() // block_rows))
    num_shards = max(1, -(-valid_candidates.count() // shard_rows))

    shard_results = map_cogroups(
        _partition_and_replicate(
            valid_queries, "block", num_blocks, "shard", num_shards
        ),
        _partition_and_replicate(
            valid_candidates, "shard", num_shards, "block", num_blocks
        ),
        ["block", "shard"],
        partial(_search_shard, k=k, exclude_self=exclude_self),
        f"query_id long, shard long, vec_id long, score {element_type}",
    )
    entry = F.struct((-F.col("score")).alias("loss"), "vec_id", "score")
    result_lists = shard_results.select(
        "query_id", "shard", F.array(entry).alias("best")
    )
    ranked = _tree_merge(result_lists, k, num_shards, fan_in).select(
        "query_id", F.posexplode("best")
    )
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        df[id_col].cast("long").alias("id"),
        df[vector_col].cast(f"array<{element_type}>").alias("vector"),
    )
    return vectors.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-partition by id, then replicate to each partition of the other side."""
    return vectors.dropDuplicates(["id"]).select(
        "*",
        F.pmod(F.xxhash64("id"), F.lit(num_partitions)).alias(partition_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def _tree_merge(
    result_lists: DataFrame, k: int, num_shards: int, fan_in: int
) -> DataFrame:
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    merged = result_lists.groupBy(
        "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
    ).agg(top_k)
    return (
        merged
        if num_shards <= fan_in
        else _tree_merge(merged, k, -(-num_shards // fan_in), fan_in)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> Iterator[Columns]:
    if not len(block) or not len(shard):
        return
    (query_ids, queries), (candidate_ids, candidates) = _to_sorted_matrix(
        block
    ), _to_sorted_matrix(shard)
    dim = min(queries.shape[1], candidates.shape[1])
    # Keep one extra candidate so that k remain after dropping the self-match.
    limit = k + exclude_self
    for query_start in range(0, len(queries), TILE_QUERIES):
        rows = slice(query_start, query_start + TILE_QUERIES)
        tile_results = []
        for candidate_start in range(0, len(candidate_ids), TILE_CANDIDATES):
            columns = slice(candidate_start, candidate_start + TILE_CANDIDATES)
            scores = _inner_products(queries[rows, :dim], candidates[columns, :dim])
            tile_results.append(
                _select_top_k(
                    scores, np.broadcast_to(candidate_ids[columns], scores.shape), limit
                )
            )
        scores, top_ids = _select_top_k(*map(np.hstack, zip(*tile_results)), limit)
        tile_query_ids = np.broadcast_to(query_ids[rows, None], top_ids.shape)
        keep_mask = (top_ids != tile_query_ids) | (not exclude_self)
        yield {
            "query_id": tile_query_ids[keep_mask],
            "shard": np.full(keep_mask.sum(), shard["shard"][0].as_py()),
            "vec_id": top_ids[keep_mask],
            "score": scores[keep_mask],
        }


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    sorted_table = table.sort_by("id")
    ids = sorted_table["id"].to_numpy()
    vectors = sorted_table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return ids, matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the faster float64 path when it is exact."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64).T
    if queries.dtype.kind == "f":
        return np.nan_to_num(left @ right, copy=False)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right).astype(np.int64)
    exact_scores = queries.astype(object) @ candidates.astype(object).T
    return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and ids in input order. Ties go to the leftmost column."""
    if scores.shape[1] <= k:
        return scores, ids
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    keep_mask = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    return scores[keep_mask].reshape(-1, k), ids[keep_mask].reshape(-1, k)
