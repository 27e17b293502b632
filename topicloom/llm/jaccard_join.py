"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Deduplicate documents with identical n-gram sets, keeping a count of the copies.
2. Shuffle the remaining MinHash band keys and make the smallest id in each bucket its leader.
   Buckets with the same leader form a group, so a text is shuffled once per leader, not per band.
3. Split each group into blocks of bounded size. A task verifies the candidates in a pair of blocks
   (a tile) against their full n-gram sets, using one matrix multiplication. Each candidate pair is
   assigned to the group of its first matching band, so it is counted exactly once.
4. Tasks return a link count and one edge per document instead of every pair. The duplicate classes
   are the connected components of those edges.

Duplicates, buckets and groups are counted before they are joined, and hot keys are salted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids, run_start_mask
from topicloom.llm.components import connected_components
from topicloom.llm.frames import (
    select_id_and_text,
    is_hot_key,
    deduplicate_by_id,
    stage,
    exclude_ids,
)
from topicloom.llm.minhash import Banding, ngram_sets
from topicloom.llm.tasks import Columns, map_groups, map_text_batches
from topicloom.operators.distribution import salted_join

# Maximum cells per chunk of the document-by-n-gram matrix used to count shared n-grams.
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Similarity is computed over n-grams of ``ngram_size`` words. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs are far less likely to be missed.
    A block holds about ``block_docs`` texts or ``block_ngrams`` n-grams, whichever limit is hit first.
    """

    threshold: float = 0.8
    ngram_size: int = 5
    recall: float = 0.9999
    max_hashes: int = 288
    block_docs: int = 256
    block_ngrams: int = 500_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_classes(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, n_links`` for every document.

    ``n_links`` is the number of other documents linked to it, including exact duplicates, and
    ``class_id`` is the smallest id in its connected component. Text is lowercased and split on
    ASCII whitespace. A text shorter than the n-gram size is treated as a single n-gram, and null or
    blank texts have no links. Rows are deduplicated by id, keeping the text that sorts last. Rows
    with a null id are dropped.
    """
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_col, text_col).filter(F.col("doc_id").isNotNull())
    )
    compute_signatures = partial(
        _compute_signatures, ngram_size=settings.ngram_size, banding=settings.banding
    )
    schema = "doc_id long, digest binary, ngrams long, keys array<long>"
    signatures = stage(
        map_text_batches(texts, compute_signatures, schema), "signatures"
    )

    by_digest = signatures.filter(F.col("ngrams") > 0).groupBy(
        "digest", "ngrams", "keys"
    )
    unique_sets = stage(
        by_digest.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "sets"
    )
    verify_tile = partial(_verify_tile, settings=settings)
    tiles = _assign_tiles(
        _find_bucket_members(unique_sets), unique_sets, texts, settings
    )
    verified = stage(
        map_groups(
            tiles,
            ["leader", "low", "high"],
            verify_tile,
            "id long, root long, links long",
        ),
        "links",
    )

    edges = (
        verified.filter(F.col("id") != F.col("root"))
        .select("id", "root")
        .toDF("one", "other")
    )
    clustered_sets = (
        unique_sets.join(
            verified.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges).toDF("id", "component"), "id", "left")
        .fillna(0, "links")
    )
    is_hot = is_hot_key(unique_sets, F.col("digest"), "copies")
    return salted_join(
        signatures, clustered_sets, ["digest"], is_hot, "left", ["doc_id"]
    ).select(
        "doc_id",
        F.coalesce("component", "id", "doc_id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each duplicate class, and rows with a null id."""
    classes = jaccard_classes(docs, settings, id_col=id_col, text_col=text_col)
    return exclude_ids(
        docs, id_col, classes.filter(F.col("doc_id") != F.col("class_id"))
    )


def _compute_signatures(
    slab: pa.RecordBatch, ngram_size: int, banding: Banding
) -> Iterator[Columns]:
    sets = ngram_sets(slab["text"], ngram_size)
    sizes = np.array([len(ngrams) for ngrams in sets])
    non_empty_sets = [ngrams for ngrams in sets if len(ngrams)]
    band_keys = (
        banding.keys(non_empty_sets).ravel()
        if non_empty_sets
        else np.empty(0, np.int64)
    )
    yield {
        "doc_id": slab["doc_id"],
        "digest": [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in sets],
        "ngrams": sizes,
        "keys": pa.ListArray.from_arrays(
            lengths_to_offsets(sizes > 0) * banding.bands, band_keys
        ),
    }


def _find_bucket_members(unique_sets: DataFrame) -> DataFrame:
    """Return ``leader, id, ngrams, bands``, listing the bands where a set's bucket has that leader."""
    band_keys = unique_sets.select(
        "id", "ngrams", F.posexplode("keys").alias("band", "key")
    )
    buckets = band_keys.groupBy("key").agg(
        F.min("id").alias("leader"), F.count("*").alias("count")
    )
    shared_buckets = stage(buckets.filter(F.col("count") > 1), "buckets")
    with_leader = salted_join(
        band_keys, shared_buckets, ["key"], is_hot_key(shared_buckets, F.col("key"))
    )
    members = with_leader.groupBy("leader", "id", "ngrams")
    return stage(members.agg(F.collect_list("band").alias("bands")), "members")


def _assign_tiles(
    members: DataFrame,
    unique_sets: DataFrame,
    texts: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Join each member to its text and replicate it to every ``low, high`` tile of its block."""
    count = F.count("*")
    load_factor = F.greatest(
        count / settings.block_docs, F.sum("ngrams") / settings.block_ngrams
    )
    num_blocks = F.least(F.ceil(load_factor), count)
    group_sizes = members.groupBy("leader").agg(
        count.alias("count"), num_blocks.alias("blocks")
    )
    large_groups = stage(group_sizes.filter(F.col("blocks") > 1), "large-groups")
    enriched_members = (
        salted_join(
            members,
            large_groups,
            ["leader"],
            is_hot_key(large_groups, F.col("leader")),
            "left",
        )
        .fillna(1, "blocks")
        .join(unique_sets.select("id", "keys", "copies"), "id")
    )
    block_id = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other_block_id = F.col("partner")
    return (
        texts.toDF("id", "text")
        .join(enriched_members.hint("shuffle_hash"), "id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "leader",
            F.least(block_id, other_block_id).alias("low"),
            F.greatest(block_id, other_block_id).alias("high"),
            block_id.alias("block"),
            *["id", "copies", "keys", "bands", "text"],
        )
    )


def _verify_tile(tile: pa.Table, settings: JaccardSettings) -> Iterator[Columns]:
    """Yield each linked member's link count and its component's smallest id within this tile."""
    ids, first_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    (members,) = tile.take(first_indices).combine_chunks().to_batches()
    candidates = _tile_candidate_mask(members)
    if not candidates.any():
        return
    sets = ngram_sets(members["text"], settings.ngram_size)
    sizes = np.array([len(ngrams) for ngrams in sets])
    intersection = _count_shared_ngrams(sets)
    union = np.maximum(sizes[:, None] + sizes - intersection, 1)
    adjacency = candidates & (intersection / union >= settings.threshold)
    links = adjacency @ members["copies"].to_numpy()
    yield {
        "id": ids[links > 0],
        "root": ids[_roots(adjacency)][links > 0],
        "links": links[links > 0],
    }


def _tile_candidate_mask(members: pa.RecordBatch) -> np.ndarray:
    """Return a symmetric boolean matrix of the member pairs this tile must verify."""
    num_members = len(members)
    band_keys = members["keys"].flatten().to_numpy().reshape(num_members, -1)
    band_in_group = np.zeros(band_keys.shape, bool)
    bands = members["bands"]
    band_in_group[
        lengths_to_run_ids(bands.value_lengths().to_numpy()), bands.flatten().to_numpy()
    ] = True

    matches = band_keys[:, None, :] == band_keys
    pair_in_group = matches.any(axis=2) & np.take_along_axis(
        band_in_group, matches.argmax(axis=2), axis=1
    )
    is_diagonal_tile = members["low"][0] == members["high"][0]
    join_side = (
        np.arange(num_members) if is_diagonal_tile else members["block"].to_numpy()
    )
    return pair_in_group & (join_side[:, None] != join_side)


def _count_shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets. Only off-diagonal entries are valid."""
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    is_run_start = run_start_mask(ngrams[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = lengths_to_run_ids(np.array([len(ngram_set) for ngram_set in sets]))[order][
        is_shared
    ]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)))
    num_columns = int(columns.max(initial=-1)) + 1
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += incidence @ incidence.T
    return intersection


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots[next_roots]
