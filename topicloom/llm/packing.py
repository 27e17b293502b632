"""Pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into groups of bounded size. Each group is a representative sample of
the length distribution and is packed independently by bin completion. Rounding up to whole
sequences wastes less than one of the thousands of sequences in a group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm import bin_completion
from topicloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from topicloom.llm.frames import stage
from topicloom.llm.tasks import Columns, map_groups


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length_col: str = "length",
    group_size: int = 16_384,
    extra_attempts: int = 2_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    No sequence exceeds ``capacity``, and its pieces are contiguous from offset 0. Existing columns
    with these two names are replaced, and all others pass through. Each group's search budget is
    one candidate bin completion per piece plus ``extra_attempts``. When it runs out, the best
    packing found is used, which is at least as good as best-fit decreasing.

    Every row is packed, including duplicates, and the result is deterministic for the same rows in
    the same order. A length that is null, below 1 or above the capacity raises ``ValueError``.
    Empty input returns no rows.
    """
    passthrough = pieces.drop("sequence_id", "offset")
    staged = stage(passthrough.select(F.struct("*").alias("row")), "pieces")
    row = F.col("row")
    length = F.col("row")[length_col]
    num_pieces, num_valid = staged.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid:,} pieces have no length from 1 to {capacity}"
        )
    num_groups = max(1, -(-num_pieces // group_size))

    # Hash the task and row index rather than a key, so duplicate pieces are also spread evenly.
    metadata = staged.metadataColumn("_metadata")
    row_hash = F.xxhash64(
        F.substring_index(metadata["file_name"], "-", 2), metadata["row_index"]
    )
    bucketed = staged.select(
        row,
        length.alias("length"),
        row_hash.alias("draw"),
        F.pmod(row_hash, F.lit(num_groups)).alias("group"),
    )

    def pack_group(group: pa.Table) -> Iterator[Columns]:
        sorted_group = group.sort_by([("length", "ascending"), ("draw", "ascending")])
        lengths = sorted_group["length"].to_pylist()
        bins = bin_completion.pack(lengths, capacity, len(lengths) + extra_attempts)
        bin_ids, offsets = _placements_by_length(bins)
        yield {
            "row": sorted_group["row"].combine_chunks(),
            "sequence_id": bin_ids * num_groups + group["group"][0].as_py(),
            "offset": offsets,
        }

    schema = f"{staged.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(bucketed, ["group"], pack_group, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into ``sequence_id, length, doc_ids, offsets, ids``.

    ``offsets`` holds each document's start position, for masking attention between documents.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _placements_by_length(bins: bin_completion.Bins) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each item, ordered by ascending item length."""
    item_counts = np.array([len(sizes) for sizes in bins])
    lengths = np.concatenate(bins)
    bin_ids = lengths_to_run_ids(item_counts)
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(item_counts)[bin_ids]]
    order = np.argsort(lengths, kind="stable")
    return bin_ids[order], offsets[order]
