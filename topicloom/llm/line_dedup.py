"""Removing repeated and nearly repeated lines across a corpus, with built-in functions only.

Two lines are within ``k`` edits exactly if they become equal when at most ``k`` of their aligned
places are deleted. Each line therefore emits a hashed key for every such variant, which also
records where the deletions were. Lines that share a key are all within ``k`` edits of each other,
so a line need only be verified against the earliest one under each key, and no pairs are formed
within a group however large it is.

There are about two variants per word, so two lossless steps come first: copies of a line are
reduced to the earliest, and a line that shares no segment with any other needs no variants.
Groups are counted before they are joined, and the largest are salted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.frames import is_hot_key, stage, workspace
from topicloom.operators.distribution import salted_join

_WHITESPACE_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class LineMatch:
    """When two lines count as the same. White space at their ends never matters.

    An edit inserts, deletes or replaces one ``unit``: a ``word`` between spaces, or a
    ``character``. Lines of fewer than ``min_units`` match only their exact copies, since one edit
    could change their whole meaning. A line of ``n`` units has about ``(2n) ** max_edits``
    variants, so keep the bound small.
    """

    max_edits: int = 1
    unit: str = "word"
    min_units: int = 6

    def __post_init__(self):
        if self.unit not in ("word", "character"):
            raise ValueError("unit must be 'word' or 'character'")
        if not 0 <= self.max_edits < self.min_units:
            raise ValueError("max_edits must be from 0 to below min_units")

    def units(self, line: Column) -> Column:
        return (
            F.array_remove(F.split(line, " "), "")
            if self.unit == "word"
            else F.split(line, "")
        )


def dedup_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents without their ``repeated_lines``, whose numbers are in ``removed_lines``.

    Every row stays, with all its columns; one named ``removed_lines`` is replaced. A text that
    loses no line, be it null or empty, is unchanged, and one that loses all becomes empty.
    """
    repeats = repeated_lines(docs, match, id_col=id_col, text_col=text_col)
    losses = repeats.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    text = F.col("row")[text_col]
    removed = F.col("removed")
    lines = F.col("lines")
    # Hashing the short lists saves sorting the texts.
    joined = rows.join(losses.hint("shuffle_hash"), "doc_id", "left")
    split = joined.withColumn("lines", F.when(removed.isNotNull(), F.split(text, "\n")))
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    rest = F.array_join(F.transform(staying, lambda number: lines[number]), "\n")
    changed = (
        F.col("row")
        .withField(text_col, F.when(removed.isNull(), text).otherwise(rest))
        .withField("removed_lines", F.coalesce(removed, F.array()))
    )
    # No filter is pushed through a generator. One on the text would split it again for each line.
    return split.select(F.inline(F.array(changed)))


def repeated_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, line_no, earlier_doc_id, earlier_line_no, edits`` for each line that repeats.

    A line repeats if it matches an earlier one, by id and then by number from 0, even one in the
    same document or one that is itself a repeat. Blank lines never do. Null texts have no lines,
    rows without an id take no part, and rows with one id are copies of one document.
    """
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        docs[text_col].cast("string").alias("text"),
    ).filter(F.col("doc_id").isNotNull())
    with workspace(docs.sparkSession) as folder:
        lines = stage(_fingerprint_lines(texts, match), "lines", folder)
        distinct = lines.groupBy("digest").agg(
            F.min("place").alias("earlier"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
        firsts = stage(distinct, "first-lines", folder)
        copied = firsts.filter(F.col("copies") > 1)
        is_hot = is_hot_key(copied, F.col("digest"), "copies")
        repeats = (
            salted_join(lines, copied, ["digest"], is_hot, part_by=["place"])
            .filter(F.col("earlier") < F.col("place"))
            .select("place", "earlier", F.lit(0).alias("edits"))
        )
        if match.max_edits:
            numbers = _find_candidate_lines(firsts, folder)
            suspects = stage(_with_units(numbers, texts, match), "suspects", folder)
            repeats = repeats.union(
                _find_near_duplicates(suspects, match.max_edits, folder)
            )
        flat = repeats.select("place.*", "earlier.*", "edits")
        names = ["doc_id", "line_no", "earlier_doc_id", "earlier_line_no", "edits"]
        return stage(flat.toDF(*names), "repeated-lines")


def edit_distance(one: Column, other: Column, bound: int) -> Column:
    """The edit distance of two arrays, or ``bound + 1`` if it is greater than ``bound``.

    Only the diagonals within the bound are computed, so the time is linear in the length.
    """
    shifts = range(-bound, bound + 1)
    beyond = F.lit(bound + 1)

    def next_row(row: Column, at: Column) -> Column:
        cells = []
        for cell, shift in enumerate(shifts):
            differs = ~F.get(one, at).eqNullSafe(F.get(other, at + shift))
            deleted = row[cell + 1] + 1 if shift < bound else beyond
            inserted = cells[-1] + 1 if cells else beyond
            cells.append(F.least(row[cell] + differs.cast("int"), deleted, inserted))
        return F.array(cells)

    first_row = F.array([F.lit(shift) if shift >= 0 else beyond for shift in shifts])
    places = F.transform(one, lambda _, at: at)
    last_row = F.aggregate(places, first_row.cast("array<int>"), next_row)
    return F.least(F.get(last_row, F.size(other) - F.size(one) + bound), beyond)


def _fingerprint_lines(texts: DataFrame, match: LineMatch) -> DataFrame:
    """``place, digest, segments`` for each line that is not blank."""
    line = F.btrim(F.col("line"), F.lit(_WHITESPACE_CHARS))
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    split = lines.filter(line != "").select(
        F.struct("doc_id", "line_no").alias("place"),
        F.unhex(F.md5(line)).alias("digest"),
        match.units(line).alias("units"),
    )
    long_enough = F.size("units") >= match.min_units
    segments = F.when(long_enough, _segment_keys(F.col("units"), match.max_edits))
    return split.select("place", "digest", segments.alias("segments"))


def _segment_keys(units: Column, max_edits: int) -> Column:
    """Keys of which any two lines within ``max_edits`` have one in common.

    Of ``max_edits + 1`` segments of the shorter line, one is untouched by the edits. The first
    stays at the start and the last at the end, while those between may shift.
    """
    keys = []
    for surplus in range(max_edits + 1):
        shorter = F.size(units) - surplus
        width = F.floor(shorter / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(0)), (max_edits, F.size(units) - width)]
        for number in range(1, max_edits):
            for shift in range(-max_edits, max_edits + 1):
                starts.append((number, F.greatest(width * number + shift, F.lit(0))))
        for number, start in starts:
            keys.append(
                F.xxhash64(shorter, F.lit(number), F.slice(units, start + 1, width))
            )
    return F.array_distinct(F.array(keys))


def _find_candidate_lines(firsts: DataFrame, folder: str) -> DataFrame:
    """By document, the numbers of the distinct lines that share a segment with another."""
    keyed = firsts.select("earlier.*", F.explode("segments").alias("key"))
    sharing = _filter_duplicate_keys(keyed, folder)
    return sharing.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))


def _filter_duplicate_keys(keyed: DataFrame, folder: str) -> DataFrame:
    """The rows whose ``key`` is not theirs alone."""
    shared = stage(
        keyed.groupBy("key").count().filter(F.col("count") > 1), "shared-keys", folder
    )
    return _salted_join_by_key(keyed, shared, "semi")


def _salted_join_by_key(
    keyed: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    is_hot = is_hot_key(groups, F.col("key"))
    return salted_join(
        keyed, groups.hint("shuffle_hash"), ["key"], is_hot, how, keyed.columns
    )


def _with_units(suspects: DataFrame, texts: DataFrame, match: LineMatch) -> DataFrame:
    """``place, units`` for the suspect lines."""
    split = texts.join(suspects.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "numbers", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    picked = F.transform(
        "numbers",
        lambda at: F.struct(at.alias("line_no"), F.get("lines", at).alias("line")),
    )
    units = match.units(
        F.btrim(F.coalesce("line", F.lit("")), F.lit(_WHITESPACE_CHARS))
    )
    lines = split.select("doc_id", F.inline(picked))
    return lines.select(
        F.struct("doc_id", "line_no").alias("place"), units.alias("units")
    )


def _find_near_duplicates(
    suspects: DataFrame, max_edits: int, folder: str
) -> DataFrame:
    """``place, earlier, edits`` for the lines that have an earlier one within the bound."""
    sharing = _filter_duplicate_keys(_variant_keys(suspects, max_edits), folder)
    variants = stage(sharing, "variants", folder)
    summary = F.min("place").alias("earlier"), F.count("*").alias("count")
    earliest = stage(variants.groupBy("key").agg(*summary), "earliest", folder)
    pairs = _salted_join_by_key(variants, earliest).filter(
        F.col("earlier") < F.col("place")
    )
    edits = edit_distance(F.col("units"), F.col("earlier_units"), max_edits)
    measured = salted_join(
        pairs.select("place", "earlier").distinct().join(suspects, "place"),
        suspects.toDF("earlier", "earlier_units"),
        ["earlier"],
        is_hot_key(earliest, F.xxhash64("earlier")),
        part_by=["place"],
    ).select("place", "earlier", edits.alias("edits"))
    verified = F.min(F.when(F.col("edits") <= max_edits, F.struct("earlier", "edits")))
    matches = measured.groupBy("place").agg(verified.alias("match"))
    return matches.filter(F.col("match").isNotNull()).select("place", "match.*")


def _variant_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """``place, key`` for every way to leave ``max_edits`` gaps in a line.

    A gap stands for a deleted unit: the line's own, or one that only its partner has. A key is
    the XOR of the hashes of the remaining units with their positions. The last gap is never
    written out, as running XORs give each of its keys in constant time.
    """
    variants = lines.withColumn("variant", F.lit(0))
    for _ in range(max_edits - 1):
        variants = _expand_gap_variants(variants)
    units = variants.repartition("place", "variant").select(
        "place",
        "variant",
        F.posexplode(F.concat("units", _gap_marker())).alias("at", "unit"),
    )

    def hashed(position: Column) -> Column:
        return F.when(F.col("unit").isNull(), 0).otherwise(F.xxhash64("unit", position))

    here = hashed(F.col("at")).alias("here")
    moved = hashed(F.col("at") + 1).alias("moved")
    hashes = units.select("place", "variant", "at", here, moved)
    backwards = Window.partitionBy("place", "variant").orderBy(F.desc("at"))
    rest = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = backwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = hashes.select(
        "place",
        "here",
        F.bit_xor("here").over(line).alias("whole"),
        F.bit_xor(F.col("here").bitwiseXOR(F.col("moved")))
        .over(rest)
        .alias("rest_moved"),
    )
    keys = [
        F.col("whole").bitwiseXOR(F.col(change)) for change in ("here", "rest_moved")
    ]
    return sums.select("place", F.explode(F.array_distinct(F.array(keys))).alias("key"))


def _expand_gap_variants(variants: DataFrame) -> DataFrame:
    """Even cuts put the gap between two units, and odd cuts in the place of one."""
    units, cut = F.col("units"), F.col("cut")
    before = F.slice(units, 1, F.shiftright(cut, 1))
    after = F.slice(units, F.shiftright(cut + 1, 1) + 1, F.size(units))
    return variants.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), 2 * F.size(units)))
    ).select(
        "place",
        F.concat(before, _gap_marker(), after).alias("units"),
        F.xxhash64("variant", cut).alias("variant"),
    )


def _gap_marker() -> Column:
    return F.array(F.lit(None).cast("string"))
