import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.query_plans import plan_of
from topicloom.llm import frames
from topicloom.llm.line_dedup import (
    LineMatch,
    dedup_lines,
    edit_distance,
    repeated_lines,
)
from topicloom.sources.literal import create_literal_df


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, unit in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, candidate in enumerate(right):
            row.append(
                min(prev_row[j] + (unit != candidate), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def edits_if_matching(left, right, match):
    units = [
        line.split() if match.unit == "word" else line.strip() for line in (left, right)
    ]
    if left.strip() == right.strip():
        return 0
    if (
        min(map(len, units)) >= match.min_units
        and reference_edit_distance(*units) <= match.max_edits
    ):
        return reference_edit_distance(*units)
    return None


@pytest.mark.parametrize(
    "match",
    [LineMatch(), LineMatch(2, "word", 5), LineMatch(1, "character", 9), LineMatch(0)],
)
def test_repeated_lines_returns_exactly_the_lines_with_an_earlier_match(spark, match):
    rng = random.Random(0)
    words = ["a", "é", "bb", "c"][: 2 + max(match.max_edits, 1)]

    def generate_line():
        return rng.choice([" "] * 9 + ["  "]).join(
            rng.choices(words, k=rng.randint(0, 9))
        )

    lines = {
        (doc_id, i): generate_line() + rng.choice(["", " \r"])
        for doc_id in range(60)
        for i in range(5)
    }
    texts = ["\n".join(lines[doc_id, i] for i in range(5)) for doc_id in range(60)]
    actual = collect_sorted_rows(repeated_lines(documents(spark, texts), match))
    assert [row[:2] for row in actual] == [
        position
        for position, line_text in lines.items()
        if line_text.strip()
        and any(
            edits_if_matching(line_text, lines[p], match) is not None
            for p in lines
            if p < position
        )
    ]
    assert {row[4] for row in actual} == set(range(match.max_edits + 1))
    for row in actual:
        assert row[2:4] < row[:2]
        assert row[4] == edits_if_matching(lines[row[:2]], lines[row[2:4]], match)


def test_deduplicates_skewed_boilerplate_without_python_udfs(spark, monkeypatch):
    stored_dfs, original_store = [], frames.store
    monkeypatch.setattr(
        frames,
        "store",
        lambda df, path: stored_dfs.append(df) or original_store(df, path),
    )
    long_line = " ".join(f"w{n}" for n in range(50_000))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Home"),
        (10, "Home"),
        (10, "Home"),
        (11, long_line),
    ]
    pages = [
        (n, f"own {n}\n\nThis is page {n} of many\nHome\n") for n in range(100, 3_000)
    ]
    docs = documents(spark, [*unchanged_rows, (12, f"{long_line} more"), *pages])
    docs = docs.withColumn("removed_lines", F.lit(1))
    result_df = dedup_lines(docs)
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "removed_lines"
    ) == sort_rows(
        [(*row, []) for row in unchanged_rows]
        + [(12, "", [0]), (100, "own 100\n\nThis is page 100 of many\n", [3])]
        + [(n, f"own {n}\n\n", [2, 3]) for n in range(101, 3_000)]
    )
    for plan in map(plan_of, [*stored_dfs, result_df]):
        assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_empty_input_returns_no_rows_and_filter_does_not_recompute_split(spark, at):
    documents(spark, []).write.parquet(at("none"))
    filtered_df = dedup_lines(spark.read.parquet(at("none"))).filter(
        F.col("text") != ""
    )
    assert plan_of(filtered_df).count("split(") == 1
    assert filtered_df.isEmpty()


def test_banded_edit_distance_matches_reference_up_to_max_edits(spark):
    rng = random.Random(1)
    pairs = [[rng.choices("ab", k=rng.randint(0, 6)) for _ in "12"] for _ in range(500)]
    pairs_df = create_literal_df(spark, "one array<string>, other array<string>", pairs)
    actual = pairs_df.select(edit_distance(F.col("one"), F.col("other"), 2)).collect()
    assert [distance for (distance,) in actual] == [
        min(reference_edit_distance(*pair), 3) for pair in pairs
    ]
