import random
import textwrap

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, sample_zipf_words, vocabulary
from tests.support.compare import collect_sorted_rows
from topicloom.llm.alignment import GAP, MATCH, MISMATCH, banded_alignment
from topicloom.llm.license_scan import (
    TemplateIndex,
    read_templates,
    scan_licenses,
    winnow,
)
from topicloom.llm.license_templates import TEMPLATES, Template

WORDS = vocabulary(500)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=10).map(np.array)
MIT = TEMPLATES[0].text.split()


def matches(*texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return list(TemplateIndex(TEMPLATES, 0.5).matches(batch))


def full_alignment_score(pattern, text):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        diagonal = scores[i, j] + (MATCH if pattern[i] == text[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_wide_band_matches_full_alignment(pattern, text):
    alignment = banded_alignment(pattern, text, -12, 12)
    assert alignment.score == full_alignment_score(pattern, text)
    assert not alignment.score or alignment.score == full_alignment_score(
        pattern, text[slice(*alignment[2:])]
    )


@given(SEQUENCES, st.integers(1, 4))
@settings(deadline=None)
def test_winnowing_selects_minimum_hash_in_every_window(hashes, window_size):
    positions = winnow(hashes, window_size)
    for start in range(max(len(hashes) - window_size + 1, 1)):
        window_positions = positions[
            (positions >= start) & (positions < start + window_size)
        ]
        assert (
            hashes[window_positions].min() == hashes[start : start + window_size].min()
        )


def test_distinguishes_all_templates_inside_code_comments():
    wrapper = textwrap.TextWrapper(40, break_long_words=False)
    wrapped = [wrapper.wrap(" ".join(template.text.split())) for template in TEMPLATES]
    texts = ["İ 😀 /* " + "\n * ".join(lines) + " */ int main;" for lines in wrapped]
    actual = matches(*texts)
    assert [(m["license"], m["form"], m["coverage"]) for m in actual] == [
        (template.license, template.form, 1) for template in TEMPLATES
    ]
    expected_spans = [
        (7, len(text.removesuffix(" */ int main;").rstrip("./"))) for text in texts
    ]
    assert [(match["start"], match["end"]) for match in actual] == expected_spans


def test_reports_coverage_for_edited_and_truncated_licenses():
    rng = random.Random(0)
    edited = [[w if rng.random() < 0.85 else "other" for w in MIT] for _ in range(50)]
    with_extra_clause = MIT[:80] + WORDS[:30] + MIT[80:]
    truncated = MIT[:110]
    actual = matches(*map(" ".join, [with_extra_clause, truncated, *edited]))
    assert [match["license"] for match in actual] == ["MIT"] * 52
    assert actual[0]["coverage"] == 1 and 0.65 < actual[1]["coverage"] < 0.7
    assert all(0.7 < match["coverage"] < 0.95 for match in actual[2:])


def test_ignores_fragments_shuffled_words_and_license_mentions():
    shuffled = random.Random(0).sample(MIT, len(MIT))
    assert not matches(
        " ".join(MIT[:30]), " ".join(shuffled), "A license from MIT, all rights"
    )


def test_reports_every_occurrence_in_every_row(spark):
    filler = " ".join(sample_zipf_words(random.Random(1), WORDS, 100_000))
    license_text = " ".join(MIT)
    rows = [
        *EDGE_CASE_TEXTS,
        (10, f"{license_text} {license_text} {filler} All rights reserved."),
    ]
    rows += [(None, "CC BY 4.0"), (11, "CC BY-NC 4.0"), (11, "CC BY-NC 4.0")]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "license", "start"
    ) == [
        (None, "CC-BY-4.0", 0),
        (10, "LicenseRef-All-Rights-Reserved", 2 * len(license_text) + len(filler) + 3),
        (10, "MIT", 0),
        (10, "MIT", len(license_text) + 1),
        *[(11, "CC-BY-NC-4.0", 0)] * 2,
    ]


def test_matches_custom_templates_from_directory_alongside_built_ins(spark, tmp_path):
    # Synthetic license text for this test.
    license_text = " ".join(WORDS[:200])
    (tmp_path / "House-1.0.txt").write_text(license_text)
    (tmp_path / "README.md").write_text("Not a licence")
    custom_templates = read_templates(spark, str(tmp_path))
    assert custom_templates == [Template("House-1.0", "terms", license_text)]
    docs = documents(spark, [" ".join(WORDS[50:200]), " ".join(MIT)])
    result_df = scan_licenses(docs, [*TEMPLATES, *custom_templates])
    assert collect_sorted_rows(result_df, "license", "coverage") == [
        ("House-1.0", 0.75),
        ("MIT", 1),
    ]


def test_ties_break_by_template_order_and_empty_input_returns_no_rows(spark):
    custom_templates = [
        Template(name, "statement", "for house use only") for name in ("B", "A")
    ]
    docs = documents(spark, ["For house use only!"])
    assert collect_sorted_rows(scan_licenses(docs, custom_templates), "license") == [
        ("B",)
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
