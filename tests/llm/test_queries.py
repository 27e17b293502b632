"""Validate queries on the sample tables against DuckDB results or expected invariants."""

import hashlib
import math
import zlib
from pathlib import Path
from statistics import mean

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.tables import read_table
from topicloom.llm import queries, queries_sql
from topicloom.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(sample_data):
    return {row["doc_id"]: row for row in read_table(sample_data, "documents")}


def run_sql(statement, folder):
    """Run a SQL statement in DuckDB and return its column names and sorted rows."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings", "pages", "benchmark"):
            conn.read_parquet(str(Path(folder) / f"{table_name}.parquet")).create_view(
                table_name
            )
        result = conn.sql(statement)
        return result.columns, sort_rows(result.fetchall())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.document_lm_scores, queries_sql.UNIGRAM_SCORES),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    columns, expected = run_sql(statement, sample_data)
    actual = collect_sorted_rows(query(spark, sample_data), *columns)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-9),
        )


def test_packs_all_tokens_with_near_minimal_padding(
    spark, sample_data, docs, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, doc in docs.items():
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk)) for i, chunk in chunks
        ]
    rows = queries.packed_documents(spark, sample_data).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len({row.sequence_id for row in rows}) <= min_sequences + 1


def test_benchmark_leaks_match_all_pairs_comparison(spark, sample_data):
    _, expected = run_sql(queries_sql.VERBATIM_LEAKS, sample_data)
    leaks_df = queries.benchmark_leaks(spark, sample_data)
    assert expected and collect_sorted_rows(leaks_df, "doc_id", "item_id") == expected


def test_cli_writes_license_id_for_each_notice(spark, sample_data, docs, at):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = {
        (doc_id, name)
        for doc_id in docs
        for name, notice in notices.items()
        if notice in docs[doc_id]["text"]
    }
    main(["licenses", sample_data, at("licenses")])
    result_df = spark.read.parquet(at("licenses"))
    assert set(collect_sorted_rows(result_df, "doc_id", "license")) == expected


def test_predicts_language_of_held_out_documents(spark, sample_data, docs):
    rows = queries.document_languages(spark, sample_data).collect()
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert (
        mean(row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out)
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)
