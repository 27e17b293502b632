import os
import shutil
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.support import corpus, odd_rows
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import uncommit_last_batch, stopped_at
from tests.support.tables import (
    SCHEMAS,
    make_delivery,
    create_examples_df,
    files_below,
    create_df,
    post,
    read_table,
    write_parquet_file,
    write_landing_files,
)
from topicloom import schemas
from topicloom.model.fitting import fit_topic_model
from topicloom.model.scoring import score_posts
from topicloom.model.store import ModelStore
from topicloom.plans.ingest import copy_landed_posts
from topicloom.queries.streams_sql import STREAM_TRAINING_ROWS
from topicloom.sources.landing import list_landed_files
from topicloom.sources.parquet import read_posts
from topicloom.sources.versions import VersionedFolder
from topicloom.streaming import runs
from topicloom.streaming.appending import (
    append_scores,
    append_training_rows,
    copy_new_posts,
    record_deliveries,
)


@pytest.fixture
def copy(spark, at):
    return partial(copy_new_posts, spark, at("landing"), at("lake"), at("progress"))


def test_landed_files_are_copied_exactly_once_across_runs_and_replays(spark, copy, at):
    write_landing_files(at("landing"), odd_rows.DELIVERIES)
    valid_rows = [
        row
        for row in odd_rows.DELIVERIES
        if row["row_id"] not in odd_rows.INVALID_ROW_IDS
    ]
    expected = collect_sorted_rows(create_df(spark, valid_rows, schemas.LANDED_POSTS))
    assert collect_sorted_rows(copy(files_per_batch=4)) == expected
    assert collect_sorted_rows(copy()) == expected
    uncommit_last_batch(at("progress"))
    assert collect_sorted_rows(copy()) == expected


def test_late_arriving_file_with_year_old_mtime_is_copied(copy, at):
    write_landing_files(at("landing"), [make_delivery(1, post(1))])
    copy()
    write_landing_files(
        at("landing"), [make_delivery(2, post(1), file_path="Posts/retry/late.parquet")]
    )
    late_file = at("landing", "Posts/retry/late.parquet")
    one_year_ago = os.path.getmtime(late_file) - 365 * 86_400
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert collect_sorted_rows(copy(), "row_id", "id") == [(1, 1), (2, 1)]


def test_stream_resumes_from_full_copy_with_hidden_files_and_schema_drift(
    spark, copy, at
):
    copy_landed_posts(
        spark,
        write_landing_files(at("landing"), [make_delivery(1, post(1))]),
        at("lake"),
    )
    write_landing_files(
        at("landing"), [make_delivery(2, post(2), file_path="Posts/_retry/a.parquet")]
    )
    write_parquet_file(
        at("landing/Posts/b.parquet"),
        [{"id": 3, "score": " 7"}],
        SCHEMAS["legacy_posts"],
    )
    with stopped_at(VersionedFolder, "commit"):
        copy()
    assert collect_sorted_rows(spark.read.parquet(at("lake/posts")), "id") == [(1,)]
    assert collect_sorted_rows(copy(), "id", "score") == [(1, None), (2, None), (3, 7)]
    with pytest.raises(ValueError, match="_retry/a.parquet"):
        record_deliveries(spark, at("landing"), at("deliveries"), at("more"))


def test_batch_and_streaming_copies_resume_from_file_list_in_commit_marker(
    spark, copy, at
):
    landed_file = write_parquet_file(
        at("landing/Posts/a.parquet"), [post(1)], schemas.POSTS
    )
    with VersionedFolder(spark, at("lake/_history/posts")).new_version() as version:
        shutil.copy(landed_file, Path(version.path, "part-0.parquet"))
        version.notes["shown"] = {version.name: list_landed_files(spark, at("landing"))}
    write_parquet_file(at("landing/Posts/b+c 100%.parquet"), [post(2)], schemas.POSTS)
    Path(at("landing/Posts/empty.parquet")).touch()
    assert collect_sorted_rows(copy(), "id") == [(1,), (2,)]
    files_before = files_below(at("lake"))
    copy_landed_posts(spark, at("landing"), at("lake"))
    assert files_below(at("lake")) == files_before


def test_recorded_deliveries_include_source_metadata_and_feed_downstream_streams(
    spark, configure, corpus_data, at
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    path = "Posts/day=1/a+b 100%.parquet"
    landed_at = datetime(2024, 3, 2, 23, 30)
    file = write_parquet_file(
        at("landing", path), [post(1, "first"), post(1, "second")], schemas.POSTS
    )
    os.utime(file, (0, landed_at.replace(tzinfo=UTC).timestamp()))
    deliveries_df = record_deliveries(
        spark, at("landing"), at("deliveries"), at("progress")
    )
    assert deliveries_df.schema == schemas.DELIVERIES
    assert (
        collect_sorted_rows(deliveries_df, "file_path", "delivered_at")
        == [(path, landed_at)] * 2
    )
    Path(at("deliveries", "part-9.parquet")).write_text(
        "half written, made up for this test"
    )
    assert read_posts(spark, at("deliveries")).count() == 2
    training_df = append_training_rows(
        spark, at("deliveries"), corpus_data, at("rows"), at("more")
    )
    (first_id, first_text), (second_id, second_text) = collect_sorted_rows(
        training_df, "row_id", "text"
    )
    assert (first_text, second_text, second_id - first_id) == ("first", "second", 1)


def test_appended_training_rows_match_sql_over_all_deliveries(
    spark, odd_data, land, at
):
    deliveries = read_table(odd_data, "daily_posts")
    run = partial(
        append_training_rows, spark, at("deliveries"), odd_data, at("t"), at("progress")
    )
    land(deliveries[1::2])
    run()
    uncommit_last_batch(at("progress"))
    land(deliveries[::2])
    assert_matches_sql(run(), STREAM_TRAINING_ROWS, odd_data)


def test_streaming_scores_match_batch_scores(spark, model, model_folder, land, at):
    deliveries = odd_rows.DELIVERIES + corpus.deliveries()
    run = partial(
        append_scores, spark, at("deliveries"), model_folder, at("t"), at("progress")
    )
    land(deliveries[1::2])
    run()
    uncommit_last_batch(at("progress"))
    land(deliveries[::2])
    expected = score_posts(
        create_df(spark, deliveries, schemas.DELIVERIES), model
    ).collect()
    assert collect_sorted_rows(run()) == sorted(
        (row.row_id, row.id, row.delivered_at.date(), row.topic) for row in expected
    )


def test_backlog_is_scored_in_micro_batches_with_pinned_model(
    spark, monkeypatch, model_folder, land, at
):
    monkeypatch.setattr(runs, "BYTES_PER_BATCH", 1)
    store_path = shutil.copytree(model_folder, at("model"))
    run = partial(
        append_scores, spark, at("deliveries"), store_path, at("t"), at("progress")
    )
    rows = [
        make_delivery(n, post(n, corpus.make_topic_body("chess"))) for n in range(30)
    ]
    land(rows[:10], rows[10:20])
    run()
    ModelStore(spark, store_path).save(
        fit_topic_model(create_examples_df(spark, [(1, "", "other")]), [])
    )
    land(rows[20:])
    scores_df = run()
    assert collect_sorted_rows(scores_df, "topic") == [("chess",)] * 30
    # A single-file micro-batch writes one output file only if its rows were not shuffled.
    assert (
        len(list(Path(at("progress", "commits")).glob("[0-9]")))
        == len(scores_df.inputFiles())
        == 3
    )
