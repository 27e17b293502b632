"""Streaming aggregation tests. Deliveries arrive newest first, and each stream restarts midway."""

import os
from functools import partial

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.faults import stopped_at
from tests.support.tables import read_table, write_tables
from topicloom.queries import streams_sql
from topicloom.sources.tables import Tables, resolve_table_path
from topicloom.streaming import counting
from topicloom.streaming.counting import RunningTotals


@pytest.fixture
def parts(odd_data):
    """Split the deliveries into three batches by delivery date, newest first."""
    rows = read_table(odd_data, "daily_posts")
    day_groups = [(6, 7), (4, 5), (2, 3)]
    return [
        [row for row in rows if row["delivered_at"].day in days] for days in day_groups
    ]


def test_redelivered_question_is_counted_once_on_its_event_date(
    spark, odd_data, parts, land, at
):
    run = partial(
        counting.update_daily_tag_counts, spark, at("deliveries"), odd_data, at("state")
    )
    land(parts[0] + parts[1])
    with stopped_at(RunningTotals, "add", afterwards=True):
        run()
    land(parts[2])
    with stopped_at(RunningTotals, "apply"):
        run()
    land(parts[2])
    assert_matches_sql(run(), streams_sql.STREAM_DAILY_TAG_COUNTS, odd_data)


def test_term_weights_read_archive_only_on_first_run(spark, odd_data, parts, land, at):
    run = partial(
        counting.update_term_weights,
        spark,
        at("deliveries"),
        state=at("state"),
        stop_words=resolve_table_path(odd_data, "stop_words"),
        files_per_batch=1,
    )
    land(parts[0])
    with stopped_at(RunningTotals, "add", afterwards=True):
        run(odd_data)
    land(*parts[1:])
    staging_without_posts = write_tables(at("staging"))
    assert_matches_sql(
        run(staging_without_posts), streams_sql.STREAM_TERM_IDF, odd_data
    )


def test_counts_are_empty_before_first_delivery(spark, odd_data, model_folder, at):
    os.mkdir(at("none"))
    report_df = counting.update_topic_report(
        spark, at("none"), model_folder, at("report"), at("a")
    )
    assert report_df.isEmpty()
    assert counting.update_daily_tag_counts(
        spark, at("none"), odd_data, at("b")
    ).isEmpty()
