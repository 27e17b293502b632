import os
from functools import partial
from pathlib import Path

import pytest

from tests.support import corpus
from tests.support.compare import collect_sorted_rows
from tests.support.tables import ANSWER, make_delivery, post, write_landing_files
from topicloom.plans.reporting import (
    publish_topic_report,
    query_report,
    run_daily,
    top_topics,
)

REPORT = "topic,qty\nchess,3\nbaking,1\n"


@pytest.fixture
def daily(spark, model_folder, at):
    chess_post = post(1, corpus.make_topic_body("chess"))
    rows = [
        make_delivery(1, chess_post),
        make_delivery(2, chess_post, on=3),
        make_delivery(3, chess_post | {"id": 2, "posttypeid": ANSWER}),
        make_delivery(4, post(3, corpus.make_topic_body("baking"))),
        make_delivery(5, post(4, None)),
        make_delivery(
            6,
            post(5, corpus.make_topic_body("sailing")),
            file_path="Posts/a.parquet.tmp",
        ),
    ]
    landing = write_landing_files(at("landing"), rows)
    return partial(run_daily, spark, landing, at("lake"), model_folder, at("report"))


@pytest.fixture
def unsorted_report(at):
    Path(at("ml_result.csv")).write_text('topic,qty\nb,9\n"c, d",10\na,9\ne,1\n')
    return at()


def test_daily_job_is_idempotent(daily, at):
    for _ in range(2):
        assert collect_sorted_rows(daily(), "place", "topic", "qty") == [
            (1, "chess", 3),
            (2, "baking", 1),
        ]
        assert os.listdir(at("report")) == ["ml_result.csv"]
        assert Path(at("report", "ml_result.csv")).read_text() == REPORT


def test_report_is_not_published_after_failed_copy(daily, at):
    daily()
    original_mtime = Path(at("report", "ml_result.csv")).stat().st_mtime_ns
    Path(at("landing", "Posts", "broken.parquet")).write_text(
        "damaged on purpose for this test"
    )
    with pytest.raises(Exception, match="broken.parquet"):
        daily()
    assert Path(at("report", "ml_result.csv")).stat().st_mtime_ns == original_mtime


def test_report_counts_posts_in_all_subfolders(spark, model_folder, at):
    chess_post = post(1, corpus.make_topic_body("chess"))
    paths = ["a.parquet", "2024/b.parquet", "day=2024-03-01/c.parquet"]
    posts_path = write_landing_files(
        at("posts"), [make_delivery(1, chess_post, file_path=path) for path in paths]
    )
    assert collect_sorted_rows(
        publish_topic_report(spark, posts_path, model_folder, at("r"))
    ) == [("chess", 3, 1)]


def test_top_topics_ranks_numerically_regardless_of_row_order(spark, unsorted_report):
    assert collect_sorted_rows(top_topics(spark, unsorted_report, count=2)) == [
        (1, "c, d", 10),
        (2, "a", 9),
    ]


def test_query_report_runs_sql_with_row_limit(spark, unsorted_report):
    statement = "SELECT topic, qty + 1 FROM topic_report WHERE qty < 10 ORDER BY topic"
    result_df = query_report(spark, unsorted_report, statement, max_rows=2)
    assert collect_sorted_rows(result_df) == [("a", 10), ("b", 10)]
