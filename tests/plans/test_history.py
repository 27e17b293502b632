from functools import partial

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.tables import (
    day,
    make_delivery,
    post,
    write_parquet_file,
    write_tables,
)
from topicloom import schemas
from topicloom.plans.history import PostHistory, export_posts_as_of, update_history
from topicloom.queries.archive_sql import POST_STATE_HISTORY
from topicloom.sources.tables import resolve_table_path
from topicloom.sources.versions import VersionedFolder

SNAPSHOT = [post(1, "first"), post(1, "first"), post(2, "edited", lasteditdate=day(2))]
LATER_DELIVERIES = [
    make_delivery(1, post(1, "first"), on=6),
    make_delivery(2, post(3, "again"), on=6),
]
EARLIER_DELIVERIES = [
    make_delivery(3, post(1, "overtaken"), on=4),
    make_delivery(4, post(1, "second"), on=4),
    make_delivery(5, post(2, "stale", lasteditdate=day(1)), on=4),
    make_delivery(6, post(3, "again"), on=5),
]


def test_update_history_handles_out_of_order_and_duplicate_deliveries(spark, at):
    input_dir = write_tables(
        at("in"), posts=SNAPSHOT, daily_posts=EARLIER_DELIVERIES + LATER_DELIVERIES
    )
    update = partial(
        update_history,
        spark,
        resolve_table_path(input_dir, "posts"),
        table=at("history"),
    )
    initial_rows = collect_sorted_rows(
        update(
            write_parquet_file(
                at("later.parquet"), LATER_DELIVERIES, schemas.DELIVERIES
            )
        )
    )
    backfill_path = write_parquet_file(
        at("rest.parquet"),
        EARLIER_DELIVERIES + LATER_DELIVERIES[1:],
        schemas.DELIVERIES,
    )
    with stopped_at(VersionedFolder, "commit"):
        update(backfill_path)
    assert (
        collect_sorted_rows(PostHistory(spark, at("history")).versions())
        == initial_rows
    )

    history_df = update(backfill_path)
    assert_matches_sql(history_df, POST_STATE_HISTORY, input_dir)
    assert collect_sorted_rows(
        history_df, "id", "version", "body", "valid_from", "valid_to"
    ) == [
        (1, 1, "first", None, day(4)),
        (1, 2, "second", day(4), day(6)),
        (1, 3, "first", day(6), None),
        (2, 1, "edited", None, None),
        (3, 1, "again", day(5), None),
    ]
    as_of_df = export_posts_as_of(spark, at("history"), "2024-03-04", at("as-of"))
    assert collect_sorted_rows(as_of_df, "id", "body") == [(1, "second"), (2, "edited")]
