from functools import partial

from tests.support import odd_rows
from tests.support.compare import sort_rows, collect_sorted_rows
from topicloom import schemas
from topicloom.plans.users import refresh_users, users_table, validate_user_records
from topicloom.sources.parquet import read_parquet
from topicloom.sources.tables import resolve_table_path


def test_every_record_is_accepted_quarantined_verbatim_or_skipped(spark, odd_data, at):
    export_path = resolve_table_path(odd_data, "user_export")
    validation = validate_user_records(
        spark, export_path, at("accepted"), at("quarantine")
    )
    assert validation.counts() == {"accepted": 7, "rejected": 9, "skipped": 3}
    assert read_parquet(spark, at("accepted")).drop("record_id").schema == schemas.USERS
    quarantined = collect_sorted_rows(
        read_parquet(spark, at("quarantine")), *schemas.TEXT_RECORDS.names
    )
    assert quarantined == [
        tuple(record.values()) for record in odd_rows.USER_RECORDS[10:]
    ]


def test_refresh_syncs_with_source_and_is_idempotent(spark, odd_data, at):
    refresh = partial(
        refresh_users,
        spark,
        odd_data,
        resolve_table_path(odd_data, "user_export"),
        at("t"),
    )
    expected = sort_rows(
        [user.get(name) or None for name in schemas.USERS.names]
        for user in odd_rows.USERS
    )
    changes = {user_id: change for user_id, *change in refresh().collect()}
    assert not changes.keys() & {1, 2, 3}
    assert changes[4] == ["update", "location,reputation"]
    assert (changes[6], changes[70]) == (["insert", None], ["delete", None])
    assert collect_sorted_rows(users_table(spark, at("t")).read()) == expected
    assert refresh().isEmpty()
    assert collect_sorted_rows(users_table(spark, at("t")).read()) == expected
