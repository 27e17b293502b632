from functools import partial
from pathlib import Path

import pytest

from tests.support import odd_rows
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.tables import (
    POST_TYPES,
    SCHEMAS,
    make_delivery,
    files_below,
    create_df,
    post,
    write_parquet_file,
    write_landing_files,
)
from topicloom import schemas
from topicloom.plans.ingest import (
    STAGING_SCHEMAS,
    copy_dimensions,
    copy_landed_posts,
    profile_staging,
    read_lake_table,
    stage_lake,
)
from topicloom.plans.layout import Lake
from topicloom.queries.loading import posts_type_conversion
from topicloom.sources.parquet import read_parquet
from topicloom.sources.storage import Storage
from topicloom.sources.tables import Tables, resolve_table_path
from topicloom.sources.versions import VersionedFolder


@pytest.fixture(scope="module")
def lake(spark, odd_data, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ingest")
    copy_dimensions(spark, odd_data, str(base_dir / "lake"))
    landing_dir = write_landing_files(base_dir / "landing", [make_delivery(1, post(1))])
    copy_landed_posts(spark, landing_dir, str(base_dir / "lake"))
    return str(base_dir / "lake")


@pytest.fixture
def copy(spark, at):
    return partial(copy_landed_posts, spark, at("landing"), at("lake"))


@pytest.fixture
def land(at):
    """Return a function that writes posts with the given IDs to one file under ``landing/Posts``."""

    def write_posts(name, *ids):
        return write_parquet_file(
            at("landing/Posts", name), [*map(post, ids)], schemas.POSTS
        )

    return write_posts


@pytest.fixture
def seen_from_outside(spark, at):
    """Return a function that reads post IDs directly from the lake, asserting directory and glob reads match."""

    def read_post_ids():
        paths = at("lake/posts"), at("lake/posts/*")
        dir_rows, glob_rows = (
            collect_sorted_rows(spark.read.parquet(path), "id") for path in paths
        )
        assert dir_rows == glob_rows
        return [post_id for (post_id,) in dir_rows]

    return read_post_ids


def test_daily_copy_reads_only_posts_parquet_files_and_is_idempotent(spark, at):
    landing_dir = write_landing_files(at("landing"), odd_rows.DELIVERIES)
    for _ in range(2):
        copy_landed_posts(spark, landing_dir, at("lake"))
    copied_df = read_parquet(spark, Lake.at(at("lake")).posts)
    expected_rows = [
        row
        for row in odd_rows.DELIVERIES
        if row["row_id"] not in odd_rows.INVALID_ROW_IDS
    ]
    assert copied_df.schema == schemas.LANDED_POSTS
    assert collect_sorted_rows(copied_df) == collect_sorted_rows(
        create_df(spark, expected_rows, schemas.LANDED_POSTS)
    )


def test_copy_incrementally_syncs_lake_with_landing_zone(
    copy, land, seen_from_outside, at
):
    land("a.parquet", 1)
    copy()
    initial_files = files_below(at("lake"))
    copy()
    assert files_below(at("lake")) == initial_files
    path_to_delete = land("deep/b.parquet", 2)
    land("c.parquet", 3)
    copy()
    assert seen_from_outside() == [1, 2, 3]
    Path(path_to_delete).unlink()
    land("c.parquet", 4, 4)
    copy()
    assert seen_from_outside() == [1, 4, 4]
    assert initial_files.items() <= files_below(at("lake")).items()


def test_commit_marker_lists_only_versions_and_manifest_lists_files(
    spark, copy, land, at
):
    for name in "ab":
        land(f"{name}.parquet", 1)
        copy()
    history = VersionedFolder(spark, at("lake/_history/posts"))
    first_version, second_version = history.version_names()
    assert history.current().notes == {"shown": [first_version, second_version]}
    manifest_df = spark.read.parquet(at("lake/_history/posts/copied_files"))
    assert collect_sorted_rows(manifest_df, "path", "version") == [
        ("a.parquet", first_version),
        ("b.parquet", second_version),
    ]


def test_interrupted_copy_never_exposes_duplicate_rows(
    copy, land, seen_from_outside, at
):
    land("a.parquet", 1)
    copy()
    land("a.parquet", 1, 2)
    land("b.parquet", 3)
    with stopped_at(VersionedFolder, "commit"):
        copy()
    assert seen_from_outside() == [1]

    def is_published_path(_storage, _source, target):
        return target.startswith(at("lake/posts"))

    with stopped_at(Storage, "replace_file", when=is_published_path, afterwards=True):
        copy()
    assert seen_from_outside() in ([1, 2], [3])
    copy()
    assert seen_from_outside() == [1, 2, 3]


def test_copies_hidden_and_special_character_paths_but_skips_uncommitted_files(
    copy, land
):
    for post_id, name in enumerate(
        ["_retry/a", "_b", ".c", "{d}[1]*", "_temporary/0/e"]
    ):
        land(f"{name}.parquet", post_id)
    assert collect_sorted_rows(copy(), "id") == [(0,), (1,), (2,), (3,)]


def test_copies_hidden_files_on_executors(copy, land, monkeypatch):
    monkeypatch.delattr(Storage, "copy_file")
    for post_id, name in enumerate(["_a", "deep/_a", ".b 100%+[1]", "c"]):
        land(f"{name}.parquet", post_id)
    assert collect_sorted_rows(copy(), "id") == [(0,), (1,), (2,), (3,)]


def test_copies_hidden_files_from_hadoop_only_filesystem(spark, land, configure, at):
    land("_a.parquet", 1)
    configure({"fs.viewfs.mounttable.hidden.link./landing": f"file://{at('landing')}"})
    assert collect_sorted_rows(
        copy_landed_posts(spark, "viewfs://hidden/landing", at("lake")), "id"
    ) == [(1,)]


def test_copy_converts_legacy_files_to_target_schema(spark, copy, odd_data, at):
    conforming_rows = [make_delivery(1, post(1, "", score=1.5))]
    write_landing_files(at("landing"), conforming_rows)
    write_parquet_file(
        at("landing/Posts/x/old.parquet"),
        odd_rows.LEGACY_POSTS,
        SCHEMAS["legacy_posts"],
    )
    converted_rows = [
        (None, *row)
        for row in collect_sorted_rows(posts_type_conversion(spark, odd_data))
    ]
    assert collect_sorted_rows(copy()) == converted_rows + collect_sorted_rows(
        create_df(spark, conforming_rows, schemas.LANDED_POSTS)
    )


def test_dimension_is_refreshed_even_if_another_fails(spark, odd_data, at):
    copy_dimensions(spark, odd_data, at("lake"))
    write_parquet_file(
        at("no-users", "posttypes.parquet"),
        [{"id": 8, "type": "New"}],
        schemas.POST_TYPES,
    )
    with pytest.raises(ExceptionGroup, match="1 of 2"):
        copy_dimensions(spark, at("no-users"), at("lake"))
    assert collect_sorted_rows(read_lake_table(spark, at("lake"), "posttypes")) == [
        (8, "New")
    ]
    assert collect_sorted_rows(spark.read.csv(at("lake/posttypes/*"), header=True)) == [
        ("8", "New")
    ]
    assert read_lake_table(spark, at("lake"), "users").count() == len(odd_rows.USERS)


def test_overwrites_staged_tables_only_when_replace_is_set(spark, lake, at):
    snapshot_path = write_parquet_file(at("snapshot.parquet"), [post(2)], schemas.POSTS)
    stage_lake(spark, lake, at("staging"))
    with pytest.raises(FileExistsError):
        stage_lake(spark, lake, at("staging"), posts=snapshot_path)
    assert collect_sorted_rows(Tables(spark, at("staging")).posts(), "id") == [(1,)]
    stage_lake(spark, lake, at("staging"), posts=snapshot_path, replace=True)
    assert collect_sorted_rows(Tables(spark, at("staging")).posts(), "id") == [(2,)]


def test_stages_posts_from_subdirectories(spark, lake, land, at):
    for post_id, name in enumerate(["a", "2024/b", "day=2024-03-01/c"]):
        land(f"{name}.parquet", post_id)
    stage_lake(spark, lake, at("staging"), posts=at("landing/Posts"))
    assert collect_sorted_rows(Tables(spark, at("staging")).posts(), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_stages_nothing_if_any_table_fails(spark, lake, at):
    Path(at("broken.parquet")).write_text("damaged on purpose for this test")
    with pytest.raises(ExceptionGroup, match="1 of 3"):
        stage_lake(spark, lake, at("staging"), posts=at("broken.parquet"))
    assert list(Path(at("staging")).iterdir()) == []


def test_staging_profile_reports_row_null_and_distinct_counts(spark, lake, at):
    def drop_empty_strings(rows):
        return [
            {name: value for name, value in row.items() if value != ""} for row in rows
        ]

    snapshot_path = write_parquet_file(
        at("snapshot.parquet"), odd_rows.POSTS, schemas.POSTS
    )
    stage_lake(spark, lake, at("staging"), posts=snapshot_path)
    tables = {
        "posts": odd_rows.POSTS,
        "posttypes": drop_empty_strings(POST_TYPES),
        "users": drop_empty_strings(odd_rows.USERS),
    }
    values_by_column = {
        (table, name): [row.get(name) for row in rows]
        for table, rows in tables.items()
        for name in STAGING_SCHEMAS[table].names
    }
    assert collect_sorted_rows(profile_staging(spark, at("staging"))) == sort_rows(
        (*column, len(values), values.count(None), len(set(values) - {None}))
        for column, values in values_by_column.items()
    )


def test_stages_users_from_malformed_records(spark, lake, odd_data, at):
    stage_lake(
        spark,
        lake,
        at("staging"),
        user_records=resolve_table_path(odd_data, "user_export"),
    )
    users_df = Tables(spark, at("staging")).read("users")
    assert users_df.schema == schemas.USERS
    assert collect_sorted_rows(users_df.filter("id >= 72"), "id", "age") == [
        (72, None),
        (73, 30),
        (74, None),
    ]
