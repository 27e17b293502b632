"""JDBC source tests. Derby runs embedded in the Spark process, so no server or port is needed."""

import pytest
from pyspark.sql.types import StructType

from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import partition_sizes
from tests.support.tables import POST_TYPES, day, create_df
from topicloom import schemas
from topicloom.plans.ingest import copy_dimensions, read_lake_table
from topicloom.sources.database import OPTION_PREFIX, Database

URL = "jdbc:derby:memory:site;create=true"

USERS = [
    {"ID": n, "DisplayName": f"user, {n}", "CreationDate": day(1)} for n in range(1, 41)
]
USERS += [{"ID": None, "DisplayName": "no id"}]


@pytest.fixture(scope="module", autouse=True)
def site_database(spark):
    user_schema = StructType.fromDDL("ID int, DisplayName string, CreationDate date")
    users_df = create_df(spark, USERS, user_schema)
    post_types_df = create_df(spark, POST_TYPES, schemas.POST_TYPES).toDF("ID", "Type")
    for name, df in {
        "users": users_df,
        "posttypes": post_types_df,
        "nobody": users_df.limit(0),
    }.items():
        df.coalesce(1).write.jdbc(URL, f"raw.{name}")


def test_reads_full_table_in_balanced_partitions(spark, configure):
    configure({f"{OPTION_PREFIX}numPartitions": "4"})
    users_df = Database(spark, URL, "raw").read("users")
    assert collect_sorted_rows(users_df, "ID") == [
        (None,),
        *[(n,) for n in range(1, 41)],
    ]
    assert len(partition_sizes(users_df)) == 4
    assert max(partition_sizes(users_df)) < 15


def test_empty_table_returns_no_rows(spark):
    assert Database(spark, URL, "raw").read("nobody").isEmpty()


def test_reads_connection_options_from_session_config(spark, configure):
    # Derby uses the user name as the default schema.
    configure({f"{OPTION_PREFIX}user": "raw"})
    assert Database(spark, URL).read("users").count() == len(USERS)


def test_copy_dimensions_reads_from_jdbc_source(spark, at):
    copy_dimensions(spark, URL, at("lake"), database_schema="raw")
    users_df = read_lake_table(spark, at("lake"), "users")
    assert users_df.count() == len(USERS)
    assert collect_sorted_rows(
        users_df.filter("id = 7"), "displayname", "creationdate", "age"
    ) == [("user, 7", day(1), None)]
    assert collect_sorted_rows(read_lake_table(spark, at("lake"), "posttypes")) == [
        (post_type["id"], post_type["type"] or None) for post_type in POST_TYPES
    ]
