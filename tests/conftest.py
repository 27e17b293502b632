"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.support import corpus, odd_rows
from tests.support.tables import write_tables
from topicloom.model.settings import ModelSettings
from topicloom.model.store import ModelStore
from topicloom.plans.training import train_topic_model
from topicloom.session import build_session
from topicloom.sources.tables import resolve_table_path

pytest.register_assert_rewrite("tests.support.compare")

# The tests run thousands of tiny query plans, too short to benefit from the JVM's optimising JIT.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "topicloom tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the provided sample dataset of about a thousand questions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write a dataset of the edge cases the schemas allow, plus enough normal rows for training."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        posts=odd_rows.POSTS + corpus.posts(),
        daily_posts=odd_rows.DELIVERIES + corpus.deliveries(),
        legacy_posts=odd_rows.LEGACY_POSTS,
        users=odd_rows.USERS,
        user_export=odd_rows.USER_RECORDS,
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), posttypes=[], stop_words=[])


@pytest.fixture(scope="session")
def corpus_data(tmp_path_factory):
    """Write a dataset of questions on three easily separable topics."""
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(data_dir, posts=corpus.posts(), daily_posts=corpus.deliveries())


@pytest.fixture(scope="session")
def model_folder(spark, corpus_data, tmp_path_factory):
    """Train on ``corpus_data`` and return the model store path. Tests must not modify the store."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    stop_words_path = resolve_table_path(corpus_data, "stop_words")
    settings = ModelSettings(penalty=0.01, max_iterations=15)
    train_topic_model(
        spark, corpus_data, model_dir, stop_words=stop_words_path, settings=settings
    )
    return model_dir


@pytest.fixture(scope="session")
def model(spark, model_folder):
    return ModelStore(spark, model_folder).load()


@pytest.fixture
def at(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda *parts: str(tmp_path.joinpath(*parts))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
