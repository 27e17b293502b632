import pytest

from tests.support import plain
from topicloom.queries import catalog


@pytest.fixture(scope="module", params=["sample_data", "odd_data"])
def site(request):
    return plain.InMemoryTables(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def training_rows(site):
    return site.training_rows(site.posts)


@pytest.fixture(scope="module")
def ask(spark, site):
    """Return a function that runs a query on ``site``, checks its schema and collects its rows."""

    def run_query(query_name, expected_schema):
        result_df = catalog()[query_name](spark, site.folder)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return result_df.collect()

    return run_query
