import itertools

import pytest

from tests.support.tables import write_parquet_file
from topicloom import schemas


@pytest.fixture
def land(at):
    """Return a function that writes each batch of rows to a new file in ``deliveries``."""
    file_counter = itertools.count()

    def write_batches(*batches):
        for rows in batches:
            write_parquet_file(
                at("deliveries", f"{next(file_counter)}.parquet"),
                rows,
                schemas.DELIVERIES,
            )

    return write_batches
