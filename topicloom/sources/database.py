"""Full-table reads from a relational database over JDBC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Session settings with this prefix become JDBC options, e.g. spark.topicloom.jdbc.user.
# This keeps credentials out of job arguments.
OPTION_PREFIX = "spark.topicloom.jdbc."

# numPartitions limits the connections per table. Without a fetch size, some databases return an
# entire partition at once.
DEFAULT_OPTIONS = {"numPartitions": 16, "fetchsize": 10_000}


@dataclass(frozen=True)
class Database:
    """JDBC reader for the tables of one database schema."""

    spark: SparkSession
    url: str
    schema: str | None = None

    def read(self, name: str, key: str = "id") -> DataFrame:
        """Read table ``name`` in parallel, range-partitioned on the integer column ``key``.

        The outer partitions are unbounded, so null keys and rows inserted after the bounds query
        are also read.
        """
        table = f"{self.schema}.{name}" if self.schema else name
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        if lower_bound is None:
            return self._reader().load(dbtable=table)
        return self._reader().load(
            dbtable=table,
            partitionColumn=key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )

    def _reader(self) -> DataFrameReader:
        overrides = {
            name.removeprefix(OPTION_PREFIX): value
            for name, value in self.spark.conf.getAll.items()
            if name.startswith(OPTION_PREFIX)
        }
        return self.spark.read.format("jdbc").options(
            url=self.url, **DEFAULT_OPTIONS | overrides
        )
