"""Jobs that validate the users export and keep the users table up to date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.changes import DELETE, latest_per_id, row_changes
from topicloom.operators.conform import empty_strings_to_null
from topicloom.operators.records import validate_records, parse_records
from topicloom.plans.ingest import read_source_table
from topicloom.sources.keyed_table import DELETED, KeyedTable
from topicloom.sources.parquet import read_parquet, write_parquet
from topicloom.sources.scratch import materialize


@dataclass(frozen=True)
class ValidationResult:
    """An export's input records and its persisted accepted and rejected outputs."""

    records: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    def counts(self) -> dict[str, int]:
        """Count the accepted, rejected and skipped (header or empty) records."""
        accepted = self.accepted.count()
        rejected = self.rejected.count()
        skipped = self.records.count() - accepted - rejected
        return {"accepted": accepted, "rejected": rejected, "skipped": skipped}

    def __str__(self) -> str:
        return ", ".join(
            f"{count:,} {outcome}" for outcome, count in self.counts().items()
        )


def validate_user_records(
    spark: SparkSession, records: str, accepted: str, quarantine: str
) -> ValidationResult:
    """Write an export's valid records as a typed table, and quarantine invalid ones unchanged."""
    source_df = read_parquet(spark, records, schemas.TEXT_RECORDS)
    validated_df = materialize(
        validate_records(source_df, schemas.USERS), "checked-records"
    )
    is_valid = F.col("reason").isNull()
    valid_df = validated_df.filter(is_valid).select("record_id", *schemas.USERS.names)
    invalid_df = validated_df.filter(~is_valid).select(
        *source_df.columns, "reason", "bad_column"
    )
    return ValidationResult(
        source_df,
        write_parquet(valid_df, accepted),
        write_parquet(invalid_df, quarantine),
    )


def users_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table maintained by ``refresh_users``."""
    return KeyedTable(spark, location, ["id"])


def refresh_users(
    spark: SparkSession,
    source: str,
    records: str,
    table: str,
    *,
    database_schema: str | None = None,
) -> DataFrame:
    """Sync a users table with the source, and return the applied changes.

    A missing table is initialized from the export at ``records``, keeping the last record per
    id. Empty strings are treated as null, since the export does not distinguish the two.
    """
    users = users_table(spark, table)
    if not users.exists():
        parsed = parse_records(
            read_parquet(spark, records, schemas.TEXT_RECORDS), schemas.USERS
        )
        records_with_id = parsed.filter(F.col("id").isNotNull())
        users.replace(
            latest_per_id(records_with_id, F.col("record_id")).drop("record_id")
        )
    source_df = empty_strings_to_null(
        read_source_table(spark, source, "users", database_schema)
    )
    changes = materialize(row_changes(users.read(), source_df), "user-changes")
    users.apply(
        changes.select(*source_df.columns, (F.col("change") == DELETE).alias(DELETED))
    )
    return changes.select("id", "change", "changed_columns")
