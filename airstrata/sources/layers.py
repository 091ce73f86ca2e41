"""Data lake table definitions: schemas, partition layouts and default locations."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from airstrata import schemas
from airstrata.functions.clock import utc_date
from airstrata.sources.tables import Partition, Table


def polls_table(path: str) -> Table:
    """Return the landing table of raw poll responses, with one row per request."""
    return Table(path, schemas.POLLS)


def bronze_table(path: str) -> Table:
    """Return the append-only table of decoded reports, including duplicates and invalid values."""
    return Table(path, schemas.BRONZE)


def silver_table(path: str) -> Table:
    """Return the table of valid, deduplicated reports. Reads either layout; writes are unpartitioned."""
    return Table(path, schemas.SILVER)


def partitioned_silver_table(path: str) -> Table:
    """Return the silver table partitioned by the UTC date of ``last_contact``; see :func:`with_date`."""
    return Table(path, f"{schemas.SILVER}, date DATE", partition_by=("date",))


def with_date(reports: DataFrame) -> DataFrame:
    """Add the silver partition column ``date``, which is derived from the report key."""
    return reports.withColumn("date", utc_date("last_contact"))


@dataclass(frozen=True)
class SharedSilver:
    """A silver table that batch jobs and the merge stream append to one at a time, in its existing layout."""

    table: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SharedSilver:
        """Open the table with its existing layout. An empty table defaults to date partitioning."""
        is_unpartitioned = silver_table(path).stored_layout(spark) == []
        return cls(
            silver_table(path) if is_unpartitioned else partitioned_silver_table(path)
        )

    def days_of(self, reports: DataFrame) -> set[Partition]:
        """Return the date partitions of ``reports``, or an empty set if the table is unpartitioned."""
        return (
            self.table.partitions_of(with_date(reports))
            if self.table.partition_by
            else set()
        )

    def on_days(
        self, spark: SparkSession, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read only the given date partitions, or the whole table if it is unpartitioned."""
        existing_df = self.table.read_or_empty(spark)
        if not self.table.partition_by:
            return existing_df
        return existing_df.filter(self.table.in_partitions(partitions)).drop("date")

    def on_days_of(self, reports: DataFrame) -> DataFrame:
        """Read the stored reports for the dates in ``reports``; see :meth:`on_days`."""
        return self.on_days(reports.sparkSession, self.days_of(reports))

    def append(self, reports: DataFrame, gather: bool = True) -> int:
        """Append silver rows and return the row count. See :class:`Table` for ``gather``."""
        table = replace(self.table, gather=gather)
        return table.write(
            with_date(reports) if table.partition_by else reports, "append"
        ).rows


def gold_table(path: str) -> Table:
    """Return the table of traffic statistics per country and hour."""
    return Table(
        path, schemas.GOLD, partition_by=("date", "hour"), small_partitions=True
    )


@dataclass(frozen=True)
class Lake:
    """Paths of the bronze, silver and gold layers and the streaming checkpoints."""

    bronze: str
    silver: str
    gold: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return the default directory layout under ``root``."""
        return cls(
            f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/checkpoints"
        )
