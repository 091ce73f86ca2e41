"""Jobs that build and update the table of each aircraft's latest known state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata import schemas
from airstrata.functions.flight import flight_phase
from airstrata.operators.cleaning import filter_valid_reports
from airstrata.operators.selection import first_per_key
from airstrata.sources.layers import bronze_table
from airstrata.sources.tables import Table
from airstrata.sources.upserts import upsert
from airstrata.workspace import materialize

STATE_KEY = ("icao24",)

# The state columns shown on a traffic display.
STATE_COLUMNS = (
    *schemas.REPORT_KEY,
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
)

DEFAULT_SHARDS = 8


def state_table(path: str) -> Table:
    """Return the state table, which holds one report per aircraft and is sharded by ICAO address."""
    schema = f"{schemas.BRONZE}, flight_phase STRING, shards INT, shard INT"
    return Table(path, schema, partition_by=("shard",))


def get_shard_count(
    spark: SparkSession, state_path: str, default: int = DEFAULT_SHARDS
) -> int:
    """Return the table's shard count, or ``default`` if it is missing or empty. Changing it requires a rebuild."""
    first_row = state_table(state_path).read_or_empty(spark).select("shards").first()
    return default if first_row is None else first_row.shards or DEFAULT_SHARDS


def latest_first_order() -> list[Column]:
    """Return sort columns that order reports latest first, breaking ties on the delivery columns.

    Silver rows have no delivery columns, so they sort before their bronze duplicates.
    """
    return [
        F.desc("time_position"),
        F.desc_nulls_last("last_contact"),
        *[F.asc_nulls_first(name) for name in schemas.DELIVERY_COLUMNS],
    ]


def latest_states(reports: DataFrame, shards: int) -> DataFrame:
    """Return each aircraft's latest valid report as a row for :func:`state_table`."""
    return first_per_key(
        filter_valid_reports(reports), STATE_KEY, latest_first_order()
    ).withColumns(
        {
            "flight_phase": flight_phase(),
            "shards": F.lit(shards),
            "shard": F.pmod(F.hash("icao24"), shards),
        }
    )


def build_state(
    spark: SparkSession,
    reports_path: str,
    state_path: str,
    shards: int = DEFAULT_SHARDS,
) -> int:
    """Rebuild the state table from a silver or bronze table and return the number of aircraft."""
    states = latest_states(bronze_table(reports_path).read(spark), shards)
    return state_table(state_path).write(states, "overwrite").rows


def upsert_state(spark: SparkSession, bronze_path: str, state_path: str) -> DataFrame:
    """Upsert newly polled reports into the state table. A late-arriving report never overwrites a newer one.

    Returns the ``icao24`` of every aircraft that changed, with an ``outcome`` of ``inserted`` or
    ``updated``.
    """
    table = state_table(state_path)
    recency = F.struct("time_position", "last_contact")
    existing_df = table.read_or_empty(spark).select("icao24", recency.alias("known"))
    outcome = F.when(F.isnull("known"), "inserted").when(
        recency > F.col("known"), "updated"
    )
    changes = materialize(
        latest_states(
            bronze_table(bronze_path).read(spark), get_shard_count(spark, state_path)
        )
        .join(existing_df, "icao24", "left")
        .withColumn("outcome", outcome)
        .filter(F.isnotnull("outcome"))
    )
    upsert(table, changes.drop("known", "outcome"), STATE_KEY)
    return changes.select("icao24", "outcome")
