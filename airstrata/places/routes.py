"""Trips between airfields and the resulting route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import DAY, HOUR
from airstrata.functions.values import floor_div
from airstrata.operators.lookups import Lookup
from airstrata.operators.page_rank import page_rank
from airstrata.operators.shortest_paths import shortest_paths
from airstrata.places.airfields import find_movements_with_previous
from airstrata.workspace import materialize

ROUTE_KEY = ("origin_id", "destination_id")


def find_trips(
    silver_df: DataFrame, airfields: DataFrame, max_seconds: int = DAY
) -> DataFrame:
    """Return one row per take-off whose next movement is a landing, where both are at known airfields."""
    return (
        find_movements_with_previous(silver_df, airfields)
        .filter(
            (F.col("previous.movement") == "takeoff") & (F.col("movement") == "landing")
        )
        .select(
            "icao24",
            F.col("previous.airfield_id").alias("origin_id"),
            F.col("airfield_id").alias("destination_id"),
            F.col("previous.movement_time").alias("takeoff_time"),
            (F.col("movement_time") - F.col("previous.movement_time")).alias("seconds"),
        )
        .filter(F.col("seconds") <= max_seconds)
        .dropna(subset=ROUTE_KEY)
    )


def join_reports_to_trips(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the reports between each trip's take-off and landing, with the trip's columns added.

    Reports are joined to trips on aircraft and hour, then assigned to the trip with the latest
    take-off at or before the report time.
    """
    time, trip = F.col("time_position"), F.col("trip")
    hours = F.sequence(
        floor_div("takeoff_time", HOUR),
        floor_div(F.col("takeoff_time") + F.col("seconds"), HOUR),
    )
    trip_struct = F.struct(
        "takeoff_time",
        "seconds",
        *trips.drop("icao24", "takeoff_time", "seconds").columns,
    )
    trips_by_hour = trips.withColumn("hour", F.explode(hours)).groupBy("icao24", "hour")
    return (
        Lookup.of(trips_by_hour.agg(F.collect_list(trip_struct).alias("trips")))
        .join(reports.withColumn("hour", floor_div(time, HOUR)), ["icao24", "hour"])
        .withColumn(
            "trip",
            F.array_max(
                F.filter("trips", lambda candidate: candidate["takeoff_time"] <= time)
            ),
        )
        .filter(time <= trip["takeoff_time"] + trip["seconds"])
        .select(*reports.columns, "trip.*")
    )


def summarize_routes(trips: DataFrame, airfields: DataFrame) -> DataFrame:
    """Aggregate trips, aircraft and flight times per origin-destination pair and add airfield names.

    The exact median keeps one counter per distinct duration, so its memory use is bounded by the
    maximum trip duration.
    """
    measures = {
        "trips": F.count("*"),
        "aircraft": F.count_distinct("icao24"),
        "min_seconds": F.min("seconds"),
        "median_seconds": F.expr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)"
        ).cast("bigint"),
    }
    routes = trips.groupBy(*ROUTE_KEY).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    name_lookup = Lookup.of(airfields.select("airfield_id", "airfield_name"))
    for endpoint in ("origin", "destination"):
        joined_df = name_lookup.join(
            routes.withColumn("airfield_id", F.col(f"{endpoint}_id")),
            ["airfield_id"],
            "left",
        )
        routes = joined_df.withColumnRenamed("airfield_name", f"{endpoint}_name")
    return routes.select(*ROUTE_KEY, "origin_name", "destination_name", *measures)


def rank_airfields(trips: DataFrame) -> DataFrame:
    """Compute each airfield's departures, arrivals and PageRank, weighting routes by trip count."""
    edges = _build_route_edges(trips)
    weight = F.col("weight")
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "src", weight, zero, "dst", zero, weight)
    traffic = (
        edges.select(endpoints.alias("node", "departures", "arrivals"))
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return (
        page_rank(edges).join(traffic, "node").withColumnRenamed("node", "airfield_id")
    )


def shortest_paths_from_hub(trips: DataFrame) -> DataFrame:
    """Compute the minimum hop count and minimum flight time from the airfield with the most departures."""
    edges = _build_route_edges(trips)
    departures = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    hub = materialize(
        departures.orderBy(F.desc("departures"), "node").limit(1).select("node")
    )
    return shortest_paths(edges, hub).select(
        F.col("node").alias("airfield_id"),
        hub.scalar().alias("hub_id"),
        "hops",
        F.col("total_cost").alias("flying_seconds"),
    )


def _build_route_edges(trips: DataFrame) -> DataFrame:
    """Build one edge per route, with the trip count as ``weight`` and the minimum duration as ``cost``."""
    routes = trips.groupBy(
        F.col("origin_id").alias("src"), F.col("destination_id").alias("dst")
    )
    return materialize(
        routes.agg(F.count("*").alias("weight"), F.min("seconds").alias("cost"))
    )
