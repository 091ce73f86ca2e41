"""Ground receiver coverage and overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.geo import grid_cell
from airstrata.operators.components import connected_components
from airstrata.operators.lookups import Lookup
from airstrata.workspace import materialize


def _distinct_receivers() -> Column:
    """Return a report's distinct non-null receiver IDs in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact("sensors")))


def coverage(silver_df: DataFrame) -> DataFrame:
    """Compute coverage statistics per receiver. ``sole_reports`` counts the reports that only it received."""
    reports = silver_df.filter(F.size("sensors") > 0).withColumn(
        "receivers", _distinct_receivers()
    )
    partial_aggregates = (
        reports.withColumn("is_sole", F.size("receivers") == 1)
        .withColumn("receiver_id", F.explode("receivers"))
        .groupBy("receiver_id", "icao24", *grid_cell())
        .agg(
            F.count("*").alias("reports"),
            F.count_if("is_sole").alias("sole_reports"),
            F.min("time_position").alias("first_time"),
            F.max("time_position").alias("last_time"),
        )
    )
    return partial_aggregates.groupBy("receiver_id").agg(
        F.sum("reports").alias("reports"),
        F.sum("sole_reports").alias("sole_reports"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct("cell_lat", "cell_lon").alias("cells"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def find_networks(silver_df: DataFrame) -> DataFrame:
    """Group receivers into connected components, linking those that received the same report.

    Returns each receiver's network ID (the minimum receiver ID), network size and direct neighbour count.
    To avoid enumerating all receiver pairs, the receivers of a report are linked in a star around
    their minimum ID, and neighbours are counted with bitmaps.
    """
    groups = (
        silver_df.filter(F.size("sensors") > 0)
        .select(_distinct_receivers().alias("receivers"))
        .distinct()
    )
    members = materialize(
        groups.withColumn("group_id", F.monotonically_increasing_id()).select(
            "group_id",
            F.get("receivers", 0).alias("least"),
            F.explode("receivers").alias("node"),
        )
    )
    star_edges = members.select(F.col("node").alias("src"), F.col("least").alias("dst"))
    components = connected_components(members.select("node").distinct(), star_edges)
    # Assign consecutive bit positions within a network so that each group's bitmap spans few words.
    indexed_nodes = materialize(
        components.orderBy("component", "node").withColumn(
            "bit", F.monotonically_increasing_id()
        )
    )
    size_lookup = Lookup.of(
        indexed_nodes.groupBy("component").agg(F.count("*").alias("network_size"))
    )
    return (
        size_lookup.join(indexed_nodes, ["component"])
        .join(_count_neighbours(members, indexed_nodes), "node")
        .select(
            F.col("node").alias("receiver_id"),
            F.col("component").cast("int").alias("network_id"),
            "network_size",
            "neighbours",
        )
    )


def _count_neighbours(members: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    """Count distinct neighbours per ``node`` by OR-ing the bitmaps of its groups, stored as 64-bit words."""
    bitmaps = (
        Lookup.of(indexed_nodes.select("node", "bit"))
        .join(members, ["node"])
        .groupBy("group_id", F.shiftright("bit", 6).alias("word_no"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
    )
    return (
        members.join(bitmaps, "group_id")
        .groupBy("node", "word_no")
        .agg(F.bit_or("word").alias("word"))
        .groupBy("node")
        .agg((F.sum(F.bit_count("word")) - 1).alias("neighbours"))
    )
