"""Tests for the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airstrata import catalog, workspace
from airstrata.operators.decoding import repartition_polls
from airstrata.operators.lookups import BROADCAST_LIMIT_SETTING, Lookup
from airstrata.operators.timelines import SLICE_SECONDS_SETTING
from airstrata.sources import dataset
from airstrata.tracks.track import TRACK

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    setting("spark.sql.maxMetadataStringLength", 2_000)

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_gold_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["hourly_country_stats"](spark, awkward_dir))
    assert shuffles(plan) == 1 and "partial_avg" in plan
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert read_columns == [
        "origin_country",
        "last_contact",
        "baro_altitude",
        "velocity",
        "vertical_rate",
    ]


@pytest.mark.parametrize("name", ["state_normalize", "poll_triage"])
def test_response_is_parsed_once_in_jvm_without_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    # The plan has one parser for plain bodies and one for the rare exceptions; each response uses only one.
    assert plan.count("StructField(states,") == plan.count("StructField('states,") == 1
    assert shuffles(plan) == 0 and "Python" not in plan


def test_polls_are_repartitioned_only_when_underpartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    single_df, parallel_df = (
        spark.range(1_000, numPartitions=count).toDF("poll_id") for count in (1, cores)
    )
    assert repartition_polls(single_df).rdd.getNumPartitions() == cores
    assert repartition_polls(parallel_df) is parallel_df


def test_dedup_pushes_down_filters_and_limits_groups_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["dedup_reports"](spark, awkward_dir))
    before_shuffle = plan.split("- Exchange ")[1]
    assert shuffles(plan) == 1 and re.search(
        r"WindowGroupLimit .* Partial", before_shuffle
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(latitude,-90", before_shuffle
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("flight_legs", "silver_reports"),
        ("phase_segments", "silver_reports"),
        ("position_jumps", "silver_reports"),
        ("callsign_history", "silver_reports"),
        ("holding_patterns", "silver_reports"),
        ("route_matrix", "silver_reports"),
        ("airspace_visits", "silver_reports"),
        ("feed_outages", "polls"),
        ("snapshot_churn", "polls"),
    ],
)
def test_timeline_queries_scan_source_table_once(
    spark, awkward_dir, plan_of, setting, name, table
):
    # Disable AQE, which removes empty branches from the final plan.
    setting("spark.sql.adaptive.enabled", False)
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert plan.count(f"{table}.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_single_aircraft_does_not_cause_partition_skew(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    reports = spark.range(40_000).selectExpr(
        "'abc001' AS icao24", "id * 20 AS time_position", "id AS last_contact"
    )
    for linked_df in TRACK.steps(reports, 900), TRACK.chain(reports):
        assert largest_partition_share(linked_df.filter("previous IS NOT NULL")) < 0.25


@pytest.mark.parametrize("stuck_at", [0, 50_000, 10**12])
def test_constant_time_position_does_not_cause_partition_skew(spark, setting, stuck_at):
    setting("spark.sql.adaptive.enabled", False)
    reports = spark.range(100_000).selectExpr(
        "'abc001' AS icao24", f"{stuck_at}L AS time_position", "id AS last_contact"
    )
    for linked_df in TRACK.steps(reports, 900), TRACK.chain(reports):
        assert (
            linked_df.filter("previous.last_contact = last_contact - 1").count()
            == 99_999
        )
        assert largest_partition_share(linked_df.filter("previous IS NOT NULL")) < 0.34


def test_steps_shuffle_reports_once(spark, awkward_dir, plan_of, setting):
    setting("spark.sql.adaptive.enabled", False)
    plan = plan_of(TRACK.steps(dataset.silver_reports(spark, awkward_dir), 900))
    assert "ENSURE_REQUIREMENTS" not in plan and "ReusedExchange" in plan


def test_shorter_time_slices_avoid_skew_for_one_hour_burst(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting(SLICE_SECONDS_SETTING, 10)
    burst_df = spark.range(36_000).selectExpr(
        "'abc001' AS icao24", "id DIV 10 AS time_position", "id AS last_contact"
    )
    assert (
        largest_partition_share(TRACK.chain(burst_df).filter("previous IS NOT NULL"))
        < 0.25
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, setting, plan_of):
    lookup = Lookup.of(
        spark.range(10).selectExpr("id AS key", "array(repeat('x', 1000)) AS payload")
    )
    skewed_df = spark.range(6_400, numPartitions=64).selectExpr("id DIV 10000 AS key")
    assert 10_000 < lookup.size < 11_000
    assert "BroadcastHashJoin" in plan_of(lookup.join(skewed_df, ["key"]))

    setting(BROADCAST_LIMIT_SETTING, 10_000)
    setting("spark.sql.adaptive.enabled", False)
    joined_df = lookup.join(skewed_df, ["key"])
    assert "Broadcast" not in plan_of(joined_df)
    assert joined_df.count() == 6_400 and largest_partition_share(joined_df) < 0.5


def test_materialize_checkpoints_to_shared_dir(spark):
    shared_dir = workspace.get_shared_dir(spark)
    assert workspace.new_run_dir(spark, "test").startswith(
        f"{shared_dir}/airstrata-test-"
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert (
        b"ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString()
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
