import itertools
import logging
import os
import time
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airstrata import schemas
from airstrata.operators.cleaning import filter_valid_reports
from airstrata.plans.aircraft_state import state_table
from airstrata.plans.silver import backfill_silver, compact_by_date, merge_into_silver
from airstrata.schemas import REPORT_COLUMNS, REPORT_KEY
from airstrata.sources import dataset, storage
from airstrata.sources.layers import gold_table, silver_table
from airstrata.sources.tables import WriteRejectedError
from airstrata.streaming import (
    alerts,
    layers,
    monitors,
    proximity,
    queries,
    sessions,
    sinks,
    sql,
)
from airstrata.streaming.progress import (
    Journal,
    monitor_query,
    journal_table,
    with_batch_lineage,
)
from airstrata.streaming.replay import Replay, bucket_by_equal_periods
from airstrata.streaming.settings import BACKLOG_TRIGGER, TriggerConfig
from airstrata.streaming.source import SourceRewrittenError
from tests.builders import (
    OUT_OF_RANGE_TIMES,
    MIDNIGHT,
    airspace,
    append_file,
    moment,
    poll,
    polls,
    report,
    vector,
)
from tests.compare import assert_same_rows, normalize_rows, run_sql


class StreamHarness:
    """Feeds test rows to a streaming job, restarting the query for each delivery."""

    def __init__(self, spark, base_dir, job, schema, **options):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.options = options
        self.source = base_dir / "source"
        self.table, self.checkpoint, self.journal = (
            str(base_dir / name) for name in ("table", "state", "log")
        )

    def start(self, *settings):
        return self.job(
            self.spark,
            str(self.source),
            self.table,
            self.checkpoint,
            *settings,
            **self.options,
        )

    def deliver(self, *rows, pace=BACKLOG_TRIGGER):
        if rows:
            append_file(self.source, list(rows), self.schema)
        monitor_query(self.spark, self.start(pace), self.journal)

    def stored(self, *columns):
        return sorted(
            normalize_rows(self.spark.read.parquet(self.table).selectExpr(*columns))
        )

    def events(self, *columns):
        return normalize_rows(
            journal_table(self.journal)
            .read(self.spark)
            .orderBy("recorded_at")
            .select(*columns)
        )


@pytest.fixture
def rig(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", 2)
    return lambda job, schema, **options: StreamHarness(
        spark, tmp_path, job, schema, **options
    )


def key_of(row):
    return tuple(row[REPORT_COLUMNS.index(name)] for name in REPORT_KEY)


def valid_rows(spark, data_dir, condition="true"):
    """Return the valid bronze rows, with the poll time as the last field."""
    return normalize_rows(
        filter_valid_reports(dataset.bronze_reports(spark, data_dir)).filter(condition)
    )


def filter_within_watermark(rows, get_event_time, lateness_seconds=3600):
    """Yield rows less than ``lateness_seconds`` behind the maximum event time seen so far.

    The last field of each row must be its arrival time.
    """
    max_event_time = 0
    for _, batch in itertools.groupby(
        sorted(rows, key=lambda row: row[-1]), lambda row: row[-1]
    ):
        batch = list(batch)
        max_event_time = max(max_event_time, *map(get_event_time, batch))
        yield from (
            row
            for row in batch
            if max_event_time - get_event_time(row) < lateness_seconds
        )


def assert_one_valid_row_per_key(stored, valid):
    assert {row[:17] for row in stored} <= {row[:17] for row in valid}
    assert len(set(map(key_of, stored))) == len(stored)


def test_silver_stream_writes_each_key_once(spark, data_dir):
    stored = normalize_rows(queries.silver_clean_stream(spark, data_dir))
    valid = valid_rows(spark, data_dir)
    assert_one_valid_row_per_key(stored, valid)
    assert set(map(key_of, stored)) == set(map(key_of, valid))
    [ingestion_timestamp] = {row[-1] for row in stored}
    assert ingestion_timestamp is not None


def test_silver_stream_writes_same_keys_across_multiple_batches(spark, data_dir):
    bronze_df = dataset.bronze_reports(spark, data_dir)
    valid = valid_rows(spark, data_dir)
    path = Replay.of(bronze_df, bucket_by_equal_periods(bronze_df, "polled_at")).run(
        layers.start_silver_stream
    )
    stored = normalize_rows(silver_table(path).read(spark))
    assert_one_valid_row_per_key(stored, valid)
    assert set(map(key_of, stored)) == set(map(key_of, valid))
    ingestion_timestamps = {row[-1] for row in stored}
    assert len(ingestion_timestamps) == 3 and None not in ingestion_timestamps


@pytest.mark.parametrize(("atomic_moves", "starts"), [(True, 2), (False, 3)])
def test_replay_runs_one_batch_per_delivery_in_order(
    spark, monkeypatch, atomic_moves, starts
):
    monkeypatch.setattr(storage, "moves_atomically", lambda *_: atomic_moves)
    polls_df = polls(
        spark,
        [poll(i, feed_id=feed_id) for i, feed_id in enumerate([10, 10, 10, -1, 2, 2])],
    )
    replay = Replay.of(polls_df, F.col("feed_id"), keep_journal=True)
    replay.run(layers.start_bronze_stream)
    events = journal_table(replay.journal).read(spark).orderBy("recorded_at").collect()
    assert [entry.input_rows for entry in events if entry.event == "batch"] == [1, 2, 3]
    assert sum(entry.event == "started" for entry in events) == starts


def test_restart_appends_only_new_keys(spark, data_dir):
    stored = normalize_rows(queries.silver_stream_restart(spark, data_dir))
    is_before_restart = F.col("polled_at") < queries.RESTART_TIME
    seen_keys = set()
    for run_no, condition in (1, is_before_restart), (2, ~is_before_restart):
        valid = valid_rows(spark, data_dir, condition)
        written = [row for row in stored if row[-1] == run_no]
        assert_one_valid_row_per_key(written, valid)
        assert set(map(key_of, written)) == set(map(key_of, valid)) - seen_keys
        seen_keys = set(map(key_of, valid))


def test_byte_limit_changes_batching_but_not_keys(spark, awkward_dir):
    keys = set(map(key_of, valid_rows(spark, awkward_dir)))
    for max_bytes, batch_ids in (10_000_000, {0}), (1, {0, 1, 2, 3}):
        stored = normalize_rows(
            queries.silver_stream_rate_limited(spark, awkward_dir, max_bytes)
        )
        assert len(stored) == len(keys) and {row[:3] for row in stored} == keys
        assert {row[3] for row in stored} == batch_ids


def test_bounded_state_drops_only_late_reports(spark, data_dir):
    stored = normalize_rows(queries.silver_stream_bounded_state(spark, data_dir))
    valid = valid_rows(spark, data_dir)
    assert_one_valid_row_per_key(stored, valid)
    assert set(map(key_of, filter_within_watermark(valid, lambda row: row[3]))) <= set(
        map(key_of, stored)
    )


def test_batch_metrics_count_input_and_output_rows(spark, data_dir):
    metrics = (
        queries.stream_batch_metrics(spark, data_dir).orderBy("poll_date").toArrow()
    )
    expected = run_sql(data_dir, sql.ROWS_PER_POLL_DATE)
    assert_same_rows(metrics.select(expected.column_names), expected)
    assert metrics["batch_id"].to_pylist() == list(range(metrics.num_rows))
    assert len(metrics["query_id"].unique()) == 1
    assert min(metrics["rows_per_second"].to_pylist()) > 0


def test_proximity_alerts_miss_only_pairs_with_late_report(spark, data_dir):
    raised = normalize_rows(queries.stream_proximity_alerts(spark, data_dir))
    possible = set(normalize_rows(run_sql(data_dir, sql.POSSIBLE_PROXIMITY_ALERTS)))
    silver_df = dataset.silver_reports(spark, data_dir)
    arrivals = normalize_rows(
        silver_df.select(F.lower("icao24"), "time_position", "ingestion_timestamp")
    )
    late_keys = {
        row[:2]
        for row in set(arrivals)
        - set(filter_within_watermark(arrivals, lambda row: row[1]))
    }
    required = {
        pair
        for pair in possible
        if pair[:2] not in late_keys and pair[2:] not in late_keys
    }
    assert required and required <= set(raised) <= possible
    assert len(raised) == len(set(raised))


def test_ingestion_skips_bad_polls_and_restart_is_idempotent(rig):
    stream = rig(layers.start_bronze_stream, schemas.POLLS)
    stream.deliver(poll(1, [None, vector()]), poll(2, body="{"))
    stream.deliver(poll(3, status=None), poll(4, [None, vector()]))
    stream.deliver()
    assert stream.stored("poll_id", "state_index") == [(1, 1), (4, 1)]


def test_deduplication_keeps_row_from_earliest_batch_regardless_of_lateness(rig):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    stream.deliver(
        report(0, last_contact=None), report(5, latitude=None), report(900_000)
    )
    stream.deliver(report(0, last_contact=None, velocity=1.0), report(5, velocity=2.0))
    stream.deliver()
    assert stream.stored(f"time_position - {MIDNIGHT}", "velocity") == [
        (0, 200),
        (5, 2),
        (900_000, 200),
    ]
    runs = [("batch", 3, 2), ("batch", 2, 1), ("idle", 0, None)]
    expected = [
        event
        for run in runs
        for event in (("started", None, None), run, ("stopped", None, None))
    ]
    assert stream.events("event", "input_rows", "written_rows") == expected


def test_lineage_maps_each_silver_row_to_run_and_batch(spark, rig):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    stream.deliver(report(0), report(1))
    stream.deliver(report(1))
    stream.deliver(report(1), report(2))
    lineage_df = with_batch_lineage(
        silver_table(stream.table).read(spark), stream.journal
    ).orderBy("time_position")
    run_ids = [
        run_id
        for event, run_id in stream.events("event", "run_id")
        if event == "started"
    ]
    assert normalize_rows(lineage_df.select("run_id", "batch_id")) == [
        (run_ids[0], 0),
        (run_ids[0], 0),
        (run_ids[2], 2),
    ]


@pytest.mark.parametrize("written_by", ["batch job", "stream with a lost checkpoint"])
def test_new_checkpoint_is_rejected_for_non_empty_table(rig, tmp_path, written_by):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    if written_by == "batch job":
        append_file(Path(stream.table), [report(0)], schemas.SILVER)
    else:
        stream.deliver(report(0))
        stream.checkpoint = str(tmp_path / "another")
    with pytest.raises(WriteRejectedError, match="knows nothing"):
        stream.deliver(report(1))
    assert stream.stored("time_position") == [(MIDNIGHT,)]


def test_stream_does_not_resume_into_overwritten_table(spark, rig):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    stream.deliver(report(0))
    backfill_silver(spark, str(stream.source), stream.table)
    with pytest.raises(WriteRejectedError, match="is not the table"):
        stream.deliver(report(1))
    assert stream.stored("time_position") == [(MIDNIGHT,)]


def test_merge_stream_handles_existing_table_and_checkpoint_loss(rig, tmp_path):
    stream = rig(layers.start_silver_merge_stream, schemas.BRONZE)
    append_file(Path(stream.table), [report(0, last_contact=None)], schemas.SILVER)
    stream.deliver(
        report(0, last_contact=None, velocity=1.0), report(1), report(2, latitude=None)
    )
    stream.checkpoint = str(tmp_path / "another")
    stream.deliver(report(1, velocity=1.0), report(2, velocity=2.0))
    assert stream.stored(f"time_position - {MIDNIGHT}", "velocity") == [
        (0, 200),
        (1, 200),
        (2, 2),
    ]
    assert [
        rows for event, rows in stream.events("event", "input_rows") if event == "batch"
    ] == [3, 5]


@pytest.mark.parametrize("max_bytes", [1_000, None])
def test_state_store_uses_rocksdb_regardless_of_batch_size(rig, max_bytes):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    stream.deliver(report(0), pace=TriggerConfig(None, max_bytes))
    assert (
        "RocksDBStateStoreProvider"
        in Path(stream.checkpoint, "offsets", "0").read_text()
    )


@pytest.mark.parametrize("lateness_seconds", [None, 60])
@pytest.mark.parametrize("max_bytes", [None, 10_000_000])
def test_each_batch_is_deduplicated_before_shuffle(rig, lateness_seconds, max_bytes):
    stream = rig(
        layers.start_silver_stream, schemas.BRONZE, lateness_seconds=lateness_seconds
    )
    duplicate_reports = [
        report(0, latitude=99.0),
        report(0),
        report(0, last_contact=None),
    ] * 500
    append_file(stream.source, duplicate_reports, schemas.BRONZE)
    query = stream.start(TriggerConfig(None, max_bytes))
    query.awaitTermination()
    [dedup_operator] = query.lastProgress.stateOperators
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] == 0
    assert stream.stored("latitude") == [(50,), (50,)]


@pytest.mark.parametrize(
    ("job", "options", "count", "per_report"),
    [
        (layers.start_silver_stream, {"lateness_seconds": 60}, "count(*)", 1),
        (layers.start_gold_stream, {}, "sum(total_flights)", 1),
        (monitors.start_sliding_traffic, {}, "sum(reports)", 3),
        (sessions.start_contact_sessions, {}, "sum(positions)", 1),
    ],
)
def test_stream_tolerates_out_of_range_timestamps(rig, job, options, count, per_report):
    stream = rig(job, schemas.REPORT, **options)
    timestamps = (MIDNIGHT, *OUT_OF_RANGE_TIMES)
    stream.deliver(*[report(time_position=ts, last_contact=ts) for ts in timestamps])
    assert stream.stored(count) == [(per_report * len(timestamps),)]


def test_live_stream_waits_for_input_and_logs_progress(spark, rig, caplog):
    caplog.set_level(logging.INFO, "airstrata")
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    query = stream.start(TriggerConfig("100 milliseconds"))
    journal = Journal(spark, query)
    try:
        for second in 0, 1:
            append_file(stream.source, [report(0), report(second)], schemas.BRONZE)
            query.processAllAvailable()
            journal.catch_up()
    finally:
        journal.close()
    assert len(stream.stored("icao24")) == 2
    events = [message.split()[2] for message in caplog.messages if query.id in message]
    assert [event for event in events if event != "idle"] == [
        "started",
        "batch",
        "batch",
        "stopped",
    ]


def test_starting_stream_leaves_session_config_unchanged(spark, rig):
    stream = rig(layers.start_bronze_stream, schemas.POLLS)
    original_conf = spark.conf.getAll
    stream.deliver()
    assert spark.conf.getAll == original_conf


def test_bounded_state_evicts_old_keys_without_writing_duplicates(rig):
    stream = rig(layers.start_silver_stream, schemas.BRONZE, lateness_seconds=60)
    stream.deliver(*[report(second) for second in range(50)], report(1000))
    stream.deliver(report(0), report(941))
    stream.deliver(report(0), report(1000))
    assert len(stream.stored("icao24")) == 52
    assert [
        rows for event, rows in stream.events("event", "state_rows") if event == "batch"
    ] == [51, 2, 2]


def test_late_report_updates_gold_aggregate_including_null_groups(spark, rig):
    stream = rig(layers.start_gold_stream, schemas.SILVER)
    null_fields = {"origin_country": None, "last_contact": None}
    stream.deliver(
        report(0),
        report(1, origin_country="Other"),
        report(2, **null_fields),
        report(900_000),
    )
    stream.deliver(report(3), report(4, **null_fields))
    stream.deliver()
    gold_df = gold_table(stream.table).read(spark).orderBy("date", "origin_country")
    assert [row.total_flights for row in gold_df.collect()] == [2, 1, 2, 1]


def test_latest_state_is_independent_of_arrival_order(spark, rig):
    stream = rig(monitors.start_latest_state, schemas.BRONZE)
    stream.deliver(report(60, velocity=1.0, polled_at=moment(MIDNIGHT + 99)))
    stream.deliver(report(60, velocity=2.0))
    stream.deliver(
        report(59, velocity=3.0),
        report(60, velocity=4.0, last_contact=None),
        report(61, latitude=None),
    )
    assert normalize_rows(state_table(stream.table).read(spark).select("velocity")) == [
        (2,)
    ]


def test_sliding_windows_support_bounded_state(rig):
    stream = rig(monitors.start_sliding_traffic, schemas.SILVER, lateness_seconds=600)
    stream.deliver(report(0), report(1, icao24="abc002", on_ground=True))
    stream.deliver(report(2), report(90_000))
    stream.deliver(report(90_001))
    assert (
        stream.stored("reports", "airborne_reports", "aircraft")
        == [(2, 2, 1)] * 3 + [(3, 2, 2)] * 3
    )
    assert [
        rows for event, rows in stream.events("event", "state_rows") if event == "batch"
    ] == [9, 15, 6]


def stored_sessions(spark, stream):
    sessions_by_aircraft = defaultdict(list)
    for row in (
        sessions.read_sessions(spark, stream.table).orderBy("start_time").collect()
    ):
        start = row.start_time - MIDNIGHT
        end = row.end_time - MIDNIGHT
        sessions_by_aircraft[row.icao24].append((start, end, row.positions, row.ending))
    return sessions_by_aircraft


def test_late_report_merges_sessions_across_midnight(spark, rig):
    stream = rig(sessions.start_contact_sessions, schemas.BRONZE)
    stream.deliver(report(-900), report(900))
    assert stored_sessions(spark, stream)["abc001"] == [
        (-900, -900, 1, "lost"),
        (900, 900, 1, "active"),
    ]
    stream.deliver(
        report(0), report(900, on_ground=True), report(1801, icao24="abc002")
    )
    stream.deliver(report(0))
    assert stored_sessions(spark, stream)["abc001"] == [(-900, 900, 3, "grounded")]


@pytest.mark.parametrize("damage", ["written but not committed", "partition lost"])
def test_interrupted_upsert_is_applied_exactly_once(spark, rig, monkeypatch, damage):
    stream = rig(sessions.start_contact_sessions, schemas.BRONZE)
    stream.deliver(report(0), report(0, icao24="abc002"))
    original_store_partitions = sinks.store_partitions

    def write_then_fail(table, df):
        if damage == "partition lost":
            table.write(df.drop("is_removed").limit(0), "overwrite")
        else:
            original_store_partitions(table, df)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "store_partitions", write_then_fail)
        stream.deliver(report(30))
    assert "simulated crash" in stream.events("error")[-1][0]

    stream.deliver()
    stream.deliver(report(30))
    assert stored_sessions(spark, stream) == {
        "abc001": [(0, 30, 2, "active")],
        "abc002": [(0, 0, 1, "active")],
    }


def test_emergency_alert_requires_second_position(spark, rig):
    stream = rig(alerts.start_emergency_alerts, schemas.BRONZE)
    time_exprs = [
        f"{name} - {MIDNIGHT}" for name in ("first_time", "confirmed_time", "last_time")
    ]
    stream.deliver(
        report(50, squawk="7700"), report(50, squawk="7700", last_contact=None)
    )
    assert alerts.emergency_alert_table(stream.table).read(spark).isEmpty()
    stream.deliver(report(80, squawk="7700"), report(90, squawk="7600"))
    assert stream.stored("positions", *time_exprs) == [(2, 50, 80, 80)]
    stream.deliver(report(10, squawk="7700"))
    assert stream.stored("positions", *time_exprs) == [(3, 10, 50, 80)]


def test_restart_does_not_duplicate_restricted_alerts(rig, tmp_path):
    airspaces_path = append_file(
        tmp_path / "areas",
        [airspace(1, [(9, 49), (11, 49), (10, 51)])],
        schemas.AIRSPACES,
    )
    stream = rig(
        alerts.start_restricted_alerts, schemas.SILVER, airspaces_path=airspaces_path
    )
    stream.deliver(report(0), report(1, on_ground=True), report(2, longitude=12.0))
    stream.deliver()
    assert stream.stored("airspace_id", "time_position") == [(1, MIDNIGHT)]


def test_proximity_pair_is_matched_across_batches_and_emitted_once(rig):
    stream = rig(proximity.start_proximity_alerts, schemas.SILVER)
    stream.deliver(report(0), report(3599, icao24="abc003"))
    stream.deliver(report(15, icao24="ABC002"))
    stream.deliver(
        report(15, icao24="abc002", last_contact=None),
        report(1, icao24="ABC001", latitude=51.0),
    )
    assert stream.stored("* EXCEPT (date, hour)") == [
        ("abc001", MIDNIGHT, "abc002", MIDNIGHT + 15)
    ]


def test_proximity_state_retains_only_rows_that_can_match_on_time_reports(spark, rig):
    stream = rig(proximity.start_proximity_alerts, schemas.SILVER, lateness_seconds=100)
    stream.deliver(report(-15), report(-14), report(100))
    stream.deliver(report(50, on_ground=True))
    assert spark.read.parquet(f"{stream.checkpoint}/recent").count() == 2
    stream.deliver(report(0, icao24="abc002"), report(1, icao24="abc003"))
    assert stream.stored("icao24_b", f"time_a - {MIDNIGHT}") == [("abc003", -14)]


def test_retried_proximity_batch_does_not_duplicate_alerts(rig, monkeypatch):
    stream = rig(proximity.start_proximity_alerts, schemas.SILVER)
    stream.deliver(report(0))

    def start_failing_batches(source, df, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        return sinks.start_batches(source, df, write_then_fail)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(proximity, "start_batches", start_failing_batches)
        stream.deliver(report(1, icao24="abc002"))
    stream.deliver()
    assert stream.stored("icao24_a", "icao24_b") == [("abc001", "abc002")]


def test_file_with_old_modification_time_is_ingested(rig):
    stream = rig(layers.start_bronze_stream, schemas.POLLS)
    last_month = time.time() - 30 * 86_400
    stream.deliver(poll(1, [vector()]))
    append_file(stream.source, [poll(2, [vector()])], schemas.POLLS)
    os.utime(max(stream.source.iterdir()), (last_month, last_month))
    stream.deliver(poll(3, [vector()]))
    assert stream.stored("poll_id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "job",
    [
        layers.start_silver_stream,
        layers.start_gold_stream,
        monitors.start_sliding_traffic,
        sessions.start_contact_sessions,
    ],
)
def test_stream_does_not_resume_from_overwritten_source(spark, rig, tmp_path, job):
    stream = rig(job, schemas.SILVER)
    stream.deliver(report(0), report(1))
    original_rows = stream.stored("*")
    backfill_silver(
        spark,
        append_file(tmp_path / "bronze", [report(0)], schemas.BRONZE),
        str(stream.source),
    )
    with pytest.raises(SourceRewrittenError):
        stream.deliver()
    assert stream.stored("*") == original_rows


def test_running_gold_stream_fails_on_backfill_and_can_restart_from_scratch(
    spark, rig, tmp_path
):
    stream = rig(layers.start_gold_stream, schemas.SILVER)
    append_file(stream.source, [report(0), report(1), report(3600)], schemas.SILVER)
    query = stream.start(TriggerConfig("100 milliseconds"))
    query.processAllAvailable()
    backfill_silver(
        spark,
        append_file(tmp_path / "bronze", [report(0)], schemas.BRONZE),
        str(stream.source),
    )
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        query.awaitTermination(60)
    assert stream.stored("total_flights") == [(1,), (2,)]
    stream.job = layers.restart_gold_stream
    stream.deliver()
    assert stream.stored("total_flights") == [(1,)]


def test_streaming_sink_table_accepts_merges_after_compaction(spark, rig, tmp_path):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    stream.deliver(report(0), report(90_000))
    ingestion_timestamps = stream.stored("ingestion_timestamp")
    assert compact_by_date(spark, stream.table) == 2
    assert stream.stored("ingestion_timestamp") == ingestion_timestamps
    assert (
        merge_into_silver(
            spark,
            append_file(tmp_path / "late", [report(0), report(1)], schemas.BRONZE),
            stream.table,
        )
        == 1
    )


def test_shared_table_keeps_first_write_for_each_key(spark, data_dir):
    stored = normalize_rows(queries.silver_shared_table(spark, data_dir))
    seen_keys = set()
    inputs_by_step = {
        1: valid_rows(spark, data_dir, F.col("polled_at") < queries.RESTART_TIME),
        2: valid_rows(spark, data_dir, "polled_at < TIMESTAMP '2026-01-03 00:00:00Z'"),
        3: [],
        4: normalize_rows(dataset.silver_reports(spark, data_dir)),
        5: valid_rows(spark, data_dir, F.col("polled_at") >= queries.RESTART_TIME),
    }
    for step, input_rows in inputs_by_step.items():
        written = [row for row in stored if row[-1] == step]
        assert_one_valid_row_per_key(written, input_rows)
        assert set(map(key_of, written)) == set(map(key_of, input_rows)) - seen_keys
        seen_keys |= set(map(key_of, input_rows))


def report_in_milliseconds(second, **overrides):
    return report(second, time_position=(MIDNIGHT + second) * 1000, **overrides)


@pytest.mark.parametrize(
    ("job", "count", "expected"),
    [
        (layers.start_silver_stream, "count(*)", 4),
        (monitors.start_sliding_traffic, "sum(reports)", 3 * 5),
    ],
)
def test_millisecond_timestamp_does_not_mark_subsequent_reports_late(
    rig, job, count, expected
):
    stream = rig(
        job, f"{schemas.BRONZE}, ingestion_timestamp TIMESTAMP", lateness_seconds=60
    )
    stream.deliver(report(0), report_in_milliseconds(1))
    stream.deliver(report(10))
    stream.deliver(
        report(20), report_in_milliseconds(1, polled_at=moment(MIDNIGHT + 20))
    )
    assert stream.stored(count) == [(expected,)]


def test_proximity_alerts_continue_after_future_timestamps(rig):
    stream = rig(proximity.start_proximity_alerts, schemas.SILVER)
    stream.deliver(
        report(0), report_in_milliseconds(1), report(2, time_position=MIDNIGHT + 86_400)
    )
    stream.deliver(report(10, icao24="abc002"))
    assert stream.stored("icao24_a", "icao24_b") == [("abc001", "abc002")]


@pytest.mark.parametrize(
    ("job", "speeds"),
    [
        (layers.start_silver_stream, [(1,), (2,)]),
        (layers.start_clock_quarantine, [(3,), (4,), (4,)]),
    ],
)
def test_clock_skew_limit_is_inclusive(rig, job, speeds):
    stream = rig(job, schemas.BRONZE, max_lead_seconds=30)
    max_timestamp = MIDNIGHT + 2 + 30
    stream.deliver(
        report(velocity=1.0, time_position=max_timestamp, last_contact=None),
        report(velocity=2.0, last_contact=max_timestamp),
        report(velocity=3.0, time_position=max_timestamp + 1),
        *[report(velocity=4.0, last_contact=max_timestamp + 1)] * 2,
        report(velocity=5.0, time_position=max_timestamp + 1, latitude=None),
    )
    assert stream.stored("velocity") == speeds


@pytest.mark.parametrize(
    "job",
    [
        sessions.start_contact_sessions,
        monitors.start_sliding_traffic,
        proximity.start_proximity_alerts,
    ],
)
def test_batch_does_not_rewrite_earlier_hour_partitions(rig, job):
    stream = rig(job, schemas.SILVER)
    stream.deliver(
        *[
            report(second, icao24=icao24)
            for second in (1_000, 37_000)
            for icao24 in ("abc001", "abc002")
        ]
    )
    first_hour_files = sorted(Path(stream.table).glob("*/hour=0/*.parquet"))
    stream.deliver(report(37_010), report(37_010, icao24="abc002"))
    assert (
        first_hour_files
        and sorted(Path(stream.table).glob("*/hour=0/*.parquet")) == first_hour_files
    )


def test_sessions_use_no_streaming_state(rig):
    stream = rig(sessions.start_contact_sessions, schemas.BRONZE)
    stream.deliver(*[report(second) for second in range(50)])
    assert [
        rows for event, rows in stream.events("event", "state_rows") if event == "batch"
    ] == [0]


def test_small_batches_use_one_state_partition_per_core_regardless_of_session_config(
    spark, rig, setting
):
    stream = rig(layers.start_silver_stream, schemas.BRONZE)
    cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", cores + 5)
    append_file(stream.source, [report(0), report(0), report(1)], schemas.BRONZE)
    query = stream.start(TriggerConfig(None, 1_000_000))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)

    stream.deliver(report(1), report(2), pace=TriggerConfig(None, None))
    assert stream.stored("time_position") == [
        (MIDNIGHT + second,) for second in range(3)
    ]


def test_replay_limits_rows_per_file(spark):
    replay = Replay.of(spark.range(50, numPartitions=1), F.col("id") % 2, file_rows=10)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in spark.read.parquet(replay.waiting).inputFiles()
    ]
    assert sorted(row_counts) == [5, 5, 10, 10, 10, 10]
