from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from airstrata import schemas
from airstrata.operators.rollup import hourly_country_stats
from airstrata.plans import aircraft_state, queries, sql
from airstrata.plans.bronze import ingest_polls
from airstrata.plans.erasure import erase_aircraft
from airstrata.plans.gold import apply_increment, refresh_gold, repair_gold
from airstrata.plans.lake import load_lake
from airstrata.plans.silver import (
    compact_by_date,
    expire_reports,
    merge_into_silver,
    quarantine_rejects,
    replay_quarantine,
)
from airstrata.sources import dataset
from airstrata.sources.layers import Lake, gold_table, silver_table
from tests.builders import (
    OUT_OF_RANGE_TIMES,
    MIDNIGHT,
    NAN,
    append_file,
    moment,
    poll,
    report,
    vector,
)
from tests.compare import assert_same_rows, normalize_rows, run_sql


def data_files(path) -> list[Path]:
    return sorted(Path(path).rglob("*.parquet"))


def test_ingestion_appends_rows_and_skips_failed_polls(spark, tmp_path):
    valid = append_file(
        tmp_path / "good",
        [poll(1, [vector(), vector()]), poll(2, status=429)],
        schemas.POLLS,
    )
    failed = append_file(
        tmp_path / "failed",
        [poll(3, []), poll(4, [vector()], status=500)],
        schemas.POLLS,
    )
    bronze = str(tmp_path / "bronze")
    assert [ingest_polls(spark, valid, bronze) for _ in range(2)] == [2, 2]
    files_before = data_files(bronze)
    assert ingest_polls(spark, failed, bronze) == 0
    assert data_files(bronze) == files_before
    assert spark.read.parquet(bronze).count() == 4


def test_ingestion_uses_custom_schema_file(spark, tmp_path):
    (tmp_path / "extended.ddl").write_text(f"{schemas.REPORT}, category FLOAT")
    landing = append_file(
        tmp_path / "polls", [poll(1, [[*vector(), "4.5"]])], schemas.POLLS
    )
    ingest_polls(
        spark, landing, str(tmp_path / "bronze"), str(tmp_path / "extended.ddl")
    )
    assert spark.read.parquet(str(tmp_path / "bronze")).first().category == 4.5


def test_backfill_deduplicates_and_uses_single_ingestion_timestamp(spark, data_dir):
    start_time = datetime.now(UTC)
    silver = queries.silver_backfill(spark, data_dir).toArrow()
    assert_same_rows(
        silver.drop_columns("ingestion_timestamp"),
        run_sql(data_dir, sql.BACKFILLED_REPORTS),
    )
    [ingestion_timestamp] = silver["ingestion_timestamp"].unique().to_pylist()
    assert start_time <= ingestion_timestamp <= datetime.now(UTC)


def test_merge_inserts_only_missing_reports_and_preserves_existing_rows(
    spark, data_dir
):
    merged_df = queries.silver_merge_new(spark, data_dir)
    assert_same_rows(
        merged_df.drop("ingestion_timestamp"), run_sql(data_dir, sql.MERGED_REPORTS)
    )
    assert_same_rows(
        merged_df.filter("NOT inserted").drop("inserted"),
        dataset.silver_reports(spark, data_dir),
    )


def test_quarantine_replay_inserts_only_repairable_missing_reports(spark, tmp_path):
    # Synthetic reports with deliberately invalid addresses and values.
    rejected = [
        report(0, icao24="abc001\n", velocity=1.0),
        report(1, icao24=" abc00１"),
        report(2, baro_altitude=-30.0),
        report(3, icao24="abc 01"),
        report(4, icao24="abc001 ", latitude=91.0),
    ]
    silver = append_file(tmp_path / "silver", [report(0)], schemas.SILVER)
    quarantine = str(tmp_path / "quarantine")
    assert (
        quarantine_rejects(
            spark,
            append_file(tmp_path / "bronze", rejected, schemas.BRONZE),
            quarantine,
        )
        == 5
    )
    assert [replay_quarantine(spark, quarantine, silver) for _ in range(2)] == [2, 0]
    silver_df = silver_table(silver).read(spark).orderBy("time_position")
    assert normalize_rows(silver_df.select("icao24", "baro_altitude", "velocity")) == [
        ("abc001", 5000, 200),
        ("abc001", 5000, 200),
        ("abc001", None, 200),
    ]


def test_date_partitions_contain_all_reports(spark, data_dir):
    partitions = queries.silver_partition_by_date(spark, data_dir).toArrow()
    assert_same_rows(
        partitions.drop_columns("file_count"), run_sql(data_dir, sql.REPORTS_PER_DATE)
    )
    assert set(partitions["file_count"].to_pylist()) == {1}


def test_compaction_file_count_scales_with_partition_size(
    spark, sample_dir, tmp_path, setting
):
    fragmented = str(tmp_path / "scattered")
    dataset.silver_reports(spark, sample_dir).repartition(24).write.parquet(fragmented)
    compact_by_date(spark, fragmented, str(tmp_path / "roomy"))
    assert len(data_files(tmp_path / "roomy")) == len(
        list((tmp_path / "roomy").glob("date=*"))
    )

    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    compact_by_date(spark, fragmented, str(tmp_path / "tight"))
    file_counts = [
        len(data_files(partition)) for partition in (tmp_path / "tight").glob("date=*")
    ]
    assert min(file_counts) == 1 < max(file_counts)


def test_load_lake_is_idempotent_for_silver_and_gold(spark, tmp_path):
    responses = [
        poll(1, [vector(0), vector(4000, last_contact=None)]),
        poll(2, [vector(0, velocity=1)]),
    ]
    landing = append_file(tmp_path / "polls", responses, schemas.POLLS)
    lake = Lake.under(str(tmp_path))
    assert load_lake(spark, landing, lake) == {"bronze": 3, "silver": 2, "gold": 2}
    tables = [silver_table(lake.silver), gold_table(lake.gold)]
    snapshots = [table.read(spark).toArrow() for table in tables]
    assert load_lake(spark, landing, lake) == {"bronze": 3, "silver": 0, "gold": 2}
    for table, snapshot in zip(tables, snapshots):
        assert_same_rows(table.read(spark), snapshot)


def test_incremental_load_rewrites_only_affected_partitions(spark, tmp_path):
    existing = [report(0), report(3600), report(7200, last_contact=None)]
    incoming = [
        report(0),
        report(3630),
        report(7230, last_contact=None),
        report(90_000),
    ]
    silver = append_file(tmp_path / "silver", existing, schemas.SILVER)
    bronze = append_file(tmp_path / "bronze", incoming, schemas.BRONZE)
    gold = str(tmp_path / "gold")
    refresh_gold(spark, silver, gold)
    first_hour_files = data_files(f"{gold}/date=2026-01-01/hour=0")

    affected_partitions = apply_increment(spark, bronze, silver, gold)
    assert affected_partitions == {
        ("2026-01-01", "1"),
        ("2026-01-02", "1"),
        (None, None),
    }
    assert data_files(f"{gold}/date=2026-01-01/hour=0") == first_hour_files
    totals_df = (
        gold_table(gold).read(spark).orderBy("date", "hour").select("total_flights")
    )
    assert normalize_rows(totals_df) == [(2,), (1,), (2,), (1,)]

    files_before = data_files(tmp_path)
    assert apply_increment(spark, bronze, silver, gold) == set()
    assert data_files(tmp_path) == files_before


def test_repair_rewrites_only_partitions_with_added_or_removed_reports(spark, tmp_path):
    unchanged = [report(0), report(3600), report(1, last_contact=None)]
    gold = str(tmp_path / "gold")
    refresh_gold(
        spark,
        append_file(tmp_path / "before", [report(-1), *unchanged], schemas.SILVER),
        gold,
    )
    first_hour_files = data_files(f"{gold}/date=2026-01-01/hour=0")
    added = [report(3601, origin_country=None), report(2, last_contact=None)]
    silver = append_file(tmp_path / "after", unchanged + added, schemas.SILVER)

    assert repair_gold(spark, silver, gold) == {
        ("2025-12-31", "23"),
        ("2026-01-01", "1"),
        (None, None),
    }
    assert data_files(f"{gold}/date=2026-01-01/hour=0") == first_hour_files
    assert_same_rows(
        gold_table(gold).read(spark),
        hourly_country_stats(silver_table(silver).read(spark)),
    )

    files_before = data_files(gold)
    assert repair_gold(spark, silver, gold) == set()
    assert data_files(gold) == files_before


def test_incremental_load_handles_out_of_range_timestamps(spark, tmp_path):
    existing, incoming = (
        [report(second, last_contact=time) for time in OUT_OF_RANGE_TIMES]
        for second in (0, 1)
    )
    silver = append_file(tmp_path / "silver", existing, schemas.SILVER)
    gold = str(tmp_path / "gold")
    refresh_gold(spark, silver, gold)
    apply_increment(
        spark, append_file(tmp_path / "bronze", incoming, schemas.BRONZE), silver, gold
    )
    assert normalize_rows(gold_table(gold).read(spark).select("total_flights")) == [
        (2,)
    ] * len(OUT_OF_RANGE_TIMES)


def test_expiring_all_reports_leaves_empty_gold_table(spark, tmp_path):
    silver = append_file(tmp_path / "silver", [report(0), report(10)], schemas.SILVER)
    retained = str(tmp_path / "retained")
    gold = str(tmp_path / "gold")
    assert refresh_gold(spark, silver, gold) == 1
    assert expire_reports(spark, silver, retained, moment(MIDNIGHT + 10)) == 1
    assert expire_reports(spark, silver, retained, moment(MIDNIGHT + 10.5)) == 0
    assert refresh_gold(spark, retained, gold) == 0
    assert gold_table(gold).read(spark).count() == 0


def test_late_report_does_not_overwrite_newer_state(spark, tmp_path):
    existing = [
        report(100, icao24=address) for address in ("00000a", "00000b", "00000c")
    ]
    incoming = [
        report(99, icao24="00000a", velocity=1.0),
        report(100, icao24="00000b", velocity=1.0),
        report(100, icao24="00000c", velocity=1.0, last_contact=MIDNIGHT + 101),
        report(0, icao24="00000d", velocity=1.0),
    ]
    state = str(tmp_path / "state")
    bronze = append_file(tmp_path / "bronze", incoming, schemas.BRONZE)
    aircraft_state.build_state(
        spark, append_file(tmp_path / "silver", existing, schemas.SILVER), state
    )
    for expected_changes in [("00000c", "updated"), ("00000d", "inserted")], []:
        assert (
            sorted(normalize_rows(aircraft_state.upsert_state(spark, bronze, state)))
            == expected_changes
        )
        state_df = aircraft_state.state_table(state).read(spark).orderBy("icao24")
        assert [row.velocity for row in state_df.collect()] == [200, 200, 1, 1]


@pytest.mark.parametrize(
    "change", [{"origin_country": "Other"}, {"velocity": 200.001}, {"velocity": NAN}]
)
def test_repair_detects_changes_with_same_row_count(spark, tmp_path, change):
    unchanged = [report(0, velocity=NAN), report(3600)]
    gold = str(tmp_path / "gold")
    refresh_gold(
        spark,
        append_file(tmp_path / "before", [*unchanged, report(3601)], schemas.SILVER),
        gold,
    )
    first_hour_files = data_files(f"{gold}/date=2026-01-01/hour=0")
    silver = append_file(
        tmp_path / "after", [*unchanged, report(3602, **change)], schemas.SILVER
    )
    assert repair_gold(spark, silver, gold) == {("2026-01-01", "1")}
    assert data_files(f"{gold}/date=2026-01-01/hour=0") == first_hour_files
    assert_same_rows(
        gold_table(gold).read(spark),
        hourly_country_stats(silver_table(silver).read(spark)),
    )


def test_merging_late_rows_prunes_unaffected_partitions(spark, tmp_path):
    silver = append_file(
        tmp_path / "silver", [report(day * 86_400) for day in range(3)], schemas.SILVER
    )
    compact_by_date(spark, silver)
    [unaffected_file] = data_files(f"{silver}/date=2026-01-02")
    unaffected_file.write_bytes(
        b"deliberately corrupted, so that opening this day would fail"
    )
    incoming = [
        report(0),
        report(1),
        report(2 * 86_400),
        report(2 * 86_400, last_contact=None),
    ]
    assert (
        merge_into_silver(
            spark, append_file(tmp_path / "bronze", incoming, schemas.BRONZE), silver
        )
        == 2
    )


def test_expiry_preserves_retained_table_on_corrupt_input(spark, tmp_path):
    silver = append_file(tmp_path / "silver", [report(0), report(1)], schemas.SILVER)
    retained = str(tmp_path / "kept")
    expire_reports(spark, silver, retained, moment(MIDNIGHT))
    Path(silver, "damaged.parquet").write_bytes(b"deliberately corrupted for the test")
    with pytest.raises(Exception, match="damaged.parquet"):
        expire_reports(spark, silver, retained, moment(MIDNIGHT))
    assert silver_table(retained).read(spark).count() == 2


@pytest.mark.parametrize("compacted", ["never", "in place", "elsewhere"])
def test_erasure_purges_aircraft_from_all_files_and_preserves_other_partitions(
    spark, tmp_path, compacted
):
    rows = [
        report(0),
        report(3600),
        report(3601, icao24="ABC002"),
        report(7200, icao24="abc002"),
    ]
    silver = append_file(tmp_path / "silver", rows, schemas.SILVER)
    gold = str(tmp_path / "gold")
    bronze = append_file(
        tmp_path / "bronze",
        [*rows, report(icao24=" abc002\n"), report(icao24=None)],
        schemas.BRONZE,
    )
    if compacted == "in place":
        compact_by_date(spark, silver)
    elif compacted == "elsewhere":
        compact_by_date(spark, silver, silver := str(tmp_path / "dated"))
    refresh_gold(spark, silver, gold)
    first_hour_files = data_files(f"{gold}/date=2026-01-01/hour=0")
    blocklist = append_file(
        tmp_path / "blocked", [{"icao24": "Abc002"}, {"icao24": None}], "icao24 STRING"
    )

    assert erase_aircraft(spark, blocklist, bronze, silver, gold) == {
        "silver": 2,
        "bronze": 3,
    }
    on_disk_df = spark.read.parquet(*map(str, data_files(bronze) + data_files(silver)))
    assert sorted(normalize_rows(on_disk_df.select("icao24")), key=str) == [
        ("abc001",)
    ] * 4 + [(None,)]
    assert sorted(
        normalize_rows(gold_table(gold).read(spark).select("hour", "total_flights"))
    ) == [(0, 1), (1, 1)]
    assert data_files(f"{gold}/date=2026-01-01/hour=0") == first_hour_files

    files_before = data_files(tmp_path)
    assert erase_aircraft(spark, blocklist, bronze, silver, gold) == {
        "silver": 0,
        "bronze": 0,
    }
    assert data_files(tmp_path) == files_before


@pytest.mark.parametrize(("days", "shuffles"), [(3, 1), (40, 2)])
def test_merge_adds_shuffle_only_when_batch_spans_many_days(
    spark, tmp_path, monkeypatch, capsys, days, shuffles
):
    def explain_and_write(df):
        df.explain()
        return DataFrameWriter(df)

    incoming = [
        report(86_400 * day + second) for day in range(days) for second in (0, 0, 1, 2)
    ]
    bronze = append_file(tmp_path / "bronze", incoming, schemas.BRONZE)
    silver = str(tmp_path / "silver")
    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_write))
    assert merge_into_silver(spark, bronze, silver) == 3 * days
    assert capsys.readouterr().out.count("- Exchange ") == shuffles
    assert len({file.parent.name for file in data_files(silver)}) == days
    assert merge_into_silver(spark, bronze, silver) == 0
