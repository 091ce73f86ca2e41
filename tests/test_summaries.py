import bisect
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airstrata.functions.clock import utc_date
from airstrata.operators.quantiles import cumulative_histogram, exact_quantile
from airstrata.sources import dataset
from airstrata.traffic import queries, sql, summaries
from tests.builders import MIDNIGHT, frame
from tests.compare import normalize_rows, run_sql


def nearest_rank(values, percentile):
    return values[math.ceil(len(values) * percentile / 100) - 1] if values else None


@pytest.mark.parametrize("bin_width", [None, 0.5, 1_000])
def test_exact_quantiles_match_nearest_rank(spark, bin_width):
    rng = random.Random(11)
    percentiles = (1, 50, 95, 100)
    group_sizes = {None: 200, "even": 20, "two": 2, "one": 1, "none": 0}
    groups = {
        key: sorted(round(rng.gauss(0, 3), 1) for _ in range(size))
        for key, size in group_sizes.items()
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in (*values, None)
    ]
    df = frame(spark, rows, "key STRING, value DOUBLE")
    histogram_df = cumulative_histogram(df, ["key"], "value", bin_width)
    quantiles_df = histogram_df.groupBy("key").agg(
        F.array(*[exact_quantile("value", p) for p in percentiles])
    )
    assert dict(normalize_rows(quantiles_df)) == {
        key: tuple(nearest_rank(values, p) for p in percentiles)
        for key, values in groups.items()
    }


def test_distinct_aircraft_are_estimated_at_every_grain(spark, data_dir):
    estimates = {
        row[:4]: row[4]
        for row in normalize_rows(queries.approx_distinct_aircraft(spark, data_dir))
    }
    exact_counts = {
        row[:4]: row[4]
        for row in normalize_rows(run_sql(data_dir, sql.EXACT_DISTINCT_AIRCRAFT))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_count_each_aircraft_once(spark):
    reports_df = spark.range(600_000).selectExpr(
        "hex(id % 200000) AS icao24",
        "'Testland' AS origin_country",
        f"{MIDNIGHT} + id DIV 30 AS last_contact",
    )
    sketches_df = summaries.aircraft_sketches(reports_df)
    assert sketches_df.agg(F.max(F.length("aircraft_sketch"))).first()[0] < 17_000
    overall = (
        summaries.estimate_distinct_aircraft(sketches_df)
        .filter("grain = 'all'")
        .first()
    )
    assert overall.aircraft_estimate == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    measures = ("baro_altitude", "velocity")
    groups = defaultdict(list)
    airborne_df = dataset.silver_reports(spark, data_dir).filter("NOT on_ground")
    measures_df = airborne_df.select(
        "origin_country", utc_date("last_contact"), *measures
    )
    for country, day, *values in measures_df.collect():
        for name, value in zip(measures, values):
            if value is not None and math.isfinite(value):
                groups[country, day, name].append(value)

    estimates = normalize_rows(queries.approx_flight_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values, tolerance = sorted(groups[row[:3]]), 0.001 * row[3] + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:]):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
