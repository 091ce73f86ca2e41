"""Predict whether an airborne aircraft will land soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.flight import LEVEL_BAND_METRES_PER_SECOND, is_airborne
from airstrata.functions.values import all_of, clamp, floor_div, is_finite
from airstrata.operators.lookups import Lookup
from airstrata.schemas import REPORT_KEY
from airstrata.workspace import materialize_with_metrics

_INPUT_COLUMNS = ("baro_altitude", "velocity", "vertical_rate")


def predict_landings(
    silver_df: DataFrame, cutoff: int, horizon: int = 600
) -> DataFrame:
    """Return ``landed`` and its predicted ``probability`` for examples at or after ``cutoff``.

    ``cutoff`` is in epoch seconds. The model is trained on examples whose horizon ends before
    the cutoff, using only altitude, speed and vertical rate as inputs.
    """
    time = F.col("time_position")
    train_df = build_labelled_examples(silver_df.filter(time < cutoff), horizon).filter(
        time < cutoff - horizon
    )
    probability = _fit_logistic_regression(train_df, horizon)
    test_df = build_labelled_examples(silver_df.filter(time >= cutoff), horizon)
    return test_df.select(*REPORT_KEY, "landed", probability.alias("probability"))


def build_labelled_examples(silver_df: DataFrame, horizon: int) -> DataFrame:
    """Label airborne reports with finite inputs by whether a ground report follows within the horizon."""
    time = F.col("time_position")
    slot = floor_div(time, horizon).alias("slot")
    # The horizon spans at most two slots, so this slot's last ground time and the next slot's first suffice.
    ground_times_df = (
        silver_df.filter("on_ground")
        .groupBy("icao24", slot)
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    ground_lookup = ground_times_df.selectExpr(
        "icao24", "stack(2, slot, last, slot - 1, first) AS (slot, time)"
    )
    ground_lookup = Lookup.of(
        ground_lookup.groupBy("icao24", "slot").agg(
            F.collect_list("time").alias("grounded_at")
        )
    )
    landed = F.exists(
        "grounded_at", lambda ground_time: (ground_time - time).between(1, horizon)
    )
    airborne_df = silver_df.filter(
        is_airborne() & all_of(map(is_finite, _INPUT_COLUMNS))
    ).select(*REPORT_KEY, *_INPUT_COLUMNS, slot)
    labelled_df = ground_lookup.join(airborne_df, ["icao24", "slot"], "left")
    return labelled_df.select(
        *REPORT_KEY, *_INPUT_COLUMNS, F.coalesce(landed, F.lit(False)).alias("landed")
    )


def _quantize_inputs() -> dict[str, Column]:
    """Quantize the inputs to a grid of at most 151 x 17 x 51 points, clamping extreme values."""
    grid = {
        "baro_altitude": (0, 15_000, 100),
        "velocity": (0, 400, 25),
        "vertical_rate": (-25, 25, 1),
    }
    return {
        name: F.rint(clamp(name, low, high) / step) * step
        for name, (low, high, step) in grid.items()
    }


def _build_features(horizon: int) -> dict[str, Column]:
    altitude, speed, vertical_rate = _quantize_inputs().values()
    log_altitude = F.log1p(altitude / 500)
    descending = (vertical_rate < -LEVEL_BAND_METRES_PER_SECOND).cast("double")
    # Log of the time to reach the ground at the current descent rate, relative to the horizon.
    log_time_to_ground = F.log(
        (altitude + 100) / F.greatest(-vertical_rate, F.lit(0.5)) / horizon
    )
    return {
        "height": log_altitude,
        "speed": speed / 100,
        "climbing": (vertical_rate > LEVEL_BAND_METRES_PER_SECOND).cast("double"),
        "descending": descending,
        "descending_height": descending * log_altitude,
        "arrives_in_time": descending * F.tanh(-4 * log_time_to_ground),
    }


def _fit_logistic_regression(train_df: DataFrame, horizon: int) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Identical quantized examples are aggregated into weights, so iterations never rescan the reports.
    """
    features = _build_features(horizon)
    weighted_df, metrics = materialize_with_metrics(
        train_df.withColumns(_quantize_inputs())
        .groupBy(*_INPUT_COLUMNS, F.col("landed").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
        .withColumns(features),
        rows=F.count("*"),
    )
    if metrics["rows"] == 0:
        return F.lit(0.5)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=30
    ).fit(assembled_df)
    terms = [
        float(coef) * feature
        for coef, feature in zip(model.coefficients.toArray(), features.values())
    ]
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
