"""Exact quantiles computed from histograms, so that no task has to hold all rows of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.values import floor_div


def cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bin_width: float | None = None,
) -> DataFrame:
    """Build the histogram for :func:`exact_quantile`, with one row per group and distinct value.

    ``occurrences`` is the value's row count, ``at_most`` the cumulative count up to and including
    it, and ``total`` the group's non-null count. Nulls get a row but are excluded from ranking.

    Without ``bin_width`` a group's distinct values are sorted in one task, which suits bounded
    domains such as whole seconds. With it they are sorted in bins of that width, which suits
    high-cardinality measurements.
    """
    histogram = df.groupBy(*keys, value_column).agg(F.count("*").alias("occurrences"))
    count = F.when(F.isnotnull(value_column), F.col("occurrences")).otherwise(0)
    if bin_width is None:
        window = Window.partitionBy(*keys)
        return histogram.withColumns(
            {
                "at_most": F.sum(count).over(window.orderBy(value_column)),
                "total": F.sum(count).over(window),
            }
        )

    # Wrap the keys and the bin in structs to make the join null-safe.
    binned = histogram.withColumns(
        {
            "_group": F.struct(*keys),
            "_bin": F.struct(floor_div(value_column, bin_width).alias("number")),
        }
    )
    window = Window.partitionBy("_group")
    bin_total = F.col("size")
    offsets = (
        binned.groupBy("_group", "_bin")
        .agg(F.sum(count).alias("size"))
        .select(
            "_group",
            "_bin",
            (F.sum(bin_total).over(window.orderBy("_bin")) - bin_total).alias("_below"),
            F.sum(bin_total).over(window).alias("total"),
        )
    )
    bin_running_total = F.sum(count).over(
        Window.partitionBy("_group", "_bin").orderBy(value_column)
    )
    return binned.join(offsets, ["_group", "_bin"]).select(
        *histogram.columns,
        (F.col("_below") + bin_running_total).alias("at_most"),
        "total",
    )


def exact_quantile(value_column: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with a cumulative percentage of at least ``percent``."""
    return F.min(
        F.when(F.col("at_most") * 100 >= F.col("total") * percent, F.col(value_column))
    )
