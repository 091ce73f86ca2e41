"""Uniformly shuffle rows into exactly sized shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008):

1. Randomly permute the rows within each input partition.
2. Sample a matrix of how many rows each partition sends to each shard. It follows the distribution
   induced by a uniform permutation of all rows, so its row and column sums are exact.
3. Exchange the rows in a single shuffle.
4. Permute each shard in sub-partitions (lanes), so that no task holds a whole shard.

Every step, including the sampling, uses native Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.frames import unwrap_row, wrap_row
from airstrata.operators.lookups import Lookup
from airstrata.session import get_shuffle_partitions
from airstrata.workspace import materialize, materialize_with_metrics

# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_LANES_PER_TASK = 8
_SPLIT_LEVELS_PER_STAGE = 6


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` (0 to ``shards - 1``) and a ``slot``, its contiguous index in that shard.

    Shard sizes differ by at most one row, and every permutation is equally likely. The result is
    deterministic for the same seed, input partitions and session settings.

    Assignment ignores column values, so nulls, long texts and duplicate rows need no special handling.
    Empty input gives empty output. Existing ``shard`` or ``slot`` columns are overwritten; all other
    columns are preserved.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    # Checkpoint the row positions so that a retried task cannot assign rows differently.
    permuted = materialize(
        wrap_row(df)
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .select(
            "row",
            F.spark_partition_id().alias("source"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("place"),
        )
    )
    matrix = sample_communication_matrix(
        permuted.groupBy("source").agg(F.count("*").alias("rows")), shards, seed
    )
    bounds = Lookup.of(
        matrix.select("source", _array_cumsum(F.col("counts")).alias("ends"))
    )
    num_lanes = math.ceil(
        _LANES_PER_TASK * get_shuffle_partitions(df.sparkSession) / shards
    )

    def assign_lanes(positions: DataFrame) -> DataFrame:
        sort_key = F.xxhash64(F.lit(seed), "source", "place")
        shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
        return positions.withColumns(
            {"shard": shard, "lane": F.pmod(sort_key, num_lanes), "lot": sort_key}
        )

    # Assignment depends only on row position, so lane sizes can be computed without rescanning the data.
    positions = bounds.rows.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.element_at("ends", -1) - 1))
    )
    lane_end = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_sizes = assign_lanes(positions).groupBy("shard", "lane").count()
    lane_offsets = Lookup.of(
        lane_sizes.select("shard", "lane", (lane_end - F.col("count")).alias("first"))
    )

    assigned = lane_offsets.join(
        assign_lanes(bounds.join(permuted, ["source"])), ["shard", "lane"]
    )
    lane_rank = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("lot", "source", "place")
    )
    return unwrap_row(
        assigned.withColumn("slot", F.col("first") + lane_rank - 1), "shard", "slot"
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle ``df`` into a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = shard_rows(df, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: DataFrame, shards: int, seed: int = 0
) -> DataFrame:
    """Sample the per-shard row ``counts`` for each ``source`` partition, given its number of ``rows``.

    The sources are bisected recursively. One half samples its share of the group's shard quotas and
    the other takes the remainder, so the halves can be processed independently in different tasks.
    """
    sources = F.sort_array(F.collect_list(F.struct("source", "rows"))).alias("sources")
    root, metrics = materialize_with_metrics(
        partition_sizes.agg(sources), sources=F.max(F.size("sources"))
    )
    quotas = F.expr(
        f"transform(sequence(1, {shards}), shard -> (total + {shards} - shard) DIV {shards})"
    )
    groups = root.withColumn("total", _array_sum(F.col("sources.rows"))).select(
        "sources", quotas.alias("counts")
    )

    midpoint = F.expr("CAST(size(sources) DIV 2 AS INT)")
    left = F.slice("sources", 1, midpoint)
    right = F.slice("sources", midpoint + 1, F.size("sources"))
    rng_key = F.xxhash64(F.lit(seed), F.col("sources.source"))
    left_counts = _sample_multivariate_hypergeometric(
        F.col("counts"), _array_sum(left["rows"]), rng_key
    )
    right_counts = F.zip_with(
        "counts", "drawn", lambda quota, left_count: quota - left_count
    )
    halves = F.array(
        F.struct(left.alias("sources"), F.col("drawn").alias("counts")),
        F.struct(right.alias("sources"), right_counts.alias("counts")),
    )
    for level in range(max(metrics["sources"] - 1, 0).bit_length()):
        if level and level % _SPLIT_LEVELS_PER_STAGE == 0:
            groups = groups.repartition(
                get_shuffle_partitions(partition_sizes.sparkSession), rng_key
            )
        groups = groups.withColumn("drawn", left_counts).select(F.inline(halves))
    return groups.select(F.explode("sources.source").alias("source"), "counts")


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, of which ``successes`` count as a success. Uses the Gumbel-max
    trick: the outcome that maximizes log probability plus Gumbel noise has exactly this distribution.
    The noise is derived by hashing ``rng_key``. By Hoeffding's bound, the skipped tail outcomes have a
    combined probability under 1e-21, far below the resolution of a double-precision sample.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(rng_key, k), 12) + 0.5) / float(
            1 << 52
        )
        score = acc["weight"] - F.log(-F.log(uniform))
        best = F.greatest(
            acc["best"], F.struct(score.alias("score"), k.alias("outcome"))
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        return F.struct(
            (acc["weight"] + F.log(pmf_ratio)).alias("weight"), best.alias("best")
        )

    initial_best = F.struct(
        F.lit(-math.inf).alias("score"), lower_bound.alias("outcome")
    )
    initial_state = F.struct(F.lit(0.0).alias("weight"), initial_best.alias("best"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_argmax
    )["best"]["outcome"]


def _sample_multivariate_hypergeometric(
    category_sizes: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample per-category counts for ``draws`` items, one category at a time from the remaining population."""

    def sample_category(acc: Column, size: Column) -> Column:
        sampled = sample_hypergeometric(
            size, acc["total"], acc["draws"], F.xxhash64(rng_key, F.size(acc["taken"]))
        )
        # Aggregate over a one-element array to bind the sample to a variable and avoid computing it twice.
        return F.aggregate(
            F.array(sampled),
            acc,
            lambda state, count: F.struct(
                (state["total"] - size).alias("total"),
                (state["draws"] - count).alias("draws"),
                F.concat(state["taken"], F.array(count)).alias("taken"),
            ),
        )

    empty = F.array().cast("array<bigint>")
    initial_state = F.struct(
        _array_sum(category_sizes).alias("total"),
        draws.alias("draws"),
        empty.alias("taken"),
    )
    return F.aggregate(category_sizes, initial_state, sample_category)["taken"]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _array_cumsum(values: Column) -> Column:
    def append_running_total(acc: Column, x: Column) -> Column:
        return F.concat(
            acc, F.array(F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + x)
        )

    return F.aggregate(values, F.array().cast("array<bigint>"), append_running_total)
