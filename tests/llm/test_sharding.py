import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shard_rows,
    write_shards,
)
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    sorted_rows,
)


def assert_exact_shards(rows, shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    for shard in range(shards):
        assert sorted(slots_by_shard.pop(shard, [])) == list(
            range(len(rows) // shards + (shard < len(rows) % shards))
        )
    assert not slots_by_shard


@pytest.mark.parametrize(
    ("good", "total", "draws"), [(7, 20, 9), (3, 4, 3), (0, 5, 2), (400, 1_000, 300)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, draws):
    params = [F.lit(value).cast("bigint") for value in (good, total, draws)]
    trials = 4_000
    observed = dict(
        spark.range(trials)
        .groupBy(sample_hypergeometric(*params, F.col("id")))
        .count()
        .collect()
    )
    for outcome in range(draws + 1):
        expected = (
            trials
            * math.comb(good, outcome)
            * math.comb(total - good, draws - outcome)
            / math.comb(total, draws)
        )
        assert abs(observed.get(outcome, 0) - expected) <= 5 * math.sqrt(expected) + (
            expected > 0
        )


def test_communication_matrix_has_exact_marginals_and_hypergeometric_variance(spark):
    sizes_df = spark.range(150).selectExpr(
        "int(3 * id) AS source", "if(id = 5, 10000, 100L) AS rows"
    )
    matrix = np.array(
        [
            counts
            for _, counts in sorted(sample_communication_matrix(sizes_df, 4).collect())
        ]
    )
    assert matrix.sum(axis=1).tolist() == [
        10_000 if source == 5 else 100 for source in range(150)
    ]
    assert matrix.sum(axis=0).tolist() == [6_225] * 4
    assert np.delete(matrix, 5, axis=0).var() == pytest.approx(
        100 * 0.25 * 0.75, rel=0.2
    )


def test_shard_and_slot_are_independent_of_input_position(spark):
    skewed_df = spark.range(4_000, numPartitions=1).union(
        spark.range(4_000, 12_003, numPartitions=6)
    )
    rows = sorted(shard_rows(skewed_df, 5).collect())
    assert [row.id for row in rows] == list(range(12_003))
    assert_exact_shards(rows, 5)
    assert (
        abs(np.corrcoef([row.id for row in rows], [row.slot for row in rows])[0, 1])
        < 0.04
    )
    shard_pair_counts = Counter(
        (row.shard, next_row.shard) for row, next_row in zip(rows, rows[1:])
    )
    assert all(abs(count - 480) < 110 for count in shard_pair_counts.values())
    assert (
        sorted(shard_rows(skewed_df, 5).collect())
        == rows
        != sorted(shard_rows(skewed_df, 5, seed=1).collect())
    )


def test_handles_edge_case_rows(spark):
    sharded_df = shard_rows(
        edge_case_documents(spark).withColumn("Shard", F.lit("stale")), 20
    )
    assert sorted_rows(sharded_df.select("doc_id", "text").collect()) == sorted_rows(
        edge_case_rows()
    )
    assert_exact_shards(sharded_df.collect(), 20)
    assert_input_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert shard_rows(documents(spark, []), 3).collect() == []


def test_writes_shards_as_partition_directories(spark, tmp_path):
    write_shards(spark.range(10), str(tmp_path / "shards"), 3)
    assert_exact_shards(spark.read.parquet(str(tmp_path / "shards")).collect(), 3)
