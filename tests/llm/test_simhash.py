import random

import pytest
from pyspark.sql import functions as F

from airstrata.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
    segment_counts,
)
from airstrata.operators.components import connected_components
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint_frame(spark, fingerprints):
    return frame(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint BIGINT"
    )


def expected_clusters(rows):
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    components = brute_force.classes(set(fingerprints), 3)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, signed(fingerprint), min(member_ids, default=None)


def test_embedding_encodes_manhattan_distance_bounded_by_hamming_distance(spark):
    fingerprints = [signed(random.Random(seed).getrandbits(64)) for seed in range(40)]
    points = (
        fingerprint_frame(spark, fingerprints)
        .withColumn("point", segment_counts(F.col("fingerprint")))
        .collect()
    )
    for (a, point_a), (b, point_b) in zip(points, points[1:]):
        manhattan = sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert (
            ((point_a ^ point_b) % 2**64).bit_count()
            == manhattan
            <= ((a ^ b) % 2**64).bit_count()
        )


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 512), (3, 16), (1, 512)])
def test_components_match_brute_force_for_chains_and_dense_cluster(
    spark, distance, cell_size
):
    rng, fingerprints = random.Random(8), {0, -1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                signed(
                    value := value
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
                )
            )
    fingerprints |= {
        signed(value ^ sum(1 << bit for bit in rng.sample(range(24), 5)))
        for _ in range(400)
    }
    # These two fingerprints have the same popcount in every segment but differ in every bit.
    fingerprints |= {0x5555555555555555, signed(0xAAAAAAAAAAAAAAAA)}
    fingerprints_df = fingerprint_frame(spark, fingerprints)
    components_df = connected_components(
        fingerprints_df.toDF("node"),
        link_fingerprints(fingerprints_df, distance, cell_size),
    )
    assert dict(components_df.collect()) == {
        value: min(component)
        for value, component in brute_force.classes(fingerprints, distance).items()
    }


def test_handles_edge_case_rows(spark):
    assert sorted_rows(
        cluster_near_duplicates(edge_case_documents(spark)).collect()
    ) == sorted_rows(expected_clusters(edge_case_rows()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    near_duplicate_df = (
        edge_case_documents(spark)
        .filter("doc_id = 6")
        .withColumns({"doc_id": F.lit(60), "text": F.concat("text", F.lit(" more"))})
    )
    deduplicated_df = drop_near_duplicates(
        edge_case_documents(spark).union(near_duplicate_df)
    )
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        (i,) for i in (1, 3, 6, 7, 8, 8, None, -(2**63))
    )
    assert deduplicated_df.filter("doc_id IS NULL").first().text == random_text(10)
    assert_input_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
