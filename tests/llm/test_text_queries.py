"""Test the named queries on the sample data against SQL, brute-force references or known ground truth."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from airstrata.llm import queries, sql
from tests.compare import assert_same_rows, normalize_rows
from tests.llm.brute_force import without_repeats
from tests.llm.builders import sorted_rows
from tests.llm.test_packing import count_gapless_sequences, expected_chunks
from tests.llm.test_sharding import assert_exact_shards
from tests.llm.test_simhash import expected_clusters


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(
        normalize_rows(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.document_shards, sql.DOCUMENT_SIZES),
        (queries.quality_verdicts, sql.TEXT_MEASURES),
        (queries.language_model_scores, sql.WORD_FREQUENCY_SCORES),
        (queries.benchmark_leaks, sql.SHINGLE_CONTAINMENT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_deterministic_columns_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in "documents", "benchmark":
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize("query", [queries.document_shards, queries.secret_findings])
def test_sharding_and_secret_scans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_shards_are_exact(spark, sample_dir):
    assert_exact_shards(
        queries.document_shards(spark, sample_dir).collect(), queries.SHARDS
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    actual = sorted(queries.repeated_passages(spark, sample_dir).collect())
    expected = without_repeats([text.encode() for _, text in texts], 100)
    assert [(row.n_spans, row.n_bytes - row.n_removed) for row in actual] == [
        tuple(map(len, row)) for row in expected
    ]


def test_near_duplicates_match_reference_clusters(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", min_id)
        for doc_id, simhash, min_id in expected_clusters(texts)
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected


def test_packing_is_close_to_lower_bound(spark, sample_dir, texts):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks(texts, 2048)
    ]
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.02 * sum(row.length for row in rows) / 2048
    )


def test_quality_verdicts_match_labels(spark, sample_dir):
    labeled_df = queries.quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labeled_df.where("kept AND (base_failed OR quality = 0)").isEmpty()
    assert labeled_df.where(
        "NOT kept AND NOT base_failed AND quality = 1 AND toxic = 0"
    ).isEmpty()


def test_secret_findings_match_token_assignments(spark, sample_dir, texts):
    secrets_df = (
        queries.secret_findings(spark, sample_dir)
        .where("is_secret")
        .select("doc_id", "start")
    )
    assert sorted(secrets_df.collect()) == [
        (doc_id, match.end())
        for doc_id, text in texts
        for match in re.finditer('(?i)token = "', text)
    ]


def test_all_license_notices_are_confirmed(spark, sample_dir, texts):
    spdx_ids = {
        "GNU": "GPL-3.0",
        "MIT L": "MIT",
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    spdx_ids["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    findings_df = queries.license_findings(spark, sample_dir).select(
        "doc_id", "license", "confirmed"
    )
    assert set(findings_df.collect()) == {
        (doc_id, spdx_id, True)
        for doc_id, text in texts
        for keyword, spdx_id in spdx_ids.items()
        if keyword in text
    }


def test_page_texts_match_article_content(spark, sample_dir):
    expected = {}
    for page_id, page in normalize_rows(
        pq.read_table(f"{sample_dir}/pages.parquet", columns=["page_id", "html"])
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected[page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert (
        dict(queries.page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
