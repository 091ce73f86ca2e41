"""Tests for the corpus pipeline. The credential is synthetic test data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airstrata.llm import corpus
from airstrata.llm.secret_scan import REDACTED
from tests.builders import arrow_table
from tests.llm.builders import (
    assert_input_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
    sorted_rows,
)
from tests.llm.test_packing import expected_chunks

TOKEN = "9f2b7c41d08e36a5b1c94e07f3d28a6c5e1b90d4"
TEXT_WITH_SECRET = f'{random_text(5)} token = "{TOKEN}" and on'


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [
        random_text(0, 3_000),
        random_text(0, 3_000) + " more",
        "too short",
        f"{random_text(3)} {random_text(7, 30)}",
        random_text(4),
        TEXT_WITH_SECRET,
        None,
    ]
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    pq.write_table(
        arrow_table(rows, corpus.DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table(
            [{"item_id": 0, "text": random_text(7, 30)}], corpus.BENCHMARK_SCHEMA
        ),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, planted_dir):
    expected_docs = [
        (0, random_text(0, 3_000)),
        (4, random_text(4)),
        (5, TEXT_WITH_SECRET.replace(TOKEN, REDACTED)),
    ]
    packed_rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        expected_chunks(expected_docs, 2048)
    )


@pytest.mark.parametrize(("number", "rows_kept"), [(0, 8), (1, 8), (2, 11), (3, 13)])
def test_stages_preserve_input_columns_for_edge_case_rows(
    spark, planted_dir, number, rows_kept
):
    input_df, (_, stage) = edge_case_documents(spark), corpus_pipeline.STAGES[number]
    result_df = stage(spark, input_df, planted_dir)
    assert result_df.dtypes == input_df.dtypes and result_df.count() == rows_kept
    assert_input_columns_preserved(result_df)


def test_stages_return_no_rows_for_empty_corpus(spark, planted_dir):
    empty_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, planted_dir).collect() == []
