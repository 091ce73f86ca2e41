"""Ingestion of raw poll responses into the bronze layer."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from airstrata.operators.decoding import decode_polls, explode_states, repartition_polls
from airstrata.sources.files import load_schema
from airstrata.sources.layers import bronze_table, polls_table

log = logging.getLogger(__name__)


def ingest_polls(
    spark: SparkSession,
    polls_path: str,
    bronze_path: str,
    schema_path: str | None = None,
) -> int:
    """Decode poll responses, append their reports to bronze and return the number of rows written.

    Reports are not validated or deduplicated, so that silver can always be rebuilt from bronze.
    Failed, empty and malformed polls are skipped without failing the job.
    """
    polls = polls_table(polls_path).read(spark)
    if explode_states(polls).isEmpty():
        log.warning("The replies in %s hold no reports", polls_path)
        return 0
    reports = decode_polls(repartition_polls(polls), load_schema(schema_path))
    return bronze_table(bronze_path).write(reports, "append").rows
