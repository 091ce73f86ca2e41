"""Streaming query monitoring: write start, batch and stop events to the log and a journal table."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from airstrata.functions.clock import epoch_seconds
from airstrata.operators.lookups import Lookup
from airstrata.sources.tables import Table

log = logging.getLogger(__name__)

_INPUT = "airstrata.input"
_OUTPUT = "airstrata.output"

_EVENT_SCHEMA = (
    "event STRING, query_id STRING, run_id STRING, recorded_at TIMESTAMP, batch_id BIGINT, "
    "input_rows BIGINT, written_rows BIGINT, rows_per_second DOUBLE, state_rows BIGINT, "
    "first_polled BIGINT, last_polled BIGINT, stamp_micros BIGINT, error STRING"
)


@dataclass(frozen=True)
class StreamEvent:
    """One row of the journal. ``event`` is ``started``, ``batch``, ``idle`` or ``stopped``."""

    event: str
    query_id: str
    run_id: str
    recorded_at: datetime
    batch_id: int | None = None
    input_rows: int | None = None
    written_rows: int | None = None
    rows_per_second: float | None = None
    state_rows: int | None = None
    first_polled: int | None = None
    last_polled: int | None = None
    stamp_micros: int | None = None
    error: str | None = None


def journal_table(path: str) -> Table:
    """Return the table that stores :class:`StreamEvent` rows."""
    return Table(path, _EVENT_SCHEMA)


def observe_input(bronze: DataFrame) -> DataFrame:
    """Observe each batch's minimum and maximum poll time, in epoch seconds, for the journal."""
    poll_time = epoch_seconds("polled_at")
    return bronze.observe(
        _INPUT,
        F.min(poll_time).alias("first_polled"),
        F.max(poll_time).alias("last_polled"),
    )


def observe_output(silver: DataFrame) -> DataFrame:
    """Observe each batch's output row count and shared ingestion timestamp for the journal."""
    ingestion_micros = F.unix_micros(F.max("ingestion_timestamp"))
    return silver.observe(
        _OUTPUT,
        F.count("*").alias("written_rows"),
        ingestion_micros.alias("stamp_micros"),
    )


def with_batch_lineage(silver: DataFrame, journal_path: str) -> DataFrame:
    """Add the ``run_id`` and ``batch_id`` that wrote each row; null if the journal has no matching batch."""
    batches = (
        journal_table(journal_path)
        .read(silver.sparkSession)
        .groupBy(F.timestamp_micros("stamp_micros").alias("ingestion_timestamp"))
        .agg(
            F.max_by("run_id", "recorded_at").alias("run_id"),
            F.max("batch_id").alias("batch_id"),
        )
    )
    return Lookup.of(batches).join(silver, ["ingestion_timestamp"], "left")


class Journal:
    """Records the events of a single streaming query run.

    Spark only retains progress for the last 100 batches, so it must be polled before entries are
    evicted. Unlike an asynchronous listener, this guarantees that all events are recorded by the time
    :meth:`close` returns.
    """

    def __init__(
        self, spark: SparkSession, query: StreamingQuery, path: str | None = None
    ) -> None:
        self._spark = spark
        self._query = query
        self._path = path
        self._seen: set[tuple[int, str]] = set()
        self._unsaved: list[StreamEvent] = []
        self._record("started")

    def catch_up(self) -> None:
        """Record batches completed since the last call and flush the buffered events."""
        self.note_batches()
        self._save()

    def close(self) -> None:
        """Stop the query if it is active, then record its remaining batches and a ``stopped`` event."""
        self._query.stop()
        self.note_batches()
        exception = self._query.exception()
        self._record("stopped", error=str(exception) if exception else None)
        self._save()

    def note_batches(self) -> None:
        """Buffer events for batches completed since the last call, without flushing them."""
        recent_progress = {
            (update.batchId, update.timestamp): update
            for update in self._query.recentProgress
        }
        for key, progress in recent_progress.items():
            if key not in self._seen:
                self._record(
                    "batch" if progress.numInputRows else "idle",
                    **_extract_progress_metrics(progress),
                )
        self._seen = set(recent_progress)

    def _record(self, event: str, **metrics: object) -> None:
        query = self._query
        self._unsaved.append(
            StreamEvent(event, query.id, query.runId, datetime.now(UTC), **metrics)
        )
        details = " ".join(
            f"{name}={value}" for name, value in metrics.items() if value is not None
        )
        log.info("Stream %s %s %s", query.id, event, details)

    def _save(self) -> None:
        events, self._unsaved = self._unsaved, []
        if self._path and events:
            schema = to_arrow_schema(StructType.fromDDL(_EVENT_SCHEMA))
            arrow_table = pa.Table.from_pylist(
                [asdict(event) for event in events], schema
            )
            journal_table(self._path).write(
                self._spark.createDataFrame(arrow_table).coalesce(1)
            )


def monitor_query(
    spark: SparkSession,
    query: StreamingQuery,
    journal_path: str | None = None,
    poll_interval_seconds: int = 10,
) -> None:
    """Record a query's progress in a journal until it terminates. Query failures are propagated."""
    journal = Journal(spark, query, journal_path)
    try:
        while not query.awaitTermination(poll_interval_seconds):
            journal.catch_up()
    finally:
        journal.close()


def _extract_progress_metrics(progress: StreamingQueryProgress) -> dict[str, object]:
    observed = {name: row.asDict() for name, row in progress.observedMetrics.items()}
    rate = progress.processedRowsPerSecond
    return {
        "batch_id": progress.batchId,
        "input_rows": progress.numInputRows,
        "rows_per_second": rate if math.isfinite(rate) else 0.0,
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        **observed.get(_INPUT, {}),
        **observed.get(_OUTPUT, {}),
    }
