"""Command-line interface with one subcommand per job, for use by a scheduler or process supervisor."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airstrata import catalog
from airstrata.plans import aircraft_state, bronze, erasure, gold, silver
from airstrata.plans.lake import load_lake, rebuild_lake
from airstrata.session import build_session
from airstrata.sources.layers import Lake
from airstrata.sources.tables import Table
from airstrata.streaming import alerts, layers, monitors, proximity, sessions
from airstrata.streaming.lake import advance_lake
from airstrata.streaming.progress import monitor_query
from airstrata.streaming.settings import LIVE_TRIGGER, TriggerConfig

log = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str | None = None
) -> None:
    """Run a named query on a dataset directory, and show the first rows or write the full result."""
    result_df = catalog.queries()[name](spark, data_path)
    if output_path is None:
        result_df.show(truncate=40)
    else:
        Table(output_path).write(result_df, "error")


# CLI options are derived from each function's parameters: ``silver_path`` becomes ``--silver``.
COMMANDS: dict[str, Callable] = {
    "ingest": bronze.ingest_polls,
    "backfill-silver": silver.backfill_silver,
    "merge-silver": silver.merge_into_silver,
    "quarantine": silver.quarantine_rejects,
    "replay-quarantine": silver.replay_quarantine,
    "expire-silver": silver.expire_reports,
    "compact-silver": silver.compact_by_date,
    "refresh-gold": gold.refresh_gold,
    "repair-gold": gold.repair_gold,
    "apply-increment": gold.apply_increment,
    "build-state": aircraft_state.build_state,
    "upsert-state": aircraft_state.upsert_state,
    "erase-aircraft": erasure.erase_aircraft,
    "load-lake": load_lake,
    "rebuild-lake": rebuild_lake,
    "advance-lake": advance_lake,
    "stream-bronze": layers.start_bronze_stream,
    "stream-silver": layers.start_silver_stream,
    "stream-silver-merge": layers.start_silver_merge_stream,
    "stream-bad-clocks": layers.start_clock_quarantine,
    "stream-gold": layers.start_gold_stream,
    "stream-gold-afresh": layers.restart_gold_stream,
    "stream-state": monitors.start_latest_state,
    "stream-traffic": monitors.start_sliding_traffic,
    "stream-feed-health": monitors.start_feed_health,
    "stream-sessions": sessions.start_contact_sessions,
    "alert-emergencies": alerts.start_emergency_alerts,
    "alert-restricted": alerts.start_restricted_alerts,
    "alert-proximity": proximity.start_proximity_alerts,
    "query": run_query,
}


def utc_time(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# argparse settings for parameters that are not table paths.
_OPTIONS = {
    "checkpoint": {
        "help": "folder on shared storage for this stream's progress and state"
    },
    "cutoff": {"type": utc_time, "help": "ISO date or time, UTC by default"},
    "data_path": {"help": "folder with one <table>.parquet per input table"},
    "lake": {
        "type": Lake.under,
        "help": "folder that holds bronze, silver, gold and checkpoints",
    },
    "lateness_seconds": {
        "type": int,
        "help": "forget state, and drop rows, that are this old",
    },
    "max_bytes": {"type": int, "help": "most bytes of files in one micro-batch"},
    "max_lead_seconds": {
        "type": int,
        "help": "how far a report's clock may be ahead of its poll",
    },
    "name": {"choices": list(catalog.queries()), "help": "see the command 'list'"},
    "now": {
        "type": utc_time,
        "help": "stamp new rows with this time instead of the present",
    },
    "schema_path": {"help": "DDL file with the columns of a state vector"},
    "shards": {"type": int, "help": "number of partitions of a new state table"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="airstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name != "pace":
                _add_option(subparser, parameter)
            elif parameter.default == LIVE_TRIGGER:
                _add_stream_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streaming commands block until the query terminates, and failures propagate."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airstrata").setLevel(logging.INFO)
    journal_path = options.pop("journal", None)
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("max_bytes")
        )
    spark = build_session(f"airstrata {command}")
    result = COMMANDS[command](spark, **options)
    if isinstance(result, StreamingQuery):
        _monitor_until_terminated(spark, result, journal_path)
    elif result is not None:
        log.info(
            "%s: %s",
            command,
            result.count() if isinstance(result, DataFrame) else result,
        )


def _monitor_until_terminated(
    spark: SparkSession, query: StreamingQuery, journal_path: str | None
) -> None:
    """Monitor a streaming query until it terminates, stopping it gracefully on SIGTERM."""
    # The handler interrupts an in-flight JVM call, so query.stop must run on another thread.
    previous_handler = signal.signal(
        signal.SIGTERM, lambda *_: Thread(target=query.stop).start()
    )
    try:
        monitor_query(spark, query, journal_path)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_name = parameter.name.removesuffix("_path")
    is_required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        f"--{option_name.replace('_', '-')}",
        dest=parameter.name,
        metavar=option_name.upper(),
        required=is_required,
        default=None if is_required else parameter.default,
        **_OPTIONS.get(
            parameter.name, {"help": f"location of the {option_name} table"}
        ),
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        dest="interval",
        default=LIVE_TRIGGER.interval,
        help="default: %(default)s",
    )
    trigger_group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="work off the backlog, then stop",
    )
    parser.add_argument(
        "--max-bytes", default=LIVE_TRIGGER.max_bytes, **_OPTIONS["max_bytes"]
    )
    parser.add_argument(
        "--journal", help="table in which to record the stream's progress"
    )
