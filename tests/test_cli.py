import inspect

import pytest

from airstrata import catalog, cli, schemas
from airstrata.sources.tables import WriteRejectedError
from tests.builders import MIDNIGHT, append_file, moment, poll, vector
from tests.compare import normalize_rows


def run(command_line):
    cli.main(command_line.split())


def test_bronze_silver_and_gold_jobs_communicate_only_through_tables(spark, tmp_path):
    append_file(
        tmp_path / "polls",
        [poll(1, [vector(0), vector(0), vector(30), vector(icao24="?")])],
        schemas.POLLS,
    )
    bronze = f"--bronze {tmp_path}/bronze"
    silver = f"--silver {tmp_path}/silver"
    run(f"ingest --polls {tmp_path}/polls {bronze}")
    run(
        f"stream-silver {bronze} {silver} --checkpoint {tmp_path}/state --once --journal {tmp_path}/journal"
    )
    run(f"refresh-gold {silver} --gold {tmp_path}/gold")
    assert normalize_rows(
        spark.read.parquet(f"{tmp_path}/gold").select("total_flights")
    ) == [(2,)]
    batches_df = spark.read.parquet(f"{tmp_path}/journal").filter("event = 'batch'")
    assert normalize_rows(batches_df.select("input_rows", "written_rows")) == [(4, 2)]


def test_query_writes_output_and_rejects_overwrite(spark, awkward_dir, tmp_path):
    command_line = f"query --name poll_triage --data {awkward_dir} --output {tmp_path}"
    run(command_line)
    assert spark.read.parquet(str(tmp_path)).count() == 150
    with pytest.raises(WriteRejectedError):
        run(command_line)


def test_list_prints_all_queries_with_descriptions(capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog.queries())


def test_trigger_interval_defaults_to_ten_seconds_unless_once_is_set():
    base_command = "stream-silver --bronze b --silver s --checkpoint c"
    parsed = [
        cli.build_parser().parse_args(f"{base_command} {extra}".split())
        for extra in ("", "--once")
    ]
    assert [options.interval for options in parsed] == ["10 seconds", None]


def test_naive_timestamp_is_parsed_as_utc():
    assert (
        cli.utc_time("2026-01-01")
        == cli.utc_time("2026-01-01T01:00+01:00")
        == moment(MIDNIGHT)
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_lists_all_path_options(command, capsys):
    with pytest.raises(SystemExit):
        run(f"{command} --help")
    help_text = capsys.readouterr().out
    parameters = inspect.signature(cli.COMMANDS[command]).parameters
    path_parameters = [name for name in parameters if name.endswith("_path")]
    assert all(
        f"--{name.removesuffix('_path')}" in help_text for name in path_parameters
    )
