from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from airstrata.schemas import REPORT_COLUMNS
from airstrata.sources.files import scan_files
from airstrata.sources.tables import Table, WriteRejectedError, WriteResult
from airstrata.sources.upserts import TOMBSTONE_COLUMN, upsert
from tests.builders import NAN, bronze, report
from tests.compare import assert_same_rows, normalize_rows


@pytest.fixture
def rows(spark):
    return spark.range(3, numPartitions=1).selectExpr("id", "'a' AS text")


@pytest.fixture
def table(tmp_path, rows):
    target_table = Table(str(tmp_path / "my table"))
    assert target_table.write(rows) == WriteResult("append", 3)
    return target_table


@pytest.fixture
def partitioned(spark, tmp_path):
    target_table = Table(
        str(tmp_path), "part INT, id INT, text STRING", partition_by=("part",)
    )
    target_table.write(
        values(
            spark, "(1, 1, 'old'), (1, NULL, 'old'), (2, 2, 'old'), (NULL, 3, 'old')"
        )
    )
    return target_table


def values(spark, literals, *extra_columns):
    return spark.sql(f"VALUES {literals}").toDF("part", "id", "text", *extra_columns)


def test_save_modes(spark, table, rows):
    assert table.write(rows).rows == 3
    assert table.write(rows, "ignore").skipped
    with pytest.raises(WriteRejectedError):
        table.write(rows, "error")
    with pytest.raises(ValueError, match="Unknown save mode"):
        table.write(rows, "upsert")
    assert table.read(spark).count() == 6
    assert replace(table, default_mode="overwrite").write(rows.limit(1)) == WriteResult(
        "overwrite", 1
    )
    assert table.read(spark).count() == 1


@pytest.mark.parametrize("mode", ["ignore", "error", "overwrite"])
def test_any_save_mode_creates_table_in_empty_directory(tmp_path, rows, mode):
    assert Table(str(tmp_path)).write(rows, mode).rows == 3


@pytest.mark.parametrize(
    ("columns", "mode", "merge"),
    [
        (["*", "1 AS extra"], "append", None),
        (["*", "1 AS extra"], "append", True),
        (["*", "1 AS extra"], "overwrite", None),
        (["string(id)", "text"], "append", None),
        (["string(id)", "text"], "overwrite", True),
    ],
)
def test_schema_mismatch_is_rejected_and_leaves_table_unchanged(
    spark, table, rows, columns, mode, merge
):
    with pytest.raises(WriteRejectedError, match="do not fit"):
        table.write(rows.selectExpr(*columns), mode, merge)
    assert_same_rows(table.read(spark), rows)


def test_explicit_merge_schema_overrides_table_default(spark, table, rows):
    evolved_df = rows.selectExpr("1 AS extra", "id").limit(1)
    merge_schema_table = replace(table, merge_schema=True)
    with pytest.raises(WriteRejectedError):
        merge_schema_table.write(evolved_df, "overwrite", merge_schema=False)
    merge_schema_table.write(evolved_df, "overwrite")
    assert table.read(spark).dtypes == [
        ("id", "bigint"),
        ("text", "string"),
        ("extra", "int"),
    ]
    assert normalize_rows(table.read(spark)) == [(0, None, 1)]


def test_overwrite_that_reads_from_target_table_is_rejected(spark, table, rows):
    with pytest.raises(WriteRejectedError, match="would replace"):
        table.write(table.read(spark).filter("id > 0"), "overwrite")
    assert_same_rows(table.read(spark), rows)


def test_batch_append_to_streaming_sink_is_rejected(spark, table, rows, tmp_path):
    sink = Table(str(tmp_path / "sink"))
    writer = table.read_stream(spark).writeStream.trigger(availableNow=True)
    writer.start(
        sink.path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    with pytest.raises(WriteRejectedError, match="A stream writes"):
        sink.write(rows)


def test_append_with_different_partitioning_is_rejected(spark, table, rows, tmp_path):
    partitioned_table = Table(str(tmp_path / "by text"), partition_by=("text",))
    partitioned_table.write(rows)
    for mismatched_table in Table(partitioned_table.path), replace(
        table, partition_by=("id",)
    ):
        with pytest.raises(WriteRejectedError, match="partitioned differently"):
            mismatched_table.write(rows)
    partitioned_table.write(rows)
    assert partitioned_table.read(spark).count() == 6


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Table(str(tmp_path / "typo"), "id INT").read(spark)


def test_other_file_formats(spark, tmp_path, rows):
    table = Table(str(tmp_path), file_format="orc")
    table.write(rows)
    table.write(rows)
    assert spark.read.orc(table.path).count() == 6


def test_overwrite_drops_absent_partitions_despite_dynamic_overwrite_mode(
    spark, partitioned, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    partitioned.write(values(spark, "(2, 9, 'new')"), "overwrite")
    assert normalize_rows(partitioned.read(spark)) == [(2, 9, "new")]


def test_failed_overwrite_query_preserves_partitioned_table(spark, partitioned):
    failing_df = spark.range(2).selectExpr(
        "1 AS part", "int(id)", "if(id > 0, raise_error('broken'), '') AS text"
    )
    with pytest.raises(Exception, match="broken"):
        partitioned.write(failing_df, "overwrite")
    assert partitioned.read(spark).count() == 4


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_failed_write_preserves_existing_rows_and_version(
    spark, tmp_path, monkeypatch, partition_by
):
    target_table = Table(str(tmp_path), "part INT, id INT, text STRING", partition_by)
    target_table.write(values(spark, "(1, 1, 'old'), (2, 2, 'old')"))
    version = target_table.version(spark)
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "1 AS part", "int(id)", "if(id = 3, raise_error('broken'), 'new') AS text"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken"):
        # Skip the shuffle so the error is raised in the tasks that write the files.
        patch.setattr(Table, "_arrange", lambda _, rows: rows)
        target_table.write(failing_df, "overwrite")
    assert sorted(normalize_rows(target_table.read(spark))) == [
        (1, 1, "old"),
        (2, 2, "old"),
    ]
    assert target_table.version(spark) == version and not list(
        tmp_path.glob("_scratch*")
    )

    target_table.write(values(spark, "(1, 3, 'new')"), "overwrite")
    assert normalize_rows(target_table.read(spark)) == [(1, 3, "new")]
    assert target_table.version(spark) != version and not (tmp_path / "part=2").exists()


def test_append_preserves_version(spark, table, rows):
    table.write(rows, "overwrite")
    version = table.version(spark)
    table.write(rows)
    assert table.version(spark) == version


def test_upsert_updates_inserts_deletes_and_preserves_other_rows(
    spark, partitioned, tmp_path
):
    null_partition_files = sorted(
        (tmp_path / "part=__HIVE_DEFAULT_PARTITION__").iterdir()
    )
    changes_df = values(
        spark,
        "(1, NULL, 'new', false), (4, 4, 'new', false), (2, 2, '', true)",
        TOMBSTONE_COLUMN,
    )
    for _ in range(2):
        upsert(partitioned, changes_df, ["id"])
        stored = sorted(normalize_rows(partitioned.read(spark)), key=str)
        assert stored == [
            (1, 1, "old"),
            (1, None, "new"),
            (4, 4, "new"),
            (None, 3, "old"),
        ]
    assert (
        sorted((tmp_path / "part=__HIVE_DEFAULT_PARTITION__").iterdir())
        == null_partition_files
    )


def test_json_round_trips_with_declared_schema(spark, tmp_path):
    edge_case = report(
        callsign=" Ø\n",
        squawk="0012",
        icao24="",
        sensors=[1, None],
        velocity=NAN,
        spi=None,
    )
    original_df = bronze(spark, [edge_case, edge_case, report(sensors=[]), {}])
    original_df.write.json(str(tmp_path), mode="append")
    assert_same_rows(
        scan_files(spark, str(tmp_path)), original_df.select(*REPORT_COLUMNS)
    )


def test_schema_file_defines_column_names_and_types(spark, tmp_path):
    (tmp_path / "schema.ddl").write_text("squawk STRING,\nvelocity DOUBLE")
    (tmp_path / "reports.csv").write_text("0012;7\n")
    scanned_df = scan_files(
        spark,
        str(tmp_path / "reports.csv"),
        str(tmp_path / "schema.ddl"),
        "csv",
        sep=";",
    )
    assert scanned_df.dtypes == [("squawk", "string"), ("velocity", "double")]
    assert normalize_rows(scanned_df) == [("0012", 7.0)]
