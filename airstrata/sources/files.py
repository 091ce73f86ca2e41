"""Load standalone data files using a schema defined in a DDL file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstrata import schemas


def load_schema(schema_path: str | None = None) -> StructType:
    """Load a schema from a local DDL file, defaulting to the packaged ``schemas/reports.ddl``."""
    if schema_path is None:
        return StructType.fromDDL(schemas.REPORT)
    return StructType.fromDDL(Path(schema_path).read_text(encoding="utf-8"))


def scan_files(
    spark: SparkSession,
    path: str,
    schema_path: str | None = None,
    file_format: str = "json",
    **options: str,
) -> DataFrame:
    """Load files with the declared column names, order and types, without schema inference.

    Fields not in the schema are ignored, and declared fields missing from a record
    are null. ``options`` are passed to the Spark reader.
    """
    return spark.read.load(
        path, format=file_format, schema=load_schema(schema_path), **options
    )
