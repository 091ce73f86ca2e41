"""File-based table abstraction that handles reads, writes and schema enforcement."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.session import get_shuffle_partitions
from airstrata.sources import storage

log = logging.getLogger(__name__)

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")

# Spark's directory names for the file sink metadata log and for null partition values.
_STREAM_LOG = "_spark_metadata"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directories for the table's version label and for archived files that could not be replaced in place.
_VERSION = "_version"
_PREVIOUS = "_previous"
_FIRST_VERSION = "original"

# Partition column values for one partition. They are strings, as in the directory name,
# because a faulty clock can produce dates that are valid in Spark but out of range in Python.
Partition = tuple[str | None, ...]


class WriteRejectedError(ValueError):
    """Raised when a write would corrupt the table or violate its save mode. The table is unchanged."""


@dataclass(frozen=True)
class WriteResult:
    """Outcome of a table write."""

    mode: str
    rows: int = 0
    skipped: bool = False


@dataclass(frozen=True)
class Table:
    """A table stored as files in a directory.

    Plain file formats do not enforce a schema on write, so this class rejects data that is
    incompatible with the stored schema before modifying the table.

    Attributes:
        path: Any location accessible to Spark.
        schema: Declared schema, which also sets the column order on read. If omitted, it is
            inferred from the stored files.
        partition_by: Date or numeric columns to partition by.
        small_partitions: Whether every partition is known to fit in one file, as in an hourly summary.
            Otherwise the number of files per partition scales with its size.
        file_format: Defaults to the session's ``spark.sql.sources.default``, normally Parquet.
        default_mode: Save mode used when a write does not specify one.
        merge_schema: Whether overwrites allow schema evolution by default.
        gather: Whether to shuffle by the partition columns before writing. Otherwise each
            task writes a file to every partition it has rows for.
    """

    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    small_partitions: bool = False
    file_format: str | None = None
    default_mode: str = "append"
    merge_schema: bool = False
    gather: bool = True

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has any stored data."""
        return storage.has_data(spark, self.path)

    def has_stream_log(self, spark: SparkSession) -> bool:
        """Return whether the table has a file sink metadata log, which lists the files visible to readers."""
        return storage.exists(spark, f"{self.path}/{_STREAM_LOG}")

    def version(self, spark: SparkSession) -> str:
        """Return the version label, which changes on every rewrite but never on append."""
        return storage.read_label(spark, f"{self.path}/{_VERSION}") or _FIRST_VERSION

    def stored_layout(self, spark: SparkSession) -> list[str] | None:
        """Return the partition columns of the stored files, or ``None`` if there are no files."""
        file = storage.find_data_file(spark, self.path)
        partition_dirs = (file or "").removeprefix(self.path).split("/")[1:-1]
        return file and [
            partition_dir.partition("=")[0] for partition_dir in partition_dirs
        ]

    def keeps_previous_files(self, spark: SparkSession) -> bool:
        """Return whether an overwrite has archived any files. These are hidden from readers."""
        return storage.exists(spark, f"{self.path}/{_PREVIOUS}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. A missing path raises an error, so a typo is not mistaken for an empty table."""
        schema = self._declared_schema()
        df = spark.read.load(self.path, format=self.file_format, schema=schema)
        return df.select(*schema.names) if schema else df

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read the table, creating an empty directory first if it has not been written yet."""
        storage.make_directory(spark, self.path)
        return self.read(spark)

    def read_stream(
        self, spark: SparkSession, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream the existing rows and all later appends. The table does not need to exist yet.

        Each micro-batch reads at most ``max_bytes``, or a single file if that file exceeds the limit.
        All files are processed regardless of modification time.
        """
        storage.make_directory(spark, self.path)
        schema = self._declared_schema() or self.read(spark).schema
        options = {
            "maxFileAge": "3650000d",
            "recursiveFileLookup": not self.partition_by and bool(self.schema),
        }
        if max_bytes is not None:
            options["maxBytesPerTrigger"] = max_bytes
        # The file source requires a directory or glob, so use a glob that matches only the single file.
        source = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if storage.is_file(spark, self.path)
            else self.path
        )
        df = spark.readStream.load(
            source, format=self.file_format, schema=schema, **options
        )
        return df.select(*schema.names)

    def write(
        self, df: DataFrame, mode: str | None = None, merge_schema: bool | None = None
    ) -> WriteResult:
        """Write ``df`` using one of :data:`SAVE_MODES`, or raise :class:`WriteRejectedError`.

        An overwrite replaces the whole table; see :meth:`rewrite`. Stored columns missing from ``df``
        are filled with nulls. New columns require schema merging, which only applies to overwrites.
        Changing a column's type is never allowed.
        """
        spark = df.sparkSession
        mode = (mode or self.default_mode).lower()
        if mode not in SAVE_MODES:
            raise ValueError(f"Unknown save mode {mode!r}; use one of {SAVE_MODES}.")
        if mode == "append":
            self.check_appendable(spark)
        if self.exists(spark):
            if mode == "ignore":
                return WriteResult(mode, skipped=True)
            if mode in ("error", "errorifexists"):
                raise WriteRejectedError(f"There already is a table at {self.path}.")
            if mode == "overwrite" and storage.contains_any(
                spark, self.path, df.inputFiles()
            ):
                raise WriteRejectedError(
                    f"The rows are read from {self.path}, which they would replace."
                )
            should_merge = self.merge_schema if merge_schema is None else merge_schema
            df = self._fit_stored_schema(
                df, allow_new_columns=should_merge and mode == "overwrite"
            )

        row_count = (
            self.rewrite(df) if mode == "overwrite" else self._save(df, "append")[0]
        )
        log.info("Wrote %d rows to %s (%s)", row_count, self.path, mode)
        return WriteResult(mode, row_count)

    def rewrite(self, df: DataFrame) -> int:
        """Replace the whole table with ``df``, which may read from it, and return the row count.

        Readers see the old rows until all new ones are written, and a failed write changes nothing.
        Spark then swaps the partitions one at a time. Partitions missing from ``df`` are archived in
        ``_previous``, as are all old files if the table is unpartitioned or its layout changes.
        """
        spark = df.sparkSession
        if storage.is_file(spark, self.path):
            raise WriteRejectedError(
                f"{self.path} is a single file, which cannot be replaced safely."
            )
        if not self.partition_by or self.stored_layout(spark) != list(
            self.partition_by
        ):
            return self._exchange_files(df)
        existing_partitions = set(self._stored_partitions(spark))
        with self._next_version(spark):
            row_count, written_partitions = self._save(df, "overwrite", "dynamic")
        self._set_aside(
            spark, map(self._folder, existing_partitions - written_partitions)
        )
        return row_count

    def purge_and_rewrite(self, df: DataFrame) -> int:
        """Replace the table using a static overwrite, which deletes all earlier files and is not atomic.

        The table is incomplete until the write finishes, so ``df`` must be stored elsewhere.
        """
        row_count, _ = self._save(df, "overwrite", "static")
        self._name_version(df.sparkSession, uuid.uuid4().hex)
        return row_count

    def check_appendable(self, spark: SparkSession) -> None:
        """Raise :class:`WriteRejectedError` if appended files would be invisible to readers.

        If the table has a file sink metadata log, readers only see the files listed in it. If it
        has partition directories, they only see the files inside them.
        """
        if self.has_stream_log(spark):
            raise WriteRejectedError(
                f"A stream writes {self.path}; readers would not see batch rows."
            )
        layout = self.stored_layout(spark)
        if layout not in (None, list(self.partition_by)):
            raise WriteRejectedError(
                f"{self.path} is partitioned differently: by {layout}."
            )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df``, one small tuple per partition."""
        string_cols = [F.col(name).cast("string") for name in self.partition_by]
        return {
            tuple(row)
            for row in df.select(*self.partition_by)
            .distinct()
            .select(*string_cols)
            .collect()
        }

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching the given partitions. Filtering on it enables partition pruning."""
        values = [
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.partition_by
        ]
        return F.concat_ws("/", *values).isin(
            ["/".join(_encode_partition_values(p)) for p in partitions]
        )

    def replace_partitions(
        self, df: DataFrame, emptied: Collection[Partition] = ()
    ) -> int:
        """Overwrite the partitions present in ``df`` and return the row count.

        Partitions in ``emptied`` are archived. All other partitions are unchanged.
        """
        with self._next_version(df.sparkSession):
            row_count, _ = self._save(df, "overwrite", "dynamic")
        self._set_aside(df.sparkSession, map(self._folder, emptied))
        return row_count

    def _set_aside(self, spark: SparkSession, entries: Iterable[str]) -> None:
        """Archive files or directories so they are hidden from readers but available for recovery."""
        archive_dir = f"{self.path}/{_PREVIOUS}/before-{self.version(spark)}"
        for entry in entries:
            if storage.exists(spark, f"{self.path}/{entry}"):
                storage.make_directory(
                    spark, f"{archive_dir}/{entry}".rpartition("/")[0]
                )
                storage.move(spark, f"{self.path}/{entry}", f"{archive_dir}/{entry}")

    def _exchange_files(self, df: DataFrame) -> int:
        spark = df.sparkSession
        with storage.scratch_folder(spark, self.path) as staging_dir:
            row_count, _ = replace(self, path=staging_dir)._save(df, "append")
            if self.exists(spark) or self.has_stream_log(spark):
                self._name_version(spark, uuid.uuid4().hex)
                self._set_aside(
                    spark, [*storage.list_data_names(spark, self.path), _STREAM_LOG]
                )
            for name in list(storage.list_data_names(spark, staging_dir)):
                storage.move(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")
        return row_count

    @contextmanager
    def _next_version(self, spark: SparkSession) -> Iterator[None]:
        """Update the version before any new files become visible, and roll it back if the write fails."""
        previous_version = self.version(spark)
        self._name_version(spark, uuid.uuid4().hex)
        try:
            yield
        except Exception:
            self._name_version(spark, previous_version)
            raise

    def _name_version(self, spark: SparkSession, version: str) -> None:
        storage.write_label(spark, f"{self.path}/{_VERSION}", version)

    def _stored_partitions(self, spark: SparkSession) -> Iterator[Partition]:
        for file in self.read(spark).inputFiles():
            values = [
                unquote(unquote(segment)).partition("=")[2]
                for segment in file.split("/")[:-1]
            ]
            yield tuple(
                None if value == _NULL_PARTITION else value
                for value in values[-len(self.partition_by) :]
            )

    def _declared_schema(self) -> StructType | None:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _folder(self, partition: Partition) -> str:
        partition_spec = zip(self.partition_by, _encode_partition_values(partition))
        return "/".join(f"{name}={value}" for name, value in partition_spec)

    def _fit_stored_schema(self, df: DataFrame, allow_new_columns: bool) -> DataFrame:
        spark = df.sparkSession
        incoming_types = dict(df.dtypes)
        if not (file := storage.find_data_file(spark, self.path)):
            return df
        # Data files omit the partition columns, and directory names have no types to compare.
        stored_types = dict(spark.read.load(file, format=self.file_format).dtypes)
        partition_cols = [*self.stored_layout(spark), *self.partition_by]
        stored_types |= {
            name: incoming_types[name]
            for name in partition_cols
            if name in incoming_types
        }
        errors = [
            f"{name} is {incoming_type} but stored as {stored_types[name]}"
            for name, incoming_type in incoming_types.items()
            if stored_types.get(name, incoming_type) != incoming_type
        ]
        new_cols = [name for name in incoming_types if name not in stored_types]
        if not allow_new_columns:
            errors += [f"{name} is not a column of the table" for name in new_cols]
        if errors:
            raise WriteRejectedError(
                f"The rows do not fit {self.path}: {'; '.join(errors)}."
            )
        aligned_cols = [
            name if name in incoming_types else F.lit(None).cast(data_type).alias(name)
            for name, data_type in stored_types.items()
        ]
        return df.select(*aligned_cols, *new_cols)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Shuffle by the partition columns so each partition's file count scales with its size."""
        if not self.partition_by or not self.gather:
            return df
        if not self.small_partitions:
            return df.hint("rebalance", *self.partition_by)
        # Use an explicit partition count; otherwise AQE would write all the small files from one task.
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *self.partition_by
        )

    def _save(
        self, df: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> tuple[int, set[Partition]]:
        """Write ``df`` and return the row count and, for dynamic overwrites, the partitions written.

        Spark's commit protocol already collects the same set of partitions on the driver.
        """
        observation = Observation()
        partition = F.array(*[F.col(name).cast("string") for name in self.partition_by])
        metrics = [F.count("*").alias("rows")]
        if overwrite_mode == "dynamic":
            metrics.append(F.collect_set(partition).alias("partitions"))
        self._arrange(df).observe(observation, *metrics).write.save(
            self.path,
            format=self.file_format,
            mode=mode,
            partitionBy=list(self.partition_by),
            partitionOverwriteMode=overwrite_mode,
        )
        return observation.get["rows"], set(
            map(tuple, observation.get.get("partitions", ()))
        )


def _encode_partition_values(partition: Partition) -> list[str]:
    return [_NULL_PARTITION if value is None else value for value in partition]
