"""Ordered per-key operations that avoid sorting all rows of a key in a single task.

A window partitioned only by ``icao24`` would send the entire history of a busy transmitter to one
task. A :class:`Timeline` instead partitions each key's rows into time slices, processes each
slice, and reconciles the results at slice boundaries. Results are exact and do not depend on the
slice length.

A position timestamp can stay constant while the contact timestamp advances, causing skew that no
slice length can fix. Rows whose contact time is more than one slice from their position time are
therefore partitioned into *tie groups* (the ``pile_*`` columns), one per position second and contact
slice. A tie group is contiguous in sort order, so its first and last rows act as placeholders for it
in its time slice. Small tie groups are merged into the time slice entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airstrata.functions.clock import HOUR
from airstrata.functions.values import all_of, floor_div
from airstrata.session import get_shuffle_partitions

# Lower this if one hour of data for a single key is too large for one task.
SLICE_SECONDS_SETTING = "spark.airstrata.sliceSeconds"

# Predicate on the current and previous rows, both structs; true if the current row starts a new run.
RunBreak = Callable[[Column, Column], Column]

# The time slice index, then a tie group's epoch second and contact lag in slices (both 0 outside tie groups).
SLICE_COLUMNS = ("slice", "pile_second", "pile_lag")

_SMALL_TIE_GROUP_ROWS = 4


@dataclass(frozen=True)
class Timeline:
    """Defines how a table's rows are partitioned by key and ordered by time.

    Attributes:
        keys: Non-null partition key columns.
        time: Non-null timestamp column, in epoch seconds.
        ties: Tie-breaker columns for rows with the same key and second, sorted nulls first.
        slice_seconds: Length of the time slice that a task sorts for one key. Defaults to
            :data:`SLICE_SECONDS_SETTING` if set, otherwise the larger of one hour and four times the margins.
        contact: The first of ``ties``, if it is a secondary timestamp that can advance while ``time`` is constant.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    slice_seconds: int | None = None
    contact: str | None = None

    def in_order(self) -> WindowSpec:
        """Return an ordered window per key and slice, for use on the output of :meth:`with_margins`."""
        return Window.partitionBy(*self.keys, "slice").orderBy(self.time, *self.ties)

    def with_margins(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Add a ``slice`` column, replicating rows so each slice extends by ``before`` and ``after`` seconds.

        Tie groups are not split out, so the input should have few rows per key and second.
        """
        time = F.col(self.time)
        length = self.slice_length(df, margins=before + after)
        slice_indices = F.sequence(
            _slice_index(time - after, length), _slice_index(time + before, length)
        )
        return df.withColumn("slice", F.explode(slice_indices))

    def steps(
        self, df: DataFrame, max_gap: int, last_per_second: bool = False
    ) -> DataFrame:
        """Add the preceding row as a ``previous`` struct, or null if the gap exceeds ``max_gap`` seconds.

        Cheaper than :meth:`chain`, with one shuffle and one sort. Grouping the result by the keys
        and :data:`SLICE_COLUMNS` needs no further shuffle. ``last_per_second`` deduplicates the
        input first, keeping the last row per key and second.
        """
        length = self.slice_length(df, margins=max_gap)
        time = F.col("_row")[self.time]
        sliced_df = self._sliced(df, length, margin=max_gap)
        window = self._sliced_in_order()
        in_tie_group = F.col("pile_lag") != 0
        if last_per_second:
            is_last = ~F.lead(time).over(window).eqNullSafe(time) & ~in_tie_group
            sliced_df = sliced_df.withColumn("_is_last", is_last).filter("_is_last")
            should_emit = F.lit(True)
        else:
            # Emit a tie group's first row from the time slice, because that is where its predecessor is.
            sliced_df = sliced_df.withColumn("_has_moved", self._is_small_pile())
            emit_from_group = F.col("previous").isNotNull() & ~F.col("_has_moved")
            should_emit = F.when(in_tie_group, emit_from_group).otherwise(
                F.col("_stands_for") != "last"
            )
        previous = F.when(
            time - F.col("previous")[self.time] <= max_gap, F.col("previous")
        )
        return (
            sliced_df.withColumn("previous", F.lag("_row").over(window))
            .filter(should_emit & (F.col("slice") == _slice_index(time, length)))
            .select(*self.keys, "_row.*", *SLICE_COLUMNS, previous.alias("previous"))
        )

    def chain(self, df: DataFrame, breaks: RunBreak | None = None) -> DataFrame:
        """Compute lag, lead and row number per key, across gaps of any length.

        Adds ``previous`` and ``following``, the adjacent rows as structs, and ``row_no``.
        If ``breaks`` is given, also adds ``run_no``. Both numbers start at 1 for each key.
        """
        break_indicator = _to_break_indicator(breaks)
        window = self._sliced_in_order()
        is_data_row = F.col("_stands_for") == "itself"
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        current = F.when(is_data_row, F.col("_row"))
        # Placeholder rows split a slice into segments, whose boundaries are handled like slice boundaries.
        segmented_df = (
            self._sliced(df, self.slice_length(df))
            .withColumns(
                {
                    "previous": F.lag(current).over(window),
                    "following": F.lead(current).over(window),
                    "_place": F.row_number().over(window),
                    "_part": F.count_if(~is_data_row).over(cumulative_window),
                    "_has_moved": self._is_small_pile(),
                }
            )
            .withColumn(
                "_breaks",
                F.sum(break_indicator(F.col("_row"), F.col("previous"))).over(
                    cumulative_window
                ),
            )
            .filter(is_data_row & ~F.col("_has_moved"))
        )
        segment_keys = [*self.keys, *SLICE_COLUMNS, "_part"]
        boundaries = self._seams(segmented_df, segment_keys, break_indicator).hint(
            "shuffle_hash"
        )
        result_df = segmented_df.join(
            boundaries, [*self.keys, *SLICE_COLUMNS]
        ).withColumn("_seam", F.col("_seams")[F.col("_part")])
        result_df = result_df.select(
            *self.keys,
            "_row.*",
            F.coalesce("previous", "_seam.row_before").alias("previous"),
            F.coalesce("following", "_seam.row_after").alias("following"),
            (F.col("_seam.row_offset") + F.col("_place")).alias("row_no"),
            (F.col("_seam.run_offset") + F.col("_breaks")).alias("run_no"),
        )
        return result_df if breaks else result_df.drop("run_no")

    def slice_length(self, df: DataFrame, margins: int = 0) -> int:
        """Return the slice length in seconds. The default is at least ``margins`` to limit row replication."""
        configured = df.sparkSession.conf.get(
            SLICE_SECONDS_SETTING, str(max(HOUR, 4 * margins))
        )
        return self.slice_seconds or max(int(configured), margins)

    def _sliced(self, df: DataFrame, length: int, margin: int = 0) -> DataFrame:
        """Pack non-key columns into a ``_row`` struct and repartition by time slice or tie group.

        Rows in a time slice are replicated to later slices within ``margin`` seconds. Each slice also
        gets the ``first`` and ``last`` rows of its tie groups as placeholders, tagged in ``_stands_for``.
        """
        time = F.col("_row")[self.time]
        base_slice = _slice_index(time, length)
        lag = (
            _slice_index(
                F.coalesce(F.col("_row")[self.contact or self.time], time), length
            )
            - base_slice
        )
        in_tie_group = F.abs(lag) > 1

        def assign_partitions(packed_df: DataFrame, use_tie_group: Column) -> DataFrame:
            slice_indices = F.sequence(
                base_slice,
                F.when(use_tie_group, base_slice).otherwise(
                    _slice_index(time + margin, length)
                ),
            )
            group_columns = {
                name: F.zeroifnull(F.when(use_tie_group, value))
                for name, value in zip(SLICE_COLUMNS[1:], (time, lag))
            }
            return self._dealt(
                packed_df.withColumn(
                    "slice", F.explode(slice_indices) if margin else base_slice
                ).withColumns(group_columns)
            )

        # All plan branches reuse the shuffle and scan, as none can prune the struct or push down a filter.
        keyed_df = df.filter(all_of(map(F.isnotnull, self.keys)))
        sliced_df = assign_partitions(
            keyed_df.select(*self.keys, F.struct(*self._values(df)).alias("_row")),
            in_tie_group,
        )
        sort_columns = [
            F.col("_row")[name].alias(name) for name in (self.time, *self.ties)
        ]
        result_df = sliced_df.withColumn("_stands_for", F.lit("itself"))
        if self.contact:
            # spark_partition_id() blocks predicate pushdown through the shuffle, avoiding a second scan.
            tie_groups = sliced_df.filter(
                F.when(F.spark_partition_id() >= 0, F.col("pile_lag")) != 0
            ).select("*", *sort_columns)
            row_number = F.row_number().over(self._sliced_in_order())
            window = self._sliced_in_order()
            row_role = (
                F.when(self._is_small_pile(), "itself")
                .when(row_number == 1, "first")
                .when(F.lead(time).over(window).isNull(), "last")
            )
            representatives = tie_groups.select(
                *self.keys, "_row", row_role.alias("_stands_for")
            ).dropna(subset="_stands_for")
            # Both sides are co-partitioned, so the union needs no extra shuffle. A literal condition
            # would be constant-folded, hiding the matching partitioning from the planner.
            result_df = result_df.unionByName(
                assign_partitions(representatives, ~in_tie_group)
            )
        return result_df.select("*", *sort_columns)

    def _is_small_pile(self) -> Column:
        full_window = self._sliced_in_order().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (F.col("pile_lag") != 0) & (
            F.count("*").over(full_window) <= _SMALL_TIE_GROUP_ROWS
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *self.keys, *SLICE_COLUMNS
        )

    def _sliced_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *SLICE_COLUMNS).orderBy(
            self.time, *self.ties
        )

    def _seams(
        self,
        segmented_df: DataFrame,
        segment_keys: Sequence[str],
        break_indicator: RunBreak,
    ) -> DataFrame:
        """Compute each segment's adjacent rows and row and run offsets. A key has about one segment per slice."""
        summaries = segmented_df.groupBy(*segment_keys).agg(
            F.min_by("_row", "_place").alias("first"),
            F.max_by("_row", "_place").alias("last"),
            F.count("*").alias("rows"),
            F.min("_place").alias("first_place"),
            F.min("_breaks").alias("earlier_breaks"),
            (F.max("_breaks") - F.min("_breaks")).alias("breaks"),
        )
        window = Window.partitionBy(*self.keys).orderBy(
            *[f"first.{name}" for name in (self.time, *self.ties)]
        )
        row_count = F.col("rows")
        inner_breaks = F.col("breaks")
        breaks = break_indicator(F.col("first"), F.col("row_before")) + inner_breaks
        boundary = F.struct(
            "row_before",
            F.lead("first").over(window).alias("row_after"),
            (
                F.sum(row_count).over(window) - row_count - F.col("first_place") + 1
            ).alias("row_offset"),
            (
                F.sum(breaks).over(window) - inner_breaks - F.col("earlier_breaks") + 1
            ).alias("run_offset"),
        )
        return (
            summaries.withColumn("row_before", F.lag("last").over(window))
            .withColumn("seam", boundary)
            .groupBy(*self.keys, *SLICE_COLUMNS)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("_part", "seam"))).alias(
                    "_seams"
                )
            )
        )

    def _values(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.keys]


def _slice_index(time: Column, length: int) -> Column:
    # Keep this non-nullable, or the optimizer would add a null filter to one branch and prevent shuffle reuse.
    return F.coalesce(floor_div(time, length), F.lit(0))


def _to_break_indicator(breaks: RunBreak | None) -> RunBreak:
    """Wrap ``breaks`` to return 1 if a row has a predecessor and starts a new run, otherwise 0."""

    def indicator(row: Column, previous: Column) -> Column:
        if breaks is None:
            return F.lit(0)
        return F.when(previous.isNotNull() & breaks(row, previous), 1).otherwise(0)

    return indicator


def number_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Assign the same ``span_no`` to a key's spans that overlap or are at most ``max_gap`` apart.

    Spans run from ``start_time`` to ``end_time``. All spans of a key are sorted in one task, so pass
    aggregates over fixed time periods, whose count is bounded by the time range, rather than raw rows.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_flag = F.when(
        F.col("start_time") - max_previous_end <= max_gap, 0
    ).otherwise(1)
    return spans.withColumn("span_no", new_span_flag).withColumn(
        "span_no", F.sum("span_no").over(window)
    )
