"""Proximity self-join that finds pairs of reports close in time, altitude and space.

Reports are binned into a five-dimensional grid: time, altitude and the three axes of the unit
sphere, so the poles and the date line need no special handling. A report near the upper bound of
its cell is replicated into the next one. Two close reports then share exactly one cell into which
they were not both replicated along the same axis, so an equi-join finds each pair once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.flight import is_airborne
from airstrata.functions.geo import EARTH_RADIUS_KM, arc_km, unit_vector
from airstrata.functions.values import all_of, floor_div, is_finite
from airstrata.operators.lookups import Lookup

_AXES = ("time", "altitude", "x", "y", "z")

# Cell size as a multiple of the separation. Larger cells mean less replication but more comparisons.
_CELL_SIDE = 8

# Sentinel for all aircraft that do not exceed the skew threshold in a cell. Sorts before every address.
_ANY_AIRCRAFT = ""


@dataclass(frozen=True)
class Separation:
    """Proximity thresholds: by default five nautical miles and 300 m, within 15 seconds."""

    seconds: int = 15
    metres_vertical: float = 300
    km_horizontal: float = 9.26

    def reaches(self) -> dict[str, float]:
        """Return the maximum difference between two close reports along each grid axis."""
        arc = self.km_horizontal / EARTH_RADIUS_KM
        return dict(zip(_AXES, (self.seconds, self.metres_vertical, arc, arc, arc)))


STANDARD_SEPARATION = Separation()

# Cells with more reports than this are salted to spread their comparisons over several tasks.
DEFAULT_SKEW_THRESHOLD = 2_000


def find_close_pairs(
    reports: DataFrame,
    separation: Separation = STANDARD_SEPARATION,
    skew_threshold: int = DEFAULT_SKEW_THRESHOLD,
) -> DataFrame:
    """Return one row per pair of close airborne reports from different aircraft.

    The columns are ``icao24_a`` (the address that sorts first, in lower case), ``time_a``,
    ``icao24_b``, ``time_b`` and ``distance_km``.
    """
    return pair_points(to_airborne_points(reports), separation, skew_threshold)


def to_airborne_points(reports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert airborne reports with a finite altitude to grid points, for a batch or a stream."""
    return reports.filter(is_airborne() & is_finite("baro_altitude")).select(
        F.lower("icao24").alias("icao24"),
        F.col("time_position").alias("time"),
        "last_contact",
        F.col("baro_altitude").alias("altitude"),
        *[axis.alias(name) for name, axis in zip("xyz", unit_vector())],
        *carry,
    )


def pair_points(
    points: DataFrame,
    separation: Separation,
    skew_threshold: int = DEFAULT_SKEW_THRESHOLD,
) -> DataFrame:
    """Find close pairs in the output of :func:`to_airborne_points`; see :func:`find_close_pairs`."""
    binned = _place(points, separation)
    skewed_cells = Lookup.of(
        binned.groupBy("cell")
        .count()
        .filter(F.col("count") > skew_threshold)
        .select("cell")
    )
    if skewed_cells.size == 0:
        return _join_within_separation(binned, binned, ["cell"], separation)
    left, right = _salt_skewed_cells(binned, skewed_cells, skew_threshold)
    return _join_within_separation(left, right, ["cell", "owner", "share"], separation)


def _place(points: DataFrame, separation: Separation) -> DataFrame:
    """Assign each point to its ``cell`` and replicate it into the next cells within the separation.

    ``copied`` is a bitmask of the axes along which the row was replicated.
    """
    base_indices, overlap_bits = {}, []
    for bit, (axis, radius) in enumerate(separation.reaches().items()):
        base, upper = (
            floor_div(F.col(axis) + offset, _CELL_SIDE * radius)
            for offset in (0, radius)
        )
        base_indices[f"home_{axis}"] = base
        overlap_bits.append((upper > base).cast("int") * (1 << bit))
    # Replicate a point along every subset of the axes on which its search radius overlaps the next cell.
    replica_masks = _subsets_by_mask(len(_AXES))[sum(overlap_bits)]
    cell = F.xxhash64(
        *[
            F.expr(f"{base} + getbit(copied, {bit})")
            for bit, base in enumerate(base_indices)
        ]
    )
    return (
        points.withColumns(base_indices)
        .withColumn("copied", F.explode(replica_masks))
        .select(*points.columns, cell.alias("cell"), "copied")
    )


def _subsets_by_mask(num_bits: int) -> Column:
    """Build a constant array, indexed by bitmask, of the submasks of every ``num_bits``-bit mask."""
    masks = range(1 << num_bits)
    subsets = [
        ", ".join(str(subset) for subset in masks if subset & mask == subset)
        for mask in masks
    ]
    return F.array(*[F.expr(f"array({members})") for members in subsets])


def _salt_skewed_cells(
    binned: DataFrame, skewed_cells: Lookup, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return both join sides, with skewed cells salted into buckets of about ``skew_threshold`` rows.

    On the left, each point is assigned to one bucket (``share``). On the right, it is replicated to
    every bucket that may contain a match. An aircraft that exceeds the threshold on its own, such as
    one with a stuck transmitter, is the ``owner`` of dedicated buckets. Its points are not replicated
    to those buckets, so its reports are never compared with each other.
    """
    address = F.col("icao24")
    owner = F.col("owner")
    bucket_counts = F.col("shares")
    buckets_per_owner = (
        skewed_cells.join(binned, ["cell"], "semi")
        .groupBy("cell", address)
        .count()
        .groupBy(
            "cell",
            F.when(F.col("count") > skew_threshold, address)
            .otherwise(_ANY_AIRCRAFT)
            .alias("owner"),
        )
        .agg(F.ceil(F.sum("count") / skew_threshold).alias("parts"))
    )
    bucket_count_map = F.map_from_entries(F.collect_list(F.struct(owner, "parts")))
    with_bucket_counts = (
        Lookup.of(
            buckets_per_owner.groupBy("cell").agg(bucket_count_map.alias("shares"))
        )
        .join(binned, ["cell"], "left")
        .withColumn(
            "shares",
            F.coalesce(bucket_counts, F.create_map(F.lit(_ANY_AIRCRAFT), F.lit(1))),
        )
    )
    left = with_bucket_counts.withColumn(
        "owner",
        F.when(F.map_contains_key(bucket_counts, address), address).otherwise(
            _ANY_AIRCRAFT
        ),
    ).withColumn("share", F.pmod(F.xxhash64(*binned.columns), bucket_counts[owner]))
    right = (
        with_bucket_counts.select(
            *binned.columns, F.explode(bucket_counts).alias("owner", "parts")
        )
        .filter(owner < address)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    return left, right


def _join_within_separation(
    left: DataFrame, right: DataFrame, on: Sequence[str], separation: Separation
) -> DataFrame:
    def difference(name: str) -> Column:
        return F.col(f"a.{name}") - F.col(f"b.{name}")

    distance = arc_km(*map(difference, "xyz"))
    join_conditions = [
        *[F.col(f"a.{name}") == F.col(f"b.{name}") for name in on],
        F.col("a.copied").bitwiseAND(F.col("b.copied")) == 0,
        F.abs(difference("time")) <= separation.seconds,
        F.abs(difference("altitude")) < separation.metres_vertical,
        F.col("a.icao24") < F.col("b.icao24"),
        distance < separation.km_horizontal,
    ]
    columns = [
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for name in ("icao24", "time")
    ]
    # Force a sort-merge join: Spark's size estimate misses that both sides are several times the input.
    pairs = left.alias("a").join(
        right.alias("b").hint("merge"), all_of(join_conditions)
    )
    return pairs.select(*columns, distance.alias("distance_km"))
