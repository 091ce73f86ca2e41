"""Flight attributes derived from a single position report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions.values import ColumnOrName, ascii_upper, to_column

HIGH_ALTITUDE_METRES = 10_000
FAST_METRES_PER_SECOND = 250
LEVEL_BAND_METRES_PER_SECOND = 1

FLIGHT_PHASES = ("climbing", "descending", "level")

# Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def horizontal_speed(
    velocity: ColumnOrName = "velocity",
    vertical_rate: ColumnOrName = "vertical_rate",
    impossible_as_null: bool = False,
) -> Column:
    """Compute the horizontal component of the velocity.

    Returns null if either input is null. A vertical rate that exceeds the velocity gives NaN,
    which propagates through averages, unless ``impossible_as_null`` is set.
    """
    total = to_column(velocity)
    vertical = to_column(vertical_rate)
    speed = F.sqrt(total * total - vertical * vertical)
    return F.nanvl(speed, F.lit(None).cast("double")) if impossible_as_null else speed


def flight_phase(
    vertical_rate: ColumnOrName = "vertical_rate",
    tolerance: float = LEVEL_BAND_METRES_PER_SECOND,
) -> Column:
    """Classify the rate as ``climbing``, ``descending`` or, if null or within tolerance, ``level``."""
    rate = to_column(vertical_rate)
    return (
        F.when(rate > tolerance, "climbing")
        .when(rate < -tolerance, "descending")
        .otherwise("level")
    )


def is_high_altitude(
    altitude: ColumnOrName = "baro_altitude", threshold: float = HIGH_ALTITUDE_METRES
) -> Column:
    """Check whether the altitude is strictly above the threshold; null for null, true for NaN."""
    return to_column(altitude) > threshold


def is_fast(
    velocity: ColumnOrName = "velocity", threshold: float = FAST_METRES_PER_SECOND
) -> Column:
    """Check whether the speed is strictly above the threshold; null for null, true for NaN."""
    return to_column(velocity) > threshold


def is_airborne(on_ground: ColumnOrName = "on_ground") -> Column:
    """Return true only if ``on_ground`` is explicitly false."""
    return ~to_column(on_ground)


def is_emergency(squawk: ColumnOrName = "squawk") -> Column:
    """Check whether the squawk exactly matches an emergency code."""
    return to_column(squawk).isin(*EMERGENCY_SQUAWKS)


def stripped_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Trim the callsign, returning null if it is blank."""
    return F.nullif(F.trim(callsign), F.lit(""))


def canonical_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Normalize the callsign by trimming and uppercasing it, returning null if it is blank."""
    return ascii_upper(stripped_callsign(callsign))


def operator_code(normalized_callsign: ColumnOrName) -> Column:
    """Extract the three-letter airline code from a callsign like ``ABC123``; null for private registrations."""
    return F.when(
        to_column(normalized_callsign).rlike(r"\A[A-Z]{3}[0-9]"),
        F.substring(normalized_callsign, 1, 3),
    )
