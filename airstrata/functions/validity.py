"""Validation rules that a bronze row must pass to be loaded into silver."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions.values import ColumnOrName, all_of, to_column

# Exactly six ASCII hex digits. These anchors reject a trailing newline, which ``$`` would allow.
ADDRESS_PATTERN = r"\A[0-9a-fA-F]{6}\z"

# All columns referenced by the validation rules.
CHECKED_COLUMNS = ("icao24", "time_position", "latitude", "longitude", "baro_altitude")


def has_required_fields() -> Column:
    """Check that the address, position time and coordinates are present. NaN counts as missing."""
    not_null_checks = [
        F.isnotnull(name)
        for name in ("icao24", "time_position", "latitude", "longitude")
    ]
    return all_of([*not_null_checks, ~F.isnan("latitude"), ~F.isnan("longitude")])


def valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return to_column(latitude).between(-90, 90) & to_column(longitude).between(
        -180, 180
    )


def valid_altitude(
    altitude: ColumnOrName = "baro_altitude", floor: float = 0
) -> Column:
    """Check that the altitude is at least ``floor``. Null and NaN pass."""
    # Check NaN explicitly: Parquet statistics ignore it, so pushdown would skip a file of NaNs and negatives.
    return F.isnull(altitude) | F.isnan(altitude) | (to_column(altitude) >= floor)


def valid_address(address: ColumnOrName = "icao24") -> Column:
    """Check that the aircraft address is six hex digits, ignoring case."""
    return to_column(address).rlike(ADDRESS_PATTERN)


# Maps each rejection reason to its validation rule, in order of reporting precedence.
RULES = {
    "missing_field": has_required_fields,
    "bad_coordinates": valid_coordinates,
    "negative_altitude": valid_altitude,
    "bad_address": valid_address,
}


@cache
def is_valid_report() -> Column:
    """Combine all rules with AND. Spark pushes most of the predicates down to the file scan."""
    return all_of(rule() for rule in RULES.values())


@cache
def rejection_reason() -> Column:
    """Return the name of the first rule that the row fails, or null for a valid row."""
    return F.coalesce(*[F.when(~rule(), reason) for reason, rule in RULES.items()])
