"""Executor-side NumPy helpers for positions represented as n x 3 arrays of unit vectors."""

from __future__ import annotations

import numpy as np

from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Convert latitudes and longitudes in degrees to Earth-centred unit vectors."""
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return row-wise dot products."""
    return np.einsum("ij,ij->i", a, b)


def angle_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return row-wise angles in radians, using the chord length for numerical stability at small angles."""
    return 2 * np.arcsin(np.minimum(np.linalg.norm(a - b, axis=1) / 2, 1))
