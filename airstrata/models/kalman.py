"""A constant-velocity Kalman smoother, vectorized across many short series."""

from __future__ import annotations

from types import EllipsisType
from typing import NamedTuple

import numpy as np

from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Prior standard deviation in metres. Larger than the Earth's radius, so it is uninformative.
_DIFFUSE_PRIOR = 1e7

# Outlier threshold for a measurement's leave-one-out residual, in standard deviations.
_OUTLIER_DEVIATIONS = 6.0
_OUTLIER_PASSES = 2

# Index that selects a range of points along an array's last axis.
_Points = tuple[EllipsisType, slice]


class NoiseParams(NamedTuple):
    """Noise standard deviations. Drift is the process noise: the change in rate per sqrt(second)."""

    measurement: float
    steady_drift: float
    manoeuvre_drift: float
    initial_rate: float


class Estimate(NamedTuple):
    """Each point's smoothed state (NaN if undetermined) and whether its measurement was used."""

    value: np.ndarray
    rate: np.ndarray
    value_error: np.ndarray
    rate_error: np.ndarray
    is_used: np.ndarray


def smooth_robustly(
    times: np.ndarray, measurements: np.ndarray, starts: np.ndarray, noise: NoiseParams
) -> Estimate:
    """Smooth n x d measurements (NaN where missing). ``starts`` marks each series' first point.

    The initial passes use manoeuvre-level process noise everywhere and reject outliers. The final
    pass keeps the process noise high only where a manoeuvre was detected, smoothing the rest more.
    """
    measurements = measurements.copy()
    series_ids = np.cumsum(starts)
    drift = np.full(len(times), noise.manoeuvre_drift)
    state, covariance = _rts_smooth(times, measurements, starts, drift, noise)
    for _ in range(_OUTLIER_PASSES):
        # Standardizing with this variance gives the standardized leave-one-out residual.
        variance = np.maximum(noise.measurement**2 - covariance[:, 0, 0], 1e-3)
        z_scores = np.nan_to_num(
            np.linalg.norm(measurements - state[:, 0], axis=1) / np.sqrt(variance)
        )
        is_outlier = (z_scores > _OUTLIER_DEVIATIONS) & (
            z_scores == _neighborhood_max(z_scores, starts)
        )
        if not is_outlier.any():
            break
        measurements[is_outlier] = np.nan
        refit = np.isin(series_ids, series_ids[is_outlier])
        state[refit], covariance[refit] = _rts_smooth(
            times[refit], measurements[refit], starts[refit], drift[refit], noise
        )

    is_used = ~np.isnan(measurements[:, 0])
    drift = _estimate_local_drift(times, state[:, 1], starts, is_used, noise)
    state, covariance = _rts_smooth(times, measurements, starts, drift, noise)
    error = np.sqrt(np.maximum(np.diagonal(covariance, axis1=1, axis2=2), 0))
    # Estimating a value requires at least one measurement, and a rate at least two.
    used_counts = np.bincount(series_ids, is_used)[series_ids]
    for order in (0, 1):
        state[used_counts <= order, order] = error[used_counts <= order, order] = np.nan
    return Estimate(state[:, 0], state[:, 1], error[:, 0], error[:, 1], is_used)


def _neighborhood_max(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the centred three-point rolling maximum per series. Values must be non-negative."""
    previous = np.where(starts, 0, np.roll(values, 1))
    following = np.roll(np.where(starts, 0, values), -1)
    return np.maximum.reduce([previous, values, following])


def _estimate_local_drift(
    times: np.ndarray,
    rate: np.ndarray,
    starts: np.ndarray,
    is_used: np.ndarray,
    noise: NoiseParams,
) -> np.ndarray:
    """Estimate the drift around each step from ``rate``. Unobserved steps are never treated as steady."""
    dt = np.where(starts, np.inf, np.diff(times, prepend=0))
    observed_drift = np.linalg.norm(np.diff(rate, axis=0, prepend=0), axis=1) / np.sqrt(
        dt * rate.shape[1]
    )
    gap_drift = np.sqrt(noise.steady_drift * noise.manoeuvre_drift)
    min_drift = np.where(is_used & np.roll(is_used, 1), noise.steady_drift, gap_drift)
    return np.clip(
        _neighborhood_max(observed_drift, starts), min_drift, noise.manoeuvre_drift
    )


def _rts_smooth(
    times: np.ndarray,
    measurements: np.ndarray,
    starts: np.ndarray,
    drift: np.ndarray,
    noise: NoiseParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward Kalman filter followed by a Rauch-Tung-Striebel backward pass.

    Returns n x 2 x d states (value and rate) and the n x 2 x 2 covariances shared by all axes.
    """
    order, steps = _interleave_series(starts)
    # Points are on the last axis from here on, so every operation runs over long vectors.
    dt = np.where(starts, 0, np.diff(times, prepend=0))[order].astype(float)
    transition = np.eye(2)[..., None] + np.eye(2, k=1)[..., None] * dt
    process_cov = (
        drift[order] ** 2
        * dt
        * np.array([[dt * dt / 3, dt / 2], [dt / 2, np.ones_like(dt)]])
    )
    measurement_variance = np.where(
        np.isnan(measurements[order, 0]), np.inf, noise.measurement**2
    )
    observed = np.nan_to_num(measurements[order]).T.copy()

    pred_state = np.zeros((2, *observed.shape))
    pred_cov = np.tile(
        np.diag([_DIFFUSE_PRIOR**2, noise.initial_rate**2])[..., None], len(order)
    )
    state = np.empty_like(pred_state)
    covariance = np.empty_like(pred_cov)
    smoother_gain = np.zeros_like(pred_cov)
    for prev, curr in steps:
        if prev:
            pred_state[curr] = _batch_matmul(transition[curr], state[prev])
            smoother_gain[curr] = _batch_matmul(
                covariance[prev], _batch_transpose(transition[curr])
            )
            pred_cov[curr] = (
                _batch_matmul(transition[curr], smoother_gain[curr]) + process_cov[curr]
            )
        prior_state = pred_state[curr]
        prior_cov = pred_cov[curr]
        gain = prior_cov[:, :1] / (prior_cov[0, 0] + measurement_variance[curr])
        state[curr] = prior_state + gain * (observed[curr] - prior_state[0])
        covariance[curr] = prior_cov - gain * prior_cov[0]

    smoother_gain = _batch_matmul(smoother_gain, _batch_inverse(pred_cov))
    for prev, curr in reversed(steps[1:]):
        gain = smoother_gain[curr]
        state[prev] += _batch_matmul(gain, state[curr] - pred_state[curr])
        covariance[prev] += _batch_matmul(
            _batch_matmul(gain, covariance[curr] - pred_cov[curr]),
            _batch_transpose(gain),
        )
    inverse_order = np.argsort(order, kind="stable")
    return (
        np.moveaxis(state, -1, 0)[inverse_order],
        np.moveaxis(covariance, -1, 0)[inverse_order],
    )


def _interleave_series(
    starts: np.ndarray,
) -> tuple[np.ndarray, list[tuple[_Points | None, _Points]]]:
    """Return indices that sort points by step: every series' first point, then its second, and so on.

    Also returns the (previous, current) slices for each step. Series are sorted longest first,
    so the predecessors of a step's points are a prefix of the previous step.
    """
    start_indices = np.flatnonzero(starts)
    lengths = np.diff(start_indices, append=len(starts))
    step_indices = np.arange(len(starts)) - np.repeat(start_indices, lengths)
    sizes = np.bincount(step_indices)
    offsets = np.cumsum(sizes) - sizes
    ranges = [
        np.s_[..., offset : offset + size] for offset, size in zip(offsets, sizes)
    ]
    predecessors = [
        np.s_[..., offset : offset + size] for offset, size in zip(offsets, sizes[1:])
    ]
    return np.lexsort((-np.repeat(lengths, lengths), step_indices)), list(
        zip([None, *predecessors], ranges)
    )


def _batch_matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ijn,jkn->ikn", a, b)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(0, 1)


def _batch_inverse(matrices: np.ndarray) -> np.ndarray:
    (a, b), (c, d) = matrices
    return np.array([[d, -b], [-c, a]]) / (a * d - b * c)
