"""Single-pass means and covariances: sufficient statistics for linear and Gaussian models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments of ``columns``, ignoring nulls. Statistics with no input values are 0."""
        row_idx, col_idx = np.triu_indices(len(columns))
        means_sql = ", ".join(f"avg({name})" for name in columns)
        covariances_sql = ", ".join(
            f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(row_idx, col_idx)
        )
        count, *stats = df.selectExpr(
            "count(*)", f"array({means_sql})", f"array({covariances_sql})"
        ).first()
        mean, upper_triangle = (
            np.nan_to_num(np.array(values, dtype=float)) for values in stats
        )
        covariance = np.zeros((len(columns), len(columns)))
        covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = upper_triangle
        return cls(count, mean, covariance)

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.covariance))
