"""Anomaly detector configuration."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.functions.vectors import DIMENSIONS, TOLERANCE, is_valid_vector
from oddspend.operators import pca
from oddspend.sources.schemas import VECTOR_COLUMN

# The columns of a serialised `pca.Model`.
MODEL_SCHEMA = "means array<double>, deviations array<double>, variances array<double>, components array<array<double>>"


@dataclass(frozen=True)
class Detector:
    """Within each `group`, flag the lines whose `vector` has the highest PCA reconstruction error.

    A line is flagged if its reconstruction error is above the group's own `percentile`.
    """

    group: str = "vendor_name"
    vector: str = VECTOR_COLUMN
    dimensions: int = DIMENSIONS
    components: int = 2
    percentile: float = 99.0
    solver: pca.Solver = pca.exact_solver

    def __post_init__(self):
        if not 0 <= self.percentile <= 100:
            raise ValueError(f"percentile must be from 0 to 100, not {self.percentile}")
        if self.components < 1 or self.dimensions < 1:
            raise ValueError("components and dimensions must be positive")

    @property
    def level(self) -> float:
        """The percentile as a quantile level from 0 to 1."""
        return self.percentile / 100

    @property
    def model_bytes(self) -> int:
        """The size of one group's model in bytes."""
        return 8 * (self.dimensions * (self.components + 2) + self.components)

    @property
    def fewest_vectors(self) -> int:
        """The minimum number of distinct vectors needed to detect an outlier: k components reconstruct k + 1 exactly."""
        return self.components + 2

    def spelled_as(self, columns: Sequence[str]) -> "Detector":
        """Return a copy whose column names match the case in `columns`. Unlike Spark, Arrow is case-sensitive."""
        names = {column.lower(): column for column in columns}
        group, vector = (
            names.get(name.lower(), name) for name in (self.group, self.vector)
        )
        return replace(self, group=group, vector=vector)

    def can_fit(self) -> Column:
        """Return a predicate for lines with a non-null group and a valid vector."""
        return F.isnotnull(self.group) & is_valid_vector(self.vector, self.dimensions)

    def fit(self, moments: pca.Moments) -> pca.Model:
        """Fit a PCA model from a group's moments."""
        return pca.Model(
            moments.means,
            moments.deviations,
            *self.solver(moments.factor, self.components),
        )

    def flag(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the reconstruction errors and anomaly flags for a group held entirely in one task."""
        _, errors = self.fit(pca.compute_moments(vectors)).project(vectors)
        return errors, errors - pca.quantiles(errors, self.level) > TOLERANCE


BY_VENDOR = Detector()
