"""Principal component analysis (PCA) on points ``(id, features)``."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, posexplode

from touchline.functions.vectors import projection

# Loadings equal in magnitude to this many decimals are tied when choosing a component's sign.
SIGN_DECIMALS = 12


class PrincipalComponents(NamedTuple):
    """A fitted PCA model: feature means, leading components and explained variance ratios."""

    mean: list[float]
    components: list[list[float]]
    variance_ratios: list[float | None]

    def project(self, points: DataFrame) -> DataFrame:
        """Project the centred ``features`` onto each component, adding ``pc1``, ``pc2``, etc."""
        return points.withColumns(
            {
                f"pc{index}": projection("features", self.mean, component)
                for index, component in enumerate(self.components, start=1)
            }
        )


def fit_pca(points: DataFrame, n_features: int, k: int = 2) -> PrincipalComponents:
    """Fit the top ``k`` components, each signed so its largest-magnitude loading is positive.

    Spark computes the covariance matrix in one scan. Only that small matrix is decomposed on the
    driver.
    """
    covariance_exprs = ", ".join(
        f"covar_pop(value, features[{j}])" for j in range(n_features)
    )
    feature_stats = (
        points.select("features", posexplode("features").alias("i", "value"))
        .groupBy("i")
        .agg(avg("value"), expr(f"array({covariance_exprs})"))
    )
    mean = np.zeros(n_features)
    covariance = np.zeros((n_features, n_features))
    for i, feature_mean, covariance_row in feature_stats.collect():
        mean[i], covariance[i] = feature_mean, covariance_row

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    components = eigenvectors.T[::-1][:k]
    max_loading_idx = (
        np.abs(components).round(SIGN_DECIMALS).argmax(axis=1, keepdims=True)
    )
    components = components * np.sign(
        np.take_along_axis(components, max_loading_idx, axis=1)
    )
    total_variance = float(covariance.trace())
    ratios = [
        float(variance) / total_variance if total_variance else None
        for variance in eigenvalues[::-1][:k]
    ]
    return PrincipalComponents(mean.tolist(), components.tolist(), ratios)
