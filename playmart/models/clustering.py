"""Shared k-means configuration for the models."""

from pyspark.ml.clustering import KMeans


def build_kmeans(
    k: int, features_col: str, prediction_col: str, max_iterations: int
) -> KMeans:
    """Build a seeded estimator. Unlike the default block solver, the row solver handles fewer than k distinct points."""
    return KMeans(
        featuresCol=features_col,
        predictionCol=prediction_col,
        k=k,
        maxIter=max_iterations,
        tol=0.005,
        seed=0,
        solver="row",
    )
