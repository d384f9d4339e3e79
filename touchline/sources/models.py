"""Model persistence: Parquet for training points, JSON for parameters and statistics."""

from dataclasses import asdict
from typing import NamedTuple, TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.kmeans import KMeansRun, KMeansIteration
from touchline.operators.scaling import Scaler
from touchline.sources import storage

Fitted = TypeVar("Fitted", bound=Model)


class KnnModel(NamedTuple):
    """A k-nearest-neighbours classifier: scaled training points, ``k`` and the fitted scaler.

    A newly fitted model also holds the ``unscaled`` points, which are cheaper to shuffle.
    """

    points: DataFrame
    k: int
    scaler: Scaler
    unscaled: DataFrame | None = None


def save_scaler(spark: SparkSession, scaler: Scaler, model_dir: str) -> None:
    """Save a scaler's statistics so that the same scaling can be applied to new data."""
    storage.write_json(spark, f"{model_dir}/scaler.json", asdict(scaler))


def load_scaler(spark: SparkSession, model_dir: str) -> Scaler:
    """Load a scaler saved by :func:`save_scaler`."""
    return Scaler(**storage.read_json(spark, f"{model_dir}/scaler.json"))


def save_knn_model(model: KnnModel, model_dir: str) -> None:
    """Save a k-NN classifier, replacing any existing model."""
    spark = model.points.sparkSession
    storage.write_parquet(model.points, f"{model_dir}/points")
    save_scaler(spark, model.scaler, model_dir)
    storage.write_json(spark, f"{model_dir}/parameters.json", {"k": model.k})


def load_knn_model(spark: SparkSession, model_dir: str) -> KnnModel:
    """Load a classifier saved by :func:`save_knn_model`."""
    k = storage.read_json(spark, f"{model_dir}/parameters.json")["k"]
    return KnnModel(
        spark.read.parquet(f"{model_dir}/points"), k, load_scaler(spark, model_dir)
    )


def save_clustering(spark: SparkSession, run: KMeansRun, model_dir: str) -> None:
    """Save a k-means run, its final centroids and convergence status, plus a history table."""
    storage.write_parquet(run.history(spark).coalesce(1), f"{model_dir}/history")
    summary = {
        "centres": run.centres,
        "iterations": run.iterations,
        "converged": run.converged,
    }
    storage.write_json(
        spark, f"{model_dir}/centres.json", {**summary, "run": asdict(run)}
    )


def load_clustering(spark: SparkSession, model_dir: str) -> KMeansRun:
    """Load a k-means run saved by :func:`save_clustering`."""
    run_data = storage.read_json(spark, f"{model_dir}/centres.json")["run"]
    return KMeansRun(
        [KMeansIteration(*step) for step in run_data.pop("steps")], **run_data
    )


def save_and_reload_ml_model(
    spark: SparkSession, model: Fitted, model_dir: str
) -> Fitted:
    """Save an MLlib model, replacing any existing model, and return the reloaded copy."""
    model.write().save(storage.prepare_output_folder(spark, model_dir))
    return type(model).load(model_dir)
