"""Training and inference jobs for the transfer models."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, get, lit, when

from touchline.functions.draws import DEFAULT_SEED
from touchline.functions.vectors import log_scale
from touchline.operators.aggregates import class_balance
from touchline.operators.cells import CELL_SIZE
from touchline.operators.classification import binary_scores, classification_report
from touchline.operators.columns import union_tables
from touchline.operators.neighbours import APPROXIMATE_REACH
from touchline.operators.ranking import add_row_numbers
from touchline.operators.sampling import TEST, TRAIN
from touchline.operators.scaling import fit_standard_scaler
from touchline.plans.model_tables import (
    FIRST_SEASON,
    LAST_SEASON,
    PREDICTION,
    ModelScope,
    load_model_tables,
)
from touchline.plans.transfer_features import (
    FEATURES,
    LABEL,
    build_labelled_features,
    load_prediction_task,
    build_trailing_features,
)
from touchline.plans.transfer_model import (
    CLASS_NAMES,
    HELD_OUT_SPLITS,
    N_NEIGHBOURS,
    to_feature_vectors,
    fit_model,
    build_held_out_splits,
    filter_splits,
    load_split_players,
    score_players,
    score_subset,
    split_players,
)
from touchline.registry import job
from touchline.runtime import broadcast_if_small, materialize, run_concurrently
from touchline.sources import models
from touchline.sources.catalog import checkpoint_csv_tables, write_catalog
from touchline.sources.csv_tables import materialize_as_csv, write_csv_table
from touchline.sources.schemas import PROFILES
from touchline.sources.storage import resolve_output_folder, write_json

logger = logging.getLogger(__name__)

LOGISTIC_PARAMS = {"regParam": 0.01, "maxIter": 30}


def _report_metrics(predictions: DataFrame, output_dir: str) -> None:
    """Log the metrics for each held-out split and write them to ``scores.json``."""
    spark = predictions.sparkSession
    metrics = binary_scores(
        predictions, LABEL, "predicted", build_held_out_splits(spark)
    ).collect()
    write_json(spark, f"{output_dir}/scores.json", [row.asDict() for row in metrics])
    for row in metrics:
        logger.info(
            "%s: accuracy %.4f, recall %.4f, F1 %.4f",
            row.split,
            row.accuracy,
            row.recall,
            row.f1,
        )


@job
def stratified_player_split(
    spark: SparkSession,
    root: str,
    *,
    seed: int = DEFAULT_SEED,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Split the labelled players 70/20/10 into train, validation and test sets.

    The split is stratified by label, so all three sets have the same class proportions.
    """
    scope = PREDICTION.between(first_season, last_season)
    task = load_prediction_task(spark, root, scope=scope)
    labels = build_labelled_features(*task).select("player_id", LABEL)
    return split_players(labels, seed)


@job
def labelled_transfer_points(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Convert the feature table to standardised, labelled vectors for use with any classifier.

    ``point_id`` is a zero-based row number within each split. Writes the feature table and the
    scaler (the training set's means and standard deviations) for scaling new data.
    """
    output_dir = resolve_output_folder(spark, root, output)
    scope = PREDICTION.between(first_season, last_season)
    features = build_labelled_features(*load_prediction_task(spark, root, scope=scope))
    players = split_players(
        materialize_as_csv(features, f"{output_dir}/transfer_features"), seed
    )
    scaler = fit_standard_scaler(filter_splits(players, TRAIN), FEATURES)
    models.save_scaler(spark, scaler, f"{output_dir}/model")
    points = add_row_numbers(
        to_feature_vectors(players, scaler), ["player_id"], "point_id", by=["split"]
    )
    return points.selectExpr(
        "player_id", "split", "point_id", f"{LABEL} AS label", "features"
    )


@job
def predict_transfers(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    k: int = N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    feature_end: int | None = None,
    scale_on_all: bool = False,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Train the KNN model and generate predictions for the validation and test splits.

    Returns one row per player; training rows have null votes and predictions. Writes the prepared
    tables, features, model, predictions and metrics. With ``scale_on_all``, the scaler is fitted
    on all players, including the held-out splits.
    """
    output_dir = resolve_output_folder(spark, root, output)
    scope = PREDICTION.between(first_season, last_season)
    tables, seasons = load_prediction_task(spark, root, feature_end, scope)
    tables = checkpoint_csv_tables(spark, tables, root)

    def write_prepared_tables() -> None:
        profiles = load_model_tables(spark, root, scope, [PROFILES], strict=False)
        write_catalog(spark, {**profiles, **tables}, f"{output_dir}/prepared")

    def train_and_predict() -> DataFrame:
        features = materialize_as_csv(
            build_labelled_features(tables, seasons), f"{output_dir}/transfer_features"
        )
        players = split_players(features, seed)
        train = filter_splits(players, TRAIN)
        scaler = fit_standard_scaler(players if scale_on_all else train, FEATURES)
        models.save_knn_model(fit_model(train, k, scaler), f"{output_dir}/model")
        model = models.load_knn_model(spark, f"{output_dir}/model")
        all_players = union_tables(
            [score_players(model, filter_splits(players, *HELD_OUT_SPLITS)), train]
        )
        return materialize(
            all_players.select(
                "player_id", "split", LABEL, "positive_votes", "predicted"
            )
        )

    predictions, _ = run_concurrently(spark, train_and_predict, write_prepared_tables)
    run_concurrently(
        spark,
        lambda: write_csv_table(predictions, f"{output_dir}/predictions"),
        lambda: _report_metrics(predictions, output_dir),
    )
    return predictions


@job
def predict_transfers_subset(
    spark: SparkSession,
    root: str,
    *,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Train the subset model on 1,000 sampled players and score 200 validation and 100 test players.

    Uses the same splits and scaler as the full model. ``draw_no`` is the sampling order within each
    split. The test classification report is logged and written to ``test_report.json``.
    """
    output_dir = resolve_output_folder(spark, root, output)
    scope = PREDICTION.between(first_season, last_season)
    players = load_split_players(spark, root, seed, scope)
    scored = score_subset(
        players, fit_standard_scaler(filter_splits(players, TRAIN), FEATURES), seed
    )
    predictions = broadcast_if_small(
        scored.select("split", "draw_no", "player_id", LABEL, "predicted")
    )
    report = classification_report(
        filter_splits(predictions, TEST), LABEL, "predicted", CLASS_NAMES
    )
    report_rows = [row.asDict() for row in report.collect()]
    write_json(spark, f"{output_dir}/test_report.json", report_rows)
    logger.info("scores of the test players: %s", report_rows)
    return predictions


def prepare_next_season_inputs(
    spark: SparkSession,
    root: str,
    model_path: str | None,
    scope: ModelScope = PREDICTION,
) -> tuple[models.KnnModel, DataFrame]:
    """Return the model and features for predicting the season after the target season.

    Loads the model from ``model_path`` if given, otherwise fits one on all labelled players.
    """
    tables, seasons = load_prediction_task(spark, root, scope=scope)

    def load_or_fit_model() -> models.KnnModel:
        if model_path is not None:
            return models.load_knn_model(spark, model_path)
        return fit_model(materialize(build_labelled_features(tables, seasons)))

    def build_next_season_features() -> DataFrame:
        features = build_trailing_features(tables, seasons.target)
        return materialize(features.withColumn("for_season", lit(seasons.target + 1)))

    return tuple(run_concurrently(spark, load_or_fit_model, build_next_season_features))


def _max_neighbour_distance() -> Column:
    return array_max("neighbours.distance").alias("third_distance")


@job
def score_next_window(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    model: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Predict transfers for the season after the data ends.

    Trains and saves a model on all labelled players, unless ``model`` is the path to a saved one.
    A large ``third_distance`` indicates a player with few similar training examples.
    """
    output_dir = resolve_output_folder(spark, root, output)
    scope = PREDICTION.between(first_season, last_season)
    classifier, next_season_features = prepare_next_season_inputs(
        spark, root, model, scope
    )
    if model is None:
        models.save_knn_model(classifier, f"{output_dir}/model")
        classifier = models.load_knn_model(spark, f"{output_dir}/model")
    predictions = materialize(
        score_players(classifier, next_season_features).select(
            "player_id",
            "for_season",
            _max_neighbour_distance(),
            "positive_votes",
            "predicted",
        )
    )
    write_csv_table(predictions, f"{output_dir}/predictions")
    return predictions


@job
def approx_next_window_scores(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    reach: float = APPROXIMATE_REACH,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Predict next season's transfers with a cheaper, approximate nearest-neighbour search.

    Each row includes the neighbour IDs. Nearly all neighbours match the exact search, and none is
    more than ``1 / reach`` times as far away as the exact neighbour.
    """
    neighbour_cols = [
        get("neighbours.id", index).alias(f"neighbour_{index + 1}")
        for index in range(N_NEIGHBOURS)
    ]
    return score_players(
        *prepare_next_season_inputs(spark, root, model), reach, cell_size
    ).select(
        "player_id",
        *neighbour_cols,
        _max_neighbour_distance(),
        "positive_votes",
        "predicted",
    )


@job
def weighted_transfer_classifier(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Train a logistic regression with balanced class weights to improve recall on transfers.

    Transfers are the minority class. Every player gets a ``score`` from 0 to 1. The features are
    long-tailed counts, so they are log-transformed. Writes the model and its held-out metrics.
    """
    output_dir = resolve_output_folder(spark, root, output)
    log_features = array(*map(log_scale, FEATURES))
    scope = PREDICTION.between(first_season, last_season)
    players = load_split_players(spark, root, seed, scope).select(
        "player_id", "split", LABEL, array_to_vector(log_features).alias("features")
    )
    train = filter_splits(players, TRAIN)
    balance = class_balance(train, LABEL).first()
    if balance.n_positive and balance.n_negative:
        class_size = when(col(LABEL) == 1, balance.n_positive).otherwise(
            balance.n_negative
        )
        weighted_train = train.withColumn("weight", balance.n_rows / 2 / class_size)
        estimator = LogisticRegression(
            labelCol=LABEL, weightCol="weight", **LOGISTIC_PARAMS
        )
        model = models.save_and_reload_ml_model(
            spark, estimator.fit(weighted_train), f"{output_dir}/weighted_model"
        )
        scored = model.transform(players).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        logger.warning(
            "the train players are all of one class, so there is nothing to learn"
        )
        scored = players.withColumn("score", lit(balance.positive_rate or 0.0))
    predictions = materialize(
        scored.selectExpr(
            "player_id", "split", LABEL, "score", "int(score >= 0.5) AS predicted"
        )
    )
    _report_metrics(predictions, output_dir)
    return predictions
