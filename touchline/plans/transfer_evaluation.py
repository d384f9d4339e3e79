"""Evaluation jobs for the transfer model.

The classes are imbalanced: most players stay, so a model that never predicts a transfer still has
high accuracy. Compare accuracy with F1 and the baseline scores. A transfer is the positive class.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, size

from touchline.functions.draws import DEFAULT_SEED
from touchline.operators import classification
from touchline.operators.columns import union_with_source, union_tables
from touchline.operators.sampling import TEST, TRAIN, VALIDATION
from touchline.operators.scaling import fit_standard_scaler
from touchline.plans.model_tables import FIRST_SEASON, LAST_SEASON, PREDICTION
from touchline.plans.transfer_features import (
    LABEL,
    LOOKBACK,
    flag_transferred_players,
    build_labelled_features,
    load_prediction_task,
    rolling_season_features,
)
from touchline.plans.transfer_model import (
    CLASS_NAMES,
    HELD_OUT_SPLITS,
    N_NEIGHBOURS,
    fit_model,
    build_held_out_splits,
    filter_splits,
    load_split_players,
    score_players,
    score_subset,
)
from touchline.registry import job
from touchline.runtime import (
    create_local_df,
    map_concurrently,
    materialize,
    run_concurrently,
)
from touchline.sources.schemas import TRANSFERS

# The earliest test season whose training season (the previous one) has a full lookback window.
FIRST_TEST_SEASON = FIRST_SEASON + LOOKBACK + 1


def _fit_and_predict(
    players: DataFrame, *splits: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    return score_players(
        fit_model(filter_splits(players, TRAIN), k), filter_splits(players, *splits)
    )


def _compute_metrics(
    predictions: DataFrame, groups: DataFrame, *metrics: str
) -> DataFrame:
    return classification.binary_scores(predictions, LABEL, "predicted", groups).select(
        *groups.columns,
        col("n").alias("n_players"),
        *classification.CONFUSION_CELLS,
        *metrics,
    )


@job
def transfer_model_scores(
    spark: SparkSession,
    root: str,
    *,
    seed: int = DEFAULT_SEED,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Compare the full and subset models to measure the benefit of more training data.

    Returns one row per model and held-out split, with the confusion counts, accuracy and F1.
    """
    scope = PREDICTION.between(first_season, last_season)
    players = load_split_players(spark, root, seed, scope)
    model = fit_model(filter_splits(players, TRAIN))
    full_predictions, subset_predictions = run_concurrently(
        spark,
        lambda: score_players(model, filter_splits(players, *HELD_OUT_SPLITS)),
        lambda: score_subset(players, model.scaler, seed),
    )
    predictions = {"full": full_predictions, "subset": subset_predictions}
    groups = create_local_df(
        spark, product(predictions, HELD_OUT_SPLITS), "model string, split string"
    )
    return _compute_metrics(
        union_with_source(predictions, "model"), groups, "accuracy", "f1"
    )


@job
def transfer_confusion_matrix(
    spark: SparkSession,
    root: str,
    *,
    seed: int = DEFAULT_SEED,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Compute the model's confusion matrix for each held-out split.

    Returns one row per split, true class and predicted class, including cells with a zero count.
    """
    scope = PREDICTION.between(first_season, last_season)
    predictions = _fit_and_predict(
        load_split_players(spark, root, seed, scope), *HELD_OUT_SPLITS
    )
    return classification.confusion_matrix(
        predictions, LABEL, "predicted", list(CLASS_NAMES), build_held_out_splits(spark)
    )


@job
def transfer_classification_report(
    spark: SparkSession,
    root: str,
    *,
    seed: int = DEFAULT_SEED,
    subset: bool = False,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Compute the model's per-class precision, recall and F1 on the test split.

    Three additional rows hold the accuracy, macro average and support-weighted average. With
    ``subset``, evaluates the subset model on its sampled test players instead.
    """
    scope = PREDICTION.between(first_season, last_season)
    players = load_split_players(spark, root, seed, scope)
    if subset:
        scaler = fit_model(filter_splits(players, TRAIN)).scaler
        predictions = filter_splits(score_subset(players, scaler, seed), TEST)
    else:
        predictions = _fit_and_predict(players, TEST)
    return classification.classification_report(
        predictions, LABEL, "predicted", CLASS_NAMES
    )


@job
def knn_choose_k(
    spark: SparkSession,
    root: str,
    *,
    max_k: int = 15,
    seed: int = DEFAULT_SEED,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Compute validation metrics for each ``k`` from 1 to ``max_k``, for hyperparameter tuning.

    A single search for ``max_k`` neighbours is reused for every ``k``. The nearest neighbour
    breaks tied votes.
    """
    scope = PREDICTION.between(first_season, last_season)
    neighbours = _fit_and_predict(
        load_split_players(spark, root, seed, scope), VALIDATION, k=max_k
    )
    top_k_labels = F.slice("labels", 1, col("k"))
    predictions = neighbours.select(
        LABEL,
        col("neighbours.label").alias("labels"),
        explode(sequence(lit(1), lit(max_k))).alias("k"),
    ).withColumn(
        "predicted", classification.binary_vote(top_k_labels, size(top_k_labels))
    )
    return _compute_metrics(
        predictions,
        create_local_df(spark, zip(range(1, max_k + 1)), "k int"),
        "accuracy",
        "f1",
    )


@job
def transfer_baseline_scores(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Evaluate three naive baselines, which any model should beat, on all players.

    The baselines predict a transfer for no players, for all players, and for the players who
    transferred in the last feature season.
    """
    scope = PREDICTION.between(first_season, last_season)
    tables, seasons = load_prediction_task(spark, root, scope=scope)
    labelled = build_labelled_features(tables, seasons)
    players = flag_transferred_players(
        labelled, tables[TRANSFERS], seasons.feature_end, "moved_before"
    )
    baselines = ["never", "always", "moved_before"]
    predictions = players.withColumns({"never": lit(0), "always": lit(1)}).unpivot(
        LABEL, baselines, "baseline", "predicted"
    )
    groups = create_local_df(spark, zip(baselines), "baseline string")
    return _compute_metrics(
        predictions, groups, "accuracy", "precision", "recall", "f1"
    )


@job
def transfer_backtest(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_TEST_SEASON,
    last_season: int = LAST_SEASON,
    k: int = N_NEIGHBOURS,
) -> DataFrame:
    """Run a walk-forward backtest, training on each season and testing on the next.

    Returns one row per test season for which both seasons have players. Each model is trained only
    on the previous season's rolling features and labels. ``baseline_accuracy`` is the accuracy of
    always predicting no transfer.
    """
    rolling_features = materialize(
        rolling_season_features(
            spark,
            root,
            first_season=first_season - 1 - LOOKBACK,
            last_season=last_season,
        )
    )
    feature_cols = rolling_features.drop("player_id", "target_season", LABEL).columns
    row_counts = dict(rolling_features.groupBy("target_season").count().collect())
    test_seasons = [season for season in sorted(row_counts) if season - 1 in row_counts]

    def predict_season(season: int) -> DataFrame:
        train, test = (
            rolling_features.filter(col("target_season") == s)
            for s in (season - 1, season)
        )
        model = fit_model(train, k, fit_standard_scaler(train, feature_cols))
        return score_players(model, test).select("target_season", LABEL, "predicted")

    empty_df = create_local_df(
        spark, [], f"target_season int, {LABEL} int, predicted int"
    )
    predictions = union_tables(
        [empty_df, *map_concurrently(spark, predict_season, test_seasons)]
    )
    train_sizes = create_local_df(
        spark,
        [(s, row_counts[s - 1]) for s in test_seasons],
        "target_season int, n_train bigint",
    )
    metrics = _compute_metrics(
        predictions, train_sizes.drop("n_train"), "accuracy", "f1"
    )
    return (
        train_sizes.join(metrics, "target_season")
        .withColumn("baseline_accuracy", expr("(tn + fp) / n_players"))
        .withColumnRenamed("target_season", "test_season")
    )
