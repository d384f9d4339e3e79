"""k-nearest neighbours (KNN) classifier that predicts transfers by majority vote.

The scaler is fitted on the training rows only, so held-out data does not leak into the model.
Ties between equidistant neighbours are broken by ``player_id``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.draws import DEFAULT_SEED
from touchline.operators.cells import CELL_SIZE
from touchline.operators.classification import binary_vote, positive_votes
from touchline.operators.columns import union_tables
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    downsample_splits,
    stratified_split,
)
from touchline.operators.scaling import Scaler, fit_standard_scaler
from touchline.plans.model_tables import PREDICTION, ModelScope
from touchline.plans.transfer_features import (
    FEATURES,
    LABEL,
    build_labelled_features,
    load_prediction_task,
)
from touchline.runtime import create_local_df, materialize
from touchline.sources.models import KnnModel

N_NEIGHBOURS = 3
CLASS_NAMES = {0: "No Transfer", 1: "Transfer"}
HELD_OUT_SPLITS = (VALIDATION, TEST)
# Number of players sampled from each split for the subset model.
SUBSET_SIZES = {TRAIN: 1000, VALIDATION: 200, TEST: 100}


def split_players(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Checkpoint the feature table and add a ``split`` column, stratified by label."""
    return stratified_split(materialize(features), LABEL, "player_id", seed)


def load_split_players(
    spark: SparkSession,
    root: str,
    seed: int = DEFAULT_SEED,
    scope: ModelScope = PREDICTION,
) -> DataFrame:
    """Load the tables under ``root`` and return each player's features, label and split."""
    return split_players(
        build_labelled_features(*load_prediction_task(spark, root, scope=scope)), seed
    )


def filter_splits(players: DataFrame, *splits: str) -> DataFrame:
    """Return the players in the given splits."""
    return players.filter(col("split").isin(*splits))


def build_held_out_splits(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with the held-out split names in a single ``split`` column."""
    return create_local_df(spark, zip(HELD_OUT_SPLITS), "split string")


def to_feature_vectors(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the feature columns with a scaled ``features`` vector and add the point ``id``."""
    points = features.withColumns({"id": col("player_id"), "features": scaler.vector()})
    return points.drop(*scaler.names)


def fit_model(
    train: DataFrame, k: int = N_NEIGHBOURS, scaler: Scaler | None = None
) -> KnnModel:
    """Fit a KNN classifier on labelled rows, also fitting a standard scaler if none is given."""
    scaler = scaler or fit_standard_scaler(train, FEATURES)
    columns = "id", "features", col(LABEL).alias("label")
    unscaled = to_feature_vectors(train, scaler.neutral()).select(*columns)
    return KnnModel(
        to_feature_vectors(train, scaler).select(*columns), k, scaler, unscaled
    )


def score_players(
    model: KnnModel, features: DataFrame, reach: float = 1.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Score players, replacing features with ``neighbours``, ``positive_votes`` and ``predicted``."""
    labels = col("neighbours.label")
    prediction_cols = {
        "positive_votes": positive_votes(labels),
        "predicted": binary_vote(labels, model.k),
    }
    find_neighbours = partial(
        nearest_neighbours, k=model.k, reach=reach, cell_size=cell_size
    )
    if model.unscaled is None:
        neighbours = find_neighbours(
            to_feature_vectors(features, model.scaler), model.points
        )
    else:
        queries = to_feature_vectors(features, model.scaler.neutral())
        neighbours = find_neighbours(queries, model.unscaled, scaler=model.scaler)
    return neighbours.withColumns(prediction_cols)


def score_subset(
    players: DataFrame, scaler: Scaler, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the subset model and return all sampled players, with predictions for held-out rows."""
    sampled = materialize(downsample_splits(players, SUBSET_SIZES, "player_id", seed))
    train = filter_splits(sampled, TRAIN)
    scored = score_players(
        fit_model(train, scaler=scaler), filter_splits(sampled, *HELD_OUT_SPLITS)
    )
    return union_tables([scored, train.drop(*FEATURES)])
