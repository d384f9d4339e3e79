"""Season-end market values and a regression model that predicts them from performance."""

import logging

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    when,
    year,
)

from touchline.functions.draws import DEFAULT_SEED, seeded_uniform
from touchline.functions.parsing import nan_to_null, parse_day
from touchline.functions.seasons import season_of_day
from touchline.functions.text import stripped_or_null
from touchline.functions.vectors import log_scale
from touchline.operators import aggregates
from touchline.operators.columns import evaluate_once, fill_zero
from touchline.operators.joins import as_of_join, left_join_features
from touchline.operators.seasons import filter_seasons, parse_and_filter_by_label
from touchline.plans.model_tables import FIRST_SEASON, LAST_SEASON
from touchline.registry import job
from touchline.runtime import materialize
from touchline.sources.catalog import Tables, load_catalog, load_tables
from touchline.sources.models import save_and_reload_ml_model
from touchline.sources.schemas import (
    INJURIES,
    INJURY_MEASURES,
    PERFORMANCES,
    PROFILES,
    VALUATIONS,
)
from touchline.sources.storage import resolve_output_folder, write_json

logger = logging.getLogger(__name__)

# A playing season ends on 30 June.
SEASON_END_MONTH = 6
# Sort key for a player's valuations; the maximum is treated as the latest.
VALUATION_ORDER = ("valuation_date", "recorded_at", "market_value")

FORM_MEASURES = (
    "nb_in_group",
    "nb_on_pitch",
    "goals",
    "assists",
    "clean_sheets",
    "minutes_played",
)
PEAK_AGE = 26
PLAUSIBLE_AGES = (14, 45)
CATEGORY_SLOTS = 512
# Ridge penalty, in rows: a coefficient needs about this many examples to overcome shrinkage.
PRIOR_ROWS = 50

_KEYS = ["player_id", "season_year"]


def is_valid_valuation() -> Column:
    """Return a predicate for raw valuation rows that have a valid date and a market value."""
    return (
        parse_day("valuation_date").isNotNull()
        & nan_to_null("market_value").isNotNull()
    )


def select_valid_valuations(raw_valuations: DataFrame) -> DataFrame:
    """Select ``player_id`` and a ``valuation`` struct that sorts by recency from valid rows."""
    parsed = evaluate_once(raw_valuations, valuation_date=parse_day("valuation_date"))
    return parsed.dropna(subset=["valuation_date", "market_value"]).select(
        "player_id", struct(*VALUATION_ORDER).alias("valuation")
    )


def with_season_end_values(
    player_seasons: DataFrame,
    valuations: DataFrame,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Add the latest valuation as of season end, however old, to each unique player-season."""
    effective_season = greatest(
        season_of_day("valuation.valuation_date", SEASON_END_MONTH), lit(first_season)
    )
    season_valuations = select_valid_valuations(valuations).withColumn(
        "season_year", effective_season
    )
    seasons_in_range = filter_seasons(
        player_seasons, "season_year", first_season, last_season
    )
    joined = as_of_join(seasons_in_range, season_valuations, *_KEYS, "valuation")
    return joined.select(
        *player_seasons.columns, "valuation.valuation_date", "valuation.market_value"
    )


def _build_season_features(tables: Tables, last_season: int) -> DataFrame:
    """Build form, career-to-date, main competition and injury features per player and season."""
    performances, injuries = (
        parse_and_filter_by_label(tables[name], "season_name", last=last_season)
        for name in (PERFORMANCES, INJURIES)
    )
    # A seeded fraction per competition breaks ties between integer counts regardless of row order.
    tie_breaker = seeded_uniform(DEFAULT_SEED, "competition", "competition_id")
    call_ups = coalesce(nan_to_null("nb_in_group"), lit(0.0)) + tie_breaker
    season_totals = performances.groupBy(*_KEYS).agg(
        max_by("competition_id", call_ups).cast("string").alias("competition"),
        *aggregates.sums(FORM_MEASURES),
    )
    career_window = Window.partitionBy("player_id").orderBy("season_year")
    career_totals = season_totals.withColumns(
        {f"career_{m}": F.sum(m).over(career_window) for m in FORM_MEASURES}
    )
    injury_totals = aggregates.totals(injuries, _KEYS, INJURY_MEASURES)
    return fill_zero(
        left_join_features(career_totals, [injury_totals], _KEYS), INJURY_MEASURES
    )


def build_value_examples(
    tables: Tables, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON
) -> DataFrame:
    """Build ``features`` and a log-value ``label`` for player-seasons with a positive market value.

    To avoid leakage, no feature is derived from a valuation or from a later season.
    """
    profiles = tables[PROFILES].select(
        "player_id",
        year(parse_day("date_of_birth")).alias("born"),
        stripped_or_null("main_position").alias("position"),
    )
    season_features = _build_season_features(tables, last_season)
    examples = (
        with_season_end_values(
            season_features, tables[VALUATIONS], first_season, last_season
        )
        .filter("market_value > 0")
        .join(profiles, "player_id", "left")
    )
    age = col("season_year") - col("born")
    years_past_peak = when(age.between(*PLAUSIBLE_AGES), age - PEAK_AGE).otherwise(0)
    count_cols = [
        *FORM_MEASURES,
        *(f"career_{name}" for name in FORM_MEASURES),
        *INJURY_MEASURES,
    ]
    numeric_features = {
        **{name: log_scale(name) for name in count_cols},
        "past_peak": years_past_peak,
        "off_peak": F.abs(years_past_peak),
        "off_peak_squared": years_past_peak * years_past_peak,
    }
    hasher = FeatureHasher(
        inputCols=["position", "competition"],
        outputCol="categories",
        numFeatures=CATEGORY_SLOTS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(examples.withColumns(numeric_features))
    ).select(*_KEYS, "market_value", log("market_value").alias("label"), "features")


@job
def season_market_values(
    spark: SparkSession,
    root: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Return each player's market value at the end of every season they played.

    Uses the latest valuation as of 30 June, however old, or null if there is none. If valuations
    share a date, the last one recorded is treated as a correction and takes precedence.
    """
    performances, valuations = load_tables(spark, root, PERFORMANCES, VALUATIONS)
    player_seasons = (
        parse_and_filter_by_label(performances, "season_name").select(*_KEYS).distinct()
    )
    return with_season_end_values(player_seasons, valuations, first_season, last_season)


@job
def market_value_regression(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    test_season: int = 2025,
    first_season: int = FIRST_SEASON,
) -> DataFrame:
    """Predict the test season's market values with a ridge regression trained on earlier seasons.

    The model predicts log market value from form, career, injuries, age, position and competition.
    Writes the model, its test RMSE and the RMSE of a baseline that predicts the training mean.
    """
    output_dir = resolve_output_folder(spark, root, output)
    tables = load_catalog(spark, root, [PERFORMANCES, VALUATIONS, PROFILES, INJURIES])
    examples = materialize(build_value_examples(tables, first_season, test_season))
    train = examples.filter(col("season_year") < test_season)
    test = examples.filter(col("season_year") == test_season)
    n_train, mean_label, min_label, max_label = train.agg(
        *(fn("label") for fn in (count, avg, F.min, F.max))
    ).first()
    if not n_train:
        raise ValueError(
            f"no season before {test_season} has a market value to learn from"
        )

    estimator = LinearRegression(solver="normal", regParam=PRIOR_ROWS / n_train)
    model = save_and_reload_ml_model(spark, estimator.fit(train), f"{output_dir}/model")
    # Clip to the training label range, since a linear model can extrapolate far beyond it.
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    scored = model.transform(test).withColumn("estimate", clipped_prediction)

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("label") - prediction) ** 2))

    metrics = scored.agg(
        rmse(col("estimate")).alias("model_rmse"),
        rmse(lit(mean_label)).alias("constant_rmse"),
    ).first()
    write_json(spark, f"{output_dir}/scores.json", metrics.asDict())
    logger.info("error of the log value: %s for the model, %s for a constant", *metrics)
    return scored.select(
        *_KEYS, "market_value", exp("estimate").alias("predicted_value")
    )
