"""Language identification by sparse multinomial logistic regression on character n-grams.

1. Document frequencies of hashed n-grams are counted over all labelled documents.
2. A bounded sample of each language is converted to TF-IDF vectors and partitioned into shards.
3. In each epoch every shard runs FTRL-Proximal with an elastic-net penalty (McMahan et al. 2013)
   from the broadcast state, and Spark averages the per-shard updates.
4. A fifth of the sample is held out to calibrate the softmax temperature.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from touchline.functions.draws import DEFAULT_SEED, seeded_hash, seeded_uniform
from touchline.llm.batches import (
    Texts,
    counts_to_offsets,
    make_list_array,
    make_struct_array,
    text_udf,
)
from touchline.llm.expressions import null_to_empty, encode_utf8
from touchline.llm.frames import with_struct_fields
from touchline.llm.ngrams import N_FEATURES, count_ngrams, tf_idf
from touchline.runtime import cached

UNDETERMINED = "und"
# Bounds the size of the broadcast training state, which has N_FEATURES rows per language.
MAX_LANGUAGES = 200
EXAMPLES_PER_SHARD = 2000
CALIBRATION_PART = 5
TEMPERATURES = np.geomspace(0.05, 20, 61)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. A weight's learning rate is ``alpha / (beta + sqrt(n))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from accumulated gradients ``z`` and squared gradients ``n``.

        A weight is zero where ``abs(z) <= l1``.
        """
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``z`` (``state[0]``) and ``n`` (``state[1]``) in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with sparse weights.

    ``weights[rows[f]]`` holds the weights of feature ``f``. All zero-weight features map to row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the calibrated logit of each language for one sparse vector."""
        return values @ self.weights[self.rows[features]] / self.temperature


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: str) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def _compute_idf(labelled_df: DataFrame, n_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of every feature. Each task emits one count per observed feature."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for features, _ in count_ngrams(Texts.of(batch[0])):
                counts[features] += 1
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"feature": observed, "n": counts[observed]})

    doc_counts = (
        labelled_df.select(encode_utf8("text"))
        .mapInArrow(count_documents, "feature bigint, n bigint")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["n"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _vectorise(texts: Texts, idf: Broadcast) -> pa.Array:
    features, values = zip(*tf_idf(texts, idf.value))
    offsets = counts_to_offsets([len(doc_features) for doc_features in features])
    return make_struct_array(
        features=make_list_array(offsets, np.concatenate(features).astype(np.int32)),
        values=make_list_array(offsets, np.concatenate(values)),
    )


def _iter_examples(shard: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each example's features, values and label, ordered deterministically by ``draw``."""
    ordered = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    for features, values, label in zip(
        ordered["features"], ordered["values"], ordered["label"]
    ):
        yield features.values.to_numpy(), values.values.to_numpy(), label.as_py()


def _map_shards(
    examples: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty shard. Each partition must hold one whole shard.

    Spark loses the partitioning of a cached table, so grouping by shard would shuffle it again.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            yield from func(pa.Table.from_batches(shard)).to_batches()

    return examples.mapInArrow(map_partition, schema)


def _train_weights(
    examples: DataFrame, n_shards: int, n_languages: int, ftrl: FtrlConfig
) -> np.ndarray:
    """Train for all epochs and return the feature-by-language weight matrix."""
    state = np.zeros((2, N_FEATURES, n_languages), np.float32)

    def compute_mean_update(initial_state: Broadcast) -> pa.Table:
        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = initial_state.value.copy()
            for example in _iter_examples(shard):
                ftrl.learn(local_state, *example)
            deltas = (local_state - initial_state.value).ravel()
            indices = np.flatnonzero(deltas)
            return pa.table({"cell": indices, "change": deltas[indices]})

        deltas = _map_shards(examples, train_shard, "cell bigint, change float")
        return (
            deltas.groupBy("cell")
            .agg((F.sum("change") / n_shards).alias("change"))
            .toArrow()
        )

    for _ in range(ftrl.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
        update = compute_mean_update(broadcast_state)
        broadcast_state.destroy()
        state.ravel()[update["cell"].to_numpy()] += update["change"].to_numpy()
    return ftrl.weights(*state)


def _fit_temperature(
    examples: DataFrame, model: LanguageModel, n_examples: int
) -> float:
    """Return the temperature that minimises cross-entropy.

    Label smoothing keeps the optimum finite even when every example is classified correctly.
    """
    smoothing = 1 / (n_examples + 2)

    def compute_shard_losses(shard: pa.Table) -> pa.Table:
        losses = np.zeros(len(TEMPERATURES))
        for features, values, label in _iter_examples(shard):
            scaled_logits = model.logits(features, values) / TEMPERATURES[:, None]
            nll = (
                np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True)
                - scaled_logits
            )
            losses += (1 - smoothing) * nll[:, label] + smoothing * nll.mean(axis=1)
        return pa.table({"temperature": TEMPERATURES, "loss": losses})

    losses = _map_shards(
        examples, compute_shard_losses, "temperature double, loss double"
    )
    totals = losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    best = totals.orderBy("loss", "temperature").first()
    return best.temperature if best else 1.0


def fit_language_model(
    docs: DataFrame,
    *,
    examples_per_language: int = 5000,
    ftrl: FtrlConfig = FtrlConfig(),
    seed: int = DEFAULT_SEED,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on rows with a non-null language and a text containing at least one letter.

    Only the language and text columns are read. Document frequencies use all eligible rows. The
    weights and temperature are fitted on a deduplicated sample with an expected
    ``examples_per_language`` texts per language. If no row is eligible, the model has no languages.
    """
    labelled_df = docs.filter(
        isnotnull(language_column) & _has_letter(text_column)
    ).select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    counts = dict(
        sorted(labelled_df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled_df, sum(counts.values()))
    rows = np.zeros(N_FEATURES, np.int32)
    if not counts:
        return LanguageModel((), idf, rows, np.zeros((1, 0), np.float32))

    n_examples = sum(min(count, examples_per_language) for count in counts.values())
    n_shards = math.ceil(n_examples / EXAMPLES_PER_SHARD)
    label = (array_position(lit(list(counts)), col("language")) - 1).cast("int")
    sampling_rate = lit([examples_per_language / count for count in counts.values()])[
        label
    ]
    vectorise_udf = text_udf(
        _vectorise,
        "features array<int>, values array<float>",
        idf=docs.sparkSession.sparkContext.broadcast(idf),
    )
    shard_id = pmod(seeded_hash(seed, "language shard", "text"), lit(n_shards))
    sample_df = (
        labelled_df.filter(
            seeded_uniform(seed, "language sample", "text") < sampling_rate
        )
        .distinct()
        .withColumn("shard", shard_id.cast("int"))
        .repartitionById(n_shards, "shard")
        .select(
            "shard",
            label.alias("label"),
            seeded_hash(seed, "language order", "text").alias("draw"),
            vectorise_udf(encode_utf8("text")).alias("vector"),
        )
        .select("shard", "label", "draw", "vector.*")
    )
    with cached(sample_df) as examples:
        n_sampled = examples.count()
        is_holdout = pmod("draw", lit(CALIBRATION_PART)) == 0
        weights = _train_weights(
            examples.filter(~is_holdout), n_shards, len(counts), ftrl
        )
        nonzero = np.flatnonzero(weights.any(axis=1))
        rows[nonzero] = np.arange(1, len(nonzero) + 1)
        model = LanguageModel(
            tuple(counts), idf, rows, np.pad(weights[nonzero], ((1, 0), (0, 0)))
        )
        temperature = _fit_temperature(
            examples.filter(is_holdout), model, n_sampled // CALIBRATION_PART
        )
    return replace(model, temperature=temperature)


def _predict(texts: Texts, model: Broadcast) -> pa.Array:
    fitted_model = LanguageModel(**model.value)
    logits = [
        fitted_model.logits(*vector) for vector in tf_idf(texts, fitted_model.idf)
    ]
    probabilities = softmax(np.array(logits, np.float64))
    languages = pa.array(fitted_model.languages).take(probabilities.argmax(axis=1))
    return make_struct_array(lang_pred=languages, score=probabilities.max(axis=1))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add each whole text's most likely language as ``lang_pred`` and its probability as ``score``.

    Ties go to the language that sorts first, and duplicate rows get the same result. A text that is
    null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    """
    result = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
        predict_udf = text_udf(
            _predict, "lang_pred string, score double", model=broadcast_model
        )
        result = when(
            _has_letter(text_column), predict_udf(encode_utf8(text_column))
        ).otherwise(result)
    return with_struct_fields(docs, result)
