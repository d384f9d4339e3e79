"""Quality classification by regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over a few transformed statistics. Fitting computes counts,
means and covariances in one aggregation over all labelled documents. Each class covariance is then
shrunk towards the overall covariance and its diagonal (Friedman 1989), and is factorised once.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline.llm.batches import Texts, make_list_array, make_struct_array, text_udf
from touchline.llm.expressions import encode_utf8
from touchline.llm.frames import with_struct_fields
from touchline.llm.tokens import WHITESPACE_TRANSLATION, Words, hash_with_tags

STATISTICS = (
    "length",
    "word_length",
    "line_length",
    "capitals",
    "symbols",
    "exclamations",
    "punctuation",
    "repeated_words",
    "doubled_words",
)
# Byte classes to count: capitals, symbols, exclamations, punctuation, line breaks, and UTF-8
# continuation bytes.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"#*$%&|<>{}^~",
    b"!?",
    b".,;:",
    b"\n",
    bytes(range(0x80, 0xC0)),
)
# Pseudocount added to each text's word count so that a single word cannot skew the ratios.
SMOOTHING_WORDS = 10
MIN_VARIANCE = 1e-6

_BYTE_CLASS_LOOKUP = np.array(
    [
        next((i for i, members in enumerate(BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)


def _count_repeated_words(words: Words) -> list[np.ndarray]:
    """Count, per text, the words that repeat any earlier word and those that repeat the previous."""
    n_texts = len(words.counts)
    rows = np.arange(n_texts).repeat(words.counts)
    tokens = hash_with_tags(words.hashes(), rows)
    repeated = rows[pd.Index(tokens).duplicated()]
    doubled = rows[1:][tokens[1:] == tokens[:-1]]
    return [np.bincount(row_ids, minlength=n_texts) for row_ids in (repeated, doubled)]


def document_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text: log lengths and square roots of ratios."""
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    n_texts = len(words.counts)
    n_classes = len(BYTE_CLASSES) + 1
    bins = (n_classes * np.arange(n_texts)).repeat(
        np.diff(texts.bounds)
    ) + _BYTE_CLASS_LOOKUP[texts.data]
    class_counts = (
        np.bincount(bins, minlength=n_texts * n_classes).reshape(n_texts, n_classes).T
    )
    _, capitals, symbols, exclamations, punctuation, line_breaks, continuations = (
        class_counts
    )

    n_chars = np.diff(texts.bounds) - continuations
    n_words = words.counts + SMOOTHING_WORDS
    lengths = [
        n_words,
        (n_chars + 6 * SMOOTHING_WORDS) / n_words,
        n_words / (line_breaks + 1),
    ]
    counts = [
        capitals,
        symbols,
        exclamations,
        punctuation,
        *_count_repeated_words(words),
    ]
    return np.vstack([np.log(lengths), np.sqrt(counts / n_words)]).T


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian: its log prior, mean and Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = (statistics - self.mean).T.copy()
        for row, weights in enumerate(self.factor):
            whitened[row] -= (weights[:row, None] * whitened[:row]).sum(axis=0)
            whitened[row] /= weights[row]
        mahalanobis = np.square(whitened).sum(axis=0)
        return self.log_prior - np.log(self.factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Densities of poor and good documents. The Gaussians differ only if trained on both classes."""

    poor: ClassDensity
    good: ClassDensity
    saw_both_classes: bool

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row."""
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def _list_statistics(texts: Texts) -> pa.Array:
    statistics = document_statistics(texts)
    return make_list_array(
        len(STATISTICS) * np.arange(len(statistics) + 1), statistics.ravel()
    )


def _build_regularised_model(
    moments: list[Row], pooling: float, shrinkage: float
) -> QualityModel:
    """Build the model from each label's count, mean and covariance.

    A missing label falls back to the overall mean and covariance.
    """
    n_features = len(STATISTICS)
    n_total = sum(row.n for row in moments)
    class_moments = {
        row.label: (
            row.n,
            np.array(row.mean),
            np.reshape(row.covariance, (n_features, n_features)),
        )
        for row in moments
    }
    global_mean, global_cov = np.zeros(n_features), np.zeros((n_features, n_features))
    for n, mean, _ in class_moments.values():
        global_mean += n / n_total * mean
    for n, mean, covariance in class_moments.values():
        global_cov += (
            n
            / n_total
            * (covariance + np.outer(mean - global_mean, mean - global_mean))
        )

    def build_density(label: int) -> ClassDensity:
        n, mean, covariance = class_moments.get(label, (0, global_mean, global_cov))
        pooling_weight = max(pooling, n_features / (n + n_features))
        pooled = (1 - pooling_weight) * covariance + pooling_weight * global_cov
        shrunk = (1 - shrinkage) * pooled + shrinkage * np.diag(global_cov.diagonal())
        factor = np.linalg.cholesky(shrunk + MIN_VARIANCE * np.eye(n_features))
        return ClassDensity(np.log((n + 1) / (n_total + 2)), mean, factor)

    return QualityModel(build_density(0), build_density(1), len(class_moments) == 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the model on all documents whose id has a label: 1 for good, 0 for poor.

    Training uses only the text and the label. Other label values, null labels and null ids are
    ignored, and label rows are deduplicated. Small classes get a pooling weight above ``pooling``.
    If one class has no documents, every text scores the smoothed fraction of good documents. If
    neither class has any, every text scores 0.5.
    """
    statistics_udf = text_udf(_list_statistics, "array<double>")
    features = docs.select(
        col(id_column).alias("id"), statistics_udf(encode_utf8(text_column)).alias("x")
    )
    valid_labels = (
        labels.where(col(label_column).isin(0, 1))
        .select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .distinct()
    )
    feature_exprs = [f"x[{index}]" for index in range(len(STATISTICS))]
    means = ", ".join(f"avg({expr})" for expr in feature_exprs)
    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})"
        for a in feature_exprs
        for b in feature_exprs
    )
    moments = (
        features.join(valid_labels, "id")
        .groupBy("label")
        .agg(
            count("*").alias("n"),
            F.expr(f"array({means}) AS mean"),
            F.expr(f"array({covariances}) AS covariance"),
        )
    )
    return _build_regularised_model(sorted(moments.collect()), pooling, shrinkage)


def _score(texts: Texts, model: QualityModel, threshold: float) -> pa.Array:
    scores = model.probability(document_statistics(texts))
    return make_struct_array(
        score=scores, predicted=(scores >= threshold).astype(np.int32)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and the ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``. Each text is scored independently and
    in full, so duplicate rows get the same score. Null text is treated as empty text, which is
    scored like any other.
    """
    score_udf = text_udf(
        _score, "score double, predicted int", model=model, threshold=threshold
    )
    return with_struct_fields(docs, score_udf(encode_utf8(text_column)))
