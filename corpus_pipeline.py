"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a session, the previous stage's output, and the directory of the other tables.
All stages preserve their input columns, regardless of name; only the last adds new ones. Empty
input produces empty output, and null text is treated as an empty string.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from touchline.llm.decontamination import find_benchmark_overlap
from touchline.llm.expressions import WORD_PATTERN
from touchline.llm.frames import apply_preserving_schema
from touchline.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights
from touchline.llm.near_dedup import drop_near_duplicates
from touchline.llm.quality_classifier import fit_quality_model, score_quality
from touchline.llm.reports import MAX_EPOCHS, MIX_SHARE, SOURCE_WEIGHTS
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.sources import storage
from touchline.sources.catalog import load_table

logger = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``labels`` and drop documents predicted to be low quality.

    Duplicate rows are kept or dropped together. If the labelled examples do not cover both classes,
    the model has no basis for filtering, so all documents are kept and a warning is logged.
    """
    model = fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    if not model.saw_both_classes:
        logger.warning(
            "no examples of both good and poor documents; keeping all of them"
        )
        return docs
    return apply_preserving_schema(
        docs, ["text"], lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and duplicate rows, keeping the lowest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those with nothing removed are unchanged.
    """

    def remove_duplicate_substrings(df: DataFrame) -> DataFrame:
        unchanged = col("n_removed") == 0
        return (
            remove_repeated_bytes(df)
            .filter(unchanged | col("kept_text").rlike(WORD_PATTERN))
            .withColumns(
                {
                    "text": when(unchanged, col("text")).otherwise(col("kept_text")),
                    "n_chars": when(unchanged, col("n_chars")).otherwise(
                        length("kept_text")
                    ),
                }
            )
        )

    return apply_preserving_schema(
        docs, ["doc_id", "text", "n_chars"], remove_duplicate_substrings
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return apply_preserving_schema(
        docs,
        ["doc_id", "text"],
        lambda df: find_benchmark_overlap(df, benchmark).filter("NOT contaminated"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return one row per sampled copy.

    The weights 5, 2, 1 are assigned cyclically to the sources in sorted order, nulls last.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return explode_copies(
        mix_sources(docs, weights, share=MIX_SHARE, max_epochs=MAX_EPOCHS)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new ``<output>/<stage name>`` folder."""
    output_dir = storage.resolve_output_folder(spark, sf_dir, output)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
