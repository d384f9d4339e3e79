"""Report jobs, one per operator. Each processes a full table under ``root`` and covers every row.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text). Reports
contain digests instead of full text, which keeps them small and comparable across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from touchline.functions.draws import DEFAULT_SEED
from touchline.llm.chat import format_conversations, parse_windows
from touchline.llm.decontamination import find_benchmark_overlap
from touchline.llm.expressions import words
from touchline.llm.language_id import fit_language_model, identify_languages
from touchline.llm.licenses import scan_licenses
from touchline.llm.mixing import mix_sources, assign_cyclic_weights
from touchline.llm.near_dedup import SimilarityConfig, group_near_duplicates
from touchline.llm.quality_classifier import fit_quality_model, score_quality
from touchline.llm.quality_rules import BASE_RULES, apply_quality_rules
from touchline.llm.substring_dedup import remove_repeated_windows
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.sources.catalog import load_table_repartitioned, load_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0


def _load_documents(spark: SparkSession, root: str) -> DataFrame:
    return load_table_repartitioned(spark, root, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def license_report(
    spark: SparkSession, root: str, *, containment: float = 0.8
) -> DataFrame:
    """Report the licenses detected in each document, best match first."""
    scanned = scan_licenses(_load_documents(spark, root), containment=containment)
    best_match = get("license_matches", 0)
    return scanned.select(
        "doc_id",
        "license",
        best_match["containment"].alias("containment"),
        best_match["position"].alias("position"),
        size("license_matches").alias("n_licenses"),
        array_join("license_matches.license", ",").alias("licenses"),
    )


def contamination_report(
    spark: SparkSession, root: str, *, window: int = 10
) -> DataFrame:
    """Count, per document, the words that overlap the benchmark and the benchmark items matched."""
    docs = _load_documents(spark, root)
    benchmark = load_table(spark, root, "benchmark")
    return find_benchmark_overlap(docs, benchmark, window=window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Apply the default quality rules and report which ones each document fails."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(load_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_bytes_report(
    spark: SparkSession, root: str, *, depth: int = 200
) -> DataFrame:
    """Report the bytes removed per document when all long duplicate byte strings are dropped."""
    return remove_repeated_bytes(_load_documents(spark, root), depth=depth).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix_report(
    spark: SparkSession,
    root: str,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report the number of words sampled from each document. Weights cycle over the sources."""
    docs = _load_documents(spark, root)
    mixed = mix_sources(
        docs,
        assign_cyclic_weights(docs, weights),
        share=share,
        max_epochs=max_epochs,
        seed=seed,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_words_report(
    spark: SparkSession, root: str, *, window: int = 13
) -> DataFrame:
    """Report the words removed per document when passages from earlier documents are dropped."""
    return remove_repeated_windows(_load_documents(spark, root), window=window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", words("kept_text")), 256).alias("kept_sha256"),
    )


def quality_score_report(
    spark: SparkSession, root: str, *, threshold: float = 0.7
) -> DataFrame:
    """Train a quality classifier with a quarter of the labels held out, and score all documents."""
    docs = _load_documents(spark, root)
    held_out = _in_fold(2, 4)
    model = fit_quality_model(docs.filter(~held_out), load_table(spark, root, "labels"))
    return score_quality(docs, model, threshold=threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_report(
    spark: SparkSession, root: str, *, examples_per_language: int = 5000
) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = _load_documents(spark, root)
    held_out = _in_fold(1, 3)
    model = fit_language_model(
        docs.filter(~held_out), examples_per_language=examples_per_language
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def digest_conversations(turns: DataFrame, *, budget: int = 1024) -> DataFrame:
    """Format the turns, parse the windows back, and hash each conversation's turns and targets.

    A digest must be computed over the text in order, so unlike the formatting step, this audit
    collects each whole conversation into a single row.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    window_struct = struct(
        "first_turn",
        array_join(transcript, "").alias("transcript"),
        array_join("targets", "").alias("targets"),
    )
    targets = array_join("parts.targets", "")
    return (
        parse_windows(format_conversations(turns, budget=budget))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(window_struct)).alias("parts"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.transcript", ""), 256).alias("turns_sha256"),
            length(targets).cast("long").alias("loss_chars"),
            sha2(targets, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )


def chat_windows(spark: SparkSession, root: str, *, budget: int = 1024) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return format_conversations(load_table(spark, root, "conversations"), budget=budget)


def near_duplicate_report(
    spark: SparkSession, root: str, *, threshold: float = 0.8
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the representative kept for each group."""
    grouped = group_near_duplicates(
        _load_documents(spark, root), SimilarityConfig(threshold)
    )
    return grouped.select(
        "doc_id",
        col("group_id").alias("class_id"),
        col("group_size").alias("class_size"),
        col("is_representative").alias("kept"),
    )
