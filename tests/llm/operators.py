"""Registry of all document operators, each wrapped to take only the documents DataFrame."""

from pyspark.sql import DataFrame

from tests.llm.corpus import generate_text
from touchline.llm.decontamination import find_benchmark_overlap
from touchline.llm.language_id import fit_language_model, identify_languages
from touchline.llm.licenses import scan_licenses
from touchline.llm.mixing import mix_sources, assign_cyclic_weights
from touchline.llm.near_dedup import group_near_duplicates
from touchline.llm.quality_classifier import fit_quality_model, score_quality
from touchline.llm.quality_rules import apply_quality_rules
from touchline.llm.substring_dedup import remove_repeated_windows
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.runtime import create_local_df

# Input rows that produce a non-trivial result for every operator.
ROWS = [
    (
        n,
        f"{generate_text(n % 5, 70)} {'All rights reserved' * (n % 2)}",
        "ab"[n % 5 % 2],
        "xyz"[n % 3],
        0,
    )
    for n in range(12)
]


def _decontaminate(docs: DataFrame) -> DataFrame:
    benchmark = create_local_df(
        docs.sparkSession, [(1, generate_text(1, 12))], "item_id int, text string"
    )
    return find_benchmark_overlap(docs, benchmark)


def _classify(docs: DataFrame) -> DataFrame:
    labels = docs.sparkSession.range(9).selectExpr(
        "id AS doc_id", "id % 2 AS quality", "1 AS x"
    )
    return score_quality(docs, fit_quality_model(docs, labels))


OPERATORS = {
    "licenses": scan_licenses,
    "decontamination": _decontaminate,
    "quality_rules": apply_quality_rules,
    "suffix_dedup": remove_repeated_bytes,
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs, [3, 1])),
    "substring_dedup": remove_repeated_windows,
    "quality_classifier": _classify,
    "language_id": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "near_dedup": group_near_duplicates,
}
