"""License detection with MinHash LSH over sliding windows, using only built-in Spark functions.

Each template is matched against windows that overlap by half. The stride is at least the template
length, so any occurrence fits entirely in one window. That window's Jaccard similarity with the
template has a known lower bound, which determines the number of bands needed for the requested
false-negative rate. Templates that collide with a window are verified by exact shingle containment.

Windows with too few template shingles to pass verification are pruned before computing signatures.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    log2,
    lower,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.expressions import (
    let,
    row_key,
    min_count_for_fraction,
    shingles,
    words,
)
from touchline.llm.frames import enrich_by_key
from touchline.llm.license_templates import LICENSE_TEMPLATES

# Maximum length of a match relative to its template, allowing for inserted words.
MAX_MATCH_LENGTH_RATIO = 1.25
# Limits on the template data collected to the driver and on the broadcast index.
MAX_TEMPLATE_CHARS = 1_000_000
MAX_INDEX_ROWS = 1_000_000


@dataclass(frozen=True)
class WindowConfig:
    """Settings for the templates matched against windows of ``2 * stride`` shingles."""

    stride: int
    fewest_needed: int
    n_bands: int


def min_lsh_bands(similarity: float, rows_per_band: int, miss_chance: float) -> int:
    """Return the fewest bands with a false-negative rate <= ``miss_chance`` at ``similarity``."""
    return math.ceil(math.log(miss_chance) / math.log1p(-(similarity**rows_per_band)))


def _extract_shingles(text: Column | str, size: int) -> Column:
    return let(
        words(lower(text), r"[\p{L}\p{N}]+"), lambda tokens: shingles(tokens, size)
    )


def _build_template_table(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]],
    shingle: int,
    containment: float,
) -> DataFrame:
    """Build one row per template text.

    Each row has the ``license``, its distinct shingles (``wanted``), the minimum overlap for a
    match (``needed``), and the window ``stride``.
    """
    pairs = [(name, text) for name, texts in templates.items() for text in texts]
    if not 0 < sum(len(text) for _, text in pairs) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    rows = array(
        *(
            struct(lit(template_id), lit(name), _extract_shingles(lit(text), shingle))
            for template_id, (name, text) in enumerate(pairs)
        )
    )
    distinct_shingles = array_distinct("shingles")
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows).alias("template", "license", "shingles"))
        .select(
            "template",
            "license",
            distinct_shingles.alias("wanted"),
            min_count_for_fraction(F.size(distinct_shingles), containment).alias(
                "needed"
            ),
            F.pow(2, ceil(log2(F.size("shingles") * MAX_MATCH_LENGTH_RATIO)))
            .cast("int")
            .alias("stride"),
        )
    )


def _build_window_configs(
    templates: list, rows_per_band: int, miss_chance: float
) -> list[WindowConfig]:
    """Build one config per stride, with enough bands for the least similar valid match."""
    configs = []
    for stride in sorted({template.stride for template in templates}):
        group = [template for template in templates if template.stride == stride]
        min_similarity = min(
            t.needed / (2 * stride + len(t.wanted) - t.needed) for t in group
        )
        n_bands = min_lsh_bands(min_similarity, rows_per_band, miss_chance)
        if n_bands * len(templates) > MAX_INDEX_ROWS:
            raise ValueError(f"{n_bands} bands are too many; use fewer rows per band")
        configs.append(
            WindowConfig(stride, min(template.needed for template in group), n_bands)
        )
    return configs


def _candidate_windows(
    doc_shingles: Column, vocabulary: list[str], configs: list[WindowConfig]
) -> Column:
    """Return the windows ``(stride, start, shingles)`` with enough vocabulary hits to match."""

    def build_windows(hits: Column, config: WindowConfig) -> Column:
        def window_start(position: Column) -> Column:
            return position - position % config.stride

        def can_start_match(position: Column, i: Column) -> Column:
            return (
                get(hits, i + config.fewest_needed - 1)
                < window_start(position) + 2 * config.stride
            )

        return transform(
            array_distinct(transform(F.filter(hits, can_start_match), window_start)),
            lambda start: struct(
                lit(config.stride).alias("stride"),
                start.alias("start"),
                F.slice(doc_shingles, start + 1, 2 * config.stride).alias("shingles"),
            ),
        )

    positions = transform(
        doc_shingles, lambda shingle, i: when(shingle.isin(vocabulary), i)
    )
    return let(
        array_compact(positions),
        lambda hits: concat(*(build_windows(hits, config) for config in configs)),
    )


def _lsh_band_keys(
    shingles_column: str, configs: list[WindowConfig], rows_per_band: int
) -> Column:
    """Return one key per band of the shingles' MinHash signature, for the row's ``stride``."""

    def band_key(hashes: Column, band_id: Column) -> Column:
        def minhash(row: int) -> Column:
            return array_min(
                transform(hashes, lambda h: xxhash64(h, band_id, lit(row)))
            )

        return xxhash64("stride", band_id, *map(minhash, range(rows_per_band)))

    n_bands = coalesce(*(when(col("stride") == c.stride, c.n_bands) for c in configs))
    return let(
        transform(shingles_column, lambda shingle: xxhash64(shingle)),
        lambda hashes: transform(
            sequence(lit(1), n_bands), lambda n: band_key(hashes, n)
        ),
    )


def _summarize_matches(matches: Column) -> Column:
    ranked = transform(coalesce(matches, array()), lambda entry: entry["match"])
    return struct(
        get(ranked, 0)["license"].alias("license"), ranked.alias("license_matches")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    *,
    containment: float = 0.8,
    shingle: int = 3,
    rows_per_band: int = 1,
    miss_chance: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licenses where a window has at least a ``containment`` share of a template's shingles.

    Case, punctuation and line breaks are ignored. Adds ``license_matches``, with each ``license``,
    its best ``containment`` and the zero-based ``position`` of the first matching word. Matches are
    sorted by descending containment; ties go to the longer match, then to the name that sorts
    first. Also adds the name of the top match as ``license``.

    A text without a match, such as a null or empty one, gets an empty array and a null license.
    Rows with the same text get the same result, and ids may be null or duplicated. A window is
    several times larger than its template, and at such low similarities one row per band is
    cheapest.
    """
    if not (0 < containment <= 1 and 0 < miss_chance < 1):
        raise ValueError("need 0 < containment <= 1 and 0 < miss_chance < 1")
    templates_df = _build_template_table(
        docs.sparkSession, templates, shingle, containment
    )
    template_rows = templates_df.collect()
    if too_short := [
        template.license for template in template_rows if not template.wanted
    ]:
        raise ValueError(f"wordings of fewer than {shingle} words: {too_short}")
    configs = _build_window_configs(template_rows, rows_per_band, miss_chance)
    vocabulary = sorted(
        {term for template in template_rows for term in template.wanted}
    )

    key = row_key(id_column, text_column)
    windows = let(
        _extract_shingles("text", shingle),
        lambda doc_shingles: _candidate_windows(doc_shingles, vocabulary, configs),
    )
    template_bands = explode(_lsh_band_keys("wanted", configs, rows_per_band))
    lsh_index = templates_df.select("template", template_bands.alias("band"))
    candidates = (
        docs.select(key.alias("key"), col(text_column).alias("text"))
        .select("key", inline(windows))
        .withColumn("band", explode(_lsh_band_keys("shingles", configs, rows_per_band)))
        .join(broadcast(lsh_index), "band")
        .select("key", "template", "start", "shingles")
        .distinct()
    )

    score = F.size("shared") / F.size("wanted")
    position = col("start") + array_position("shingles", get("shared", 0)) - 1
    ranked_match = struct(
        (-score).alias("by_share"),
        (-F.size("shared")).alias("by_length"),
        struct("license", score.alias("containment"), position.alias("position")).alias(
            "match"
        ),
    )
    matches_df = (
        candidates.join(broadcast(templates_df), "template")
        .withColumn("shared", array_intersect("shingles", "wanted"))
        .filter(F.size("shared") >= col("needed"))
        .groupBy("key", "license")
        .agg(F.min(ranked_match).alias("best"))
        .groupBy("key")
        .agg(sort_array(collect_list("best")))
    )
    return enrich_by_key(docs, key, matches_df, _summarize_matches)
