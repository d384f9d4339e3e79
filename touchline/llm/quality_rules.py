"""Rule-based quality filtering, with threshold rules compiled into a single projection.

Requires no shuffle and no UDFs. Each text is tokenised once.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from touchline.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    shingles,
    total,
    words,
)
from touchline.llm.frames import with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les en un du une que pour est par qui dans avec sur pas au
    el y los se del las por con no su una para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule on the metric ``count``, optionally divided by the metric ``per``.

    A text passes if the value is between ``low`` and ``high``, inclusive. The rule is skipped for
    texts with fewer than ``from_words`` words, whose ratios are noisy, and if the divisor is zero.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 0

    def broken_by(self, counts: Column) -> Column:
        """Return whether a text with these counts fails the rule."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


BASE_RULES = (
    QualityRule("too_few_words", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", low=2, high=15),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", high=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.04, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    QualityRule("short_lines", "n_words", "n_lines", low=2, from_words=50),
)


def _count_ascii(text: Column, pattern: str) -> Column:
    return octet_length(text) - octet_length(regexp_replace(text, pattern, ""))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_phrase_words(phrases: Column) -> Column:
    """Count the words covered by duplicate phrases, sorting to make the duplicates adjacent."""

    def find_duplicate_starts(sorted_phrases: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                *(get(sorted_phrases, i + offset)["phrase"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_phrases, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    indexed_phrases = transform(
        phrases,
        lambda phrase, start: struct(phrase.alias("phrase"), start.alias("start")),
    )
    n_words = let(
        let(sort_array(indexed_phrases), find_duplicate_starts), count_covered_words
    )
    return when(_count_duplicates(phrases) > 0, n_words).otherwise(0)


def text_counts(text: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that quality rules can reference.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>`` and in A-Z, respectively.
    - ``n_stop_words``: words whose lowercase form is in ``stop_words``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by five-word phrases that occur more than once in the text.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(tokens: Column, text_lines: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": _count_ascii(text, SYMBOL_PATTERN),
            "n_capitals": _count_ascii(text, "[A-Z]"),
            "n_stop_words": size(
                F.filter(tokens, lambda w: lower(w).isin(sorted(stop_words)))
            ),
            "n_lines": size(text_lines),
            "n_dup_lines": _count_duplicates(text_lines),
            "n_repeat_words": let(
                shingles(tokens, REPEAT_WINDOW), _count_repeated_phrase_words
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return let(
        words(text),
        lambda tokens: let(lines, lambda text_lines: build_counts(tokens, text_lines)),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the :func:`text_counts` columns, the ``failed_rules`` names and a ``kept`` flag.

    Rows are evaluated independently, so duplicate rows get the same result. All counts are zero for
    null or empty text. Bounds are inclusive. The default stop words cover four languages; for other
    languages, pass custom ``stop_words`` or omit that rule.
    """

    def evaluate_rules(counts: Column) -> Column:
        failures = array(*(when(rule.broken_by(counts), rule.name) for rule in rules))
        return let(
            array_compact(failures.cast("array<string>")),
            lambda failed: counts.withField("failed_rules", failed).withField(
                "kept", size(failed) == 0
            ),
        )

    return with_struct_fields(
        docs, let(text_counts(text_column, stop_words), evaluate_rules)
    )
