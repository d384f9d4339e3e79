"""Formatting conversations as training windows with loss masks, in built-in functions only.

A turn is written as ``<turn>ROLE<text>TEXT</turn>`` and a line break. Where a role or a text holds
one of these three markers, it gets a backslash after its ``<``, and so does one that already has
backslashes there. Nothing else is changed, and the escape can always be undone.

A conversation is one group of a shuffle unless it is very long. Then its turns are numbered across
tasks and cut into sections, each of which is handed the system turn and the history before it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from touchline.llm.expressions import let, null_to_empty, total, words
from touchline.llm.frames import with_struct_fields
from touchline.operators.ranking import add_row_numbers
from touchline.runtime import broadcast_if_small

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# What the three markers and the role of a turn count as.
MARKUP_TOKENS = 4
SECTION_TURNS = 512

_MARKER_SUFFIX_PATTERN = r"(\\*(?:/?turn|text)>)"


def escape(text: Column | str) -> Column:
    """Make a text safe to stand between the markers."""
    return regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column | str) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<$1")


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text"), col("tokens")]


def _assign_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Add each turn's ``section``, and ``carried`` copies of it for the later ones that show it."""
    lengths = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(lengths.filter(col("count") > section_turns))
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    short = turns.join(long_ids, is_long, "left_anti").withColumns(
        {"section": lit(0), "carried": lit(False), "may_lead": lit(True)}
    )

    def section_of(place: Column) -> Column:
        return floor(place / section_turns)

    place, last = col("place"), col("n_turns") - 1
    is_system = (place == 0) & (col("role") == SYSTEM)
    shown_until = when(is_system, last).otherwise(least(place + history_turns, last))
    long = (
        add_row_numbers(
            turns.join(long_ids, is_long, "left_semi"),
            _turn_order(),
            "place",
            by=["conv_id"],
            size="n_turns",
        )
        .withColumn(
            "section", explode(sequence(section_of(place), section_of(shown_until)))
        )
        .withColumns(
            {"carried": col("section") > section_of(place), "may_lead": place == 0}
        )
    )
    return short.unionByName(long.select(*short.columns))


def _aggregate_sections(sections: DataFrame) -> DataFrame:
    """One row per section, with its rendered ``turns`` and their prefix sums in order."""
    order = Window.partitionBy("conv_id", "section").orderBy(
        desc("carried"), *_turn_order()
    )

    def before(amount: Column) -> Column:
        return (
            F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, 0)) - amount
        )

    header = concat(lit(OPEN), escape("role"), lit(BODY))
    rendered = concat(header, escape("text"), lit(CLOSE))
    places = {
        "index": row_number().over(order) - 1,
        "tokens_before": before(col("tokens")),
        "chars_before": before(length(rendered)),
    }
    turn = struct(
        *places,
        "tokens",
        "carried",
        (col("may_lead") & (col("role") == SYSTEM)).alias("is_system"),
        (col("role") == ASSISTANT).alias("is_target"),
        length(header).alias("header_chars"),
        rendered.alias("rendered"),
    )
    return (
        sections.withColumns(places)
        .groupBy("conv_id", "section")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def _compute_window_spans(
    turns: Column, budget: int, history_turns: int, history_tokens: int
) -> Column:
    """Where each window's new turns begin (``first``), and where its history does (``shown``)."""
    n_system = turns[0]["is_system"].cast("int")
    system_tokens = n_system * turns[0]["tokens"]
    room = budget - system_tokens

    def opened_by(turn: Column) -> Column:
        earliest = greatest(turn["index"] - history_turns, n_system)
        allowance = least(lit(history_tokens), room - turn["tokens"])
        history = F.filter(
            F.slice(turns, earliest + 1, greatest(turn["index"] - earliest, lit(0))),
            lambda earlier: turn["tokens_before"] - earlier["tokens_before"]
            <= allowance,
        )
        oldest = coalesce(get(history, 0), turn)
        return struct(
            turn["index"].alias("first"),
            greatest(oldest["index"], n_system).alias("shown"),
            (greatest(oldest["tokens_before"], system_tokens) + room).alias("limit"),
        )

    def place(spans: Column, turn: Column) -> Column:
        fits = (
            turn["tokens_before"] + turn["tokens"]
            <= try_element_at(spans, lit(-1))["limit"]
        )
        extended = array_append(spans, opened_by(turn))
        return when(fits | turn["carried"], spans).otherwise(extended)

    none = array().cast("array<struct<first: int, shown: int, limit: bigint>>")
    return aggregate(turns, none, place)


def _render_window(
    turns: Column, span: Column, end: Column, section_turns: int
) -> Column:
    """The window that shows the system turn and then the turns from ``span.shown`` to ``end``."""
    system = F.slice(turns, 1, turns[0]["is_system"].cast("int"))
    body = F.slice(turns, span["shown"] + 1, end - span["shown"])
    system_chars = length(array_join(system["rendered"], ""))
    shift = system_chars - get(turns, span["shown"])["chars_before"]

    def text_span(turn: Column) -> Column:
        start = shift + turn["chars_before"]
        return struct(
            (start + turn["header_chars"]).alias("start"),
            (start + length(turn["rendered"]) - len(CLOSE)).alias("end"),
        )

    targets = F.filter(
        body, lambda turn: turn["is_target"] & (turn["index"] >= span["first"])
    )
    n_carried = F.size(F.filter(turns, lambda turn: turn["carried"]))
    return struct(
        (col("section") * section_turns + span["first"] - n_carried).alias(
            "first_turn"
        ),
        (F.size(system) + span["first"] - span["shown"]).alias("n_repeated"),
        total(concat(system, body)["tokens"]).alias("n_tokens"),
        array_join(concat(system, body)["rendered"], "").alias("text"),
        transform(targets, text_span).alias("loss_spans"),
    )


def format_conversations(
    turns: DataFrame,
    *,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    tokens: Column | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Pack turns ``(conv_id, turn, role, text)`` into windows of at most ``budget`` tokens.

    A window takes as many whole turns as fit, up to the next multiple of ``section_turns``. It
    starts with the conversation's opening system turn, if there is one, and repeats the turns
    before its own as far as ``history_turns``, ``history_tokens`` and the budget allow. ``tokens``
    gives the tokens of a row's text, by default its words.

    Returns a row per window: ``conv_id``; ``first_turn``, the place of its first new turn, from 0;
    ``n_repeated``, the turns shown before that; ``n_tokens``; ``text``; ``loss_spans``, half-open
    ranges of code points that cover each assistant text in the one window where it is new; and
    ``over_budget``. A turn that cannot fit is never cut: it gets a window with that flag.

    A null role or text is empty, null turns come last, and null ids form one conversation. Rows
    that tie on ``turn`` all count, in order of role and then text. Other columns are ignored.
    """
    if min(budget, section_turns) < 1 or min(history_turns, history_tokens) < 0:
        raise ValueError(
            "budget and section_turns must be positive, and the history not negative"
        )
    size = F.size(words("text")) if tokens is None else greatest(tokens, lit(0))
    tidy = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (size.cast("long") + MARKUP_TOKENS).alias("tokens"),
    )
    own = col("turns")
    planned = _compute_window_spans(own, budget, history_turns, history_tokens)

    def windows(spans: Column) -> Column:
        def render(span: Column, at: Column) -> Column:
            end = coalesce(get(spans, at + 1)["first"], F.size(own))
            return _render_window(own, span, end, section_turns)

        return transform(spans, render)

    return (
        _aggregate_sections(_assign_sections(tidy, section_turns, history_turns))
        .select("conv_id", inline(let(planned, windows)))
        .withColumn("over_budget", col("n_tokens") > budget)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: add their new ``turns`` (role, text) and the ``targets`` under loss."""

    def parse(rendered: Column) -> Column:
        role = substr(substring_index(rendered, BODY, 1), lit(len(OPEN) + 1))
        text = substring_index(rendered, BODY, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def masked(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(substring("text", start + 1, end - start))

    parts = split("text", CLOSE)
    new = F.filter(parts, lambda part, at: (at >= col("n_repeated")) & (part != ""))
    return with_struct_fields(
        windows,
        struct(
            transform(new, parse).alias("turns"),
            transform("loss_spans", masked).alias("targets"),
        ),
    )
