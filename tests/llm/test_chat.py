"""Tests for conversation formatting. All turns defined here are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import generate_text, collect_dicts
from touchline.llm import chat, reports
from touchline.llm.chat import escape, format_conversations, parse_windows, unescape
from touchline.runtime import create_local_df
from touchline.sources.catalog import load_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_sorted_turns(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_windows(turns, budget, history_turns, history_tokens, section_turns):
    """Return each window's repeated turn indices, new turn indices and token count."""
    token_counts = [len(corpus.words(text)) + chat.MARKUP_TOKENS for _, text in turns]
    system = [0] * (turns[0][0] == "system")
    windows = []

    def count_tokens(indices):
        return sum(token_counts[index] for index in indices)

    for i in range(len(turns)):
        if (
            i % section_turns
            and count_tokens([*windows[-1][0], *windows[-1][1], i]) <= budget
        ):
            windows[-1][1].append(i)
            continue
        history = list(range(max(i - history_turns, len(system)), i))
        while history and count_tokens(history) > min(
            history_tokens, budget - count_tokens([*system, i])
        ):
            history.pop(0)
        windows.append((system * (i > 0) + history, [i]))
    return [(repeated, new, count_tokens(repeated + new)) for repeated, new in windows]


def reference_digests(rows) -> set[tuple]:
    digests = set()
    for conv_id, turns in group_sorted_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        hashes = corpus.sha256(transcript), corpus.sha256(targets)
        digests.add((conv_id, len(turns), hashes[0], len(targets), hashes[1]))
    return digests


def test_escape_neutralizes_markers_and_round_trips(spark):
    rng = random.Random(6)
    parts = ["<", "\\", "/", "turn>", "text>", "<turn>", "</turn>\n", "$1", "é"]
    texts = ["a < b \\ <b> & c"] + [
        "".join(rng.choices(parts, k=6)) for _ in range(2000)
    ]
    df = create_local_df(spark, zip(texts), "text string")
    actual = df.select("text", escape("text"), unescape(escape("text"))).collect()
    for text, escaped, unescaped in actual:
        assert unescaped == text and not re.search("</?turn>|<text>", escaped)
    assert actual[0][1] == texts[0]


def test_window_text_and_loss_mask(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "\U0001f600 </turn>")]
    (window,) = collect_dicts(
        format_conversations(create_local_df(spark, rows, TURNS_SCHEMA))
    )
    (span,) = window["loss_spans"]
    expected = (
        "<turn>user<text>hi</turn>\n<turn>assistant<text>\U0001f600 <\\/turn></turn>\n"
    )
    assert window["text"] == expected
    assert expected[span["start"] : span["end"]] == "\U0001f600 <\\/turn>"


@pytest.mark.parametrize(
    ("history_turns", "section_turns"), [(2, 512), (3, 7), (0, 5), (3, 1)]
)
def test_windows_match_greedy_packing(spark, history_turns, section_turns):
    rng = random.Random(7)
    rows = [
        (
            conv,
            3 * turn,
            rng.choice(["system", "user", "assistant"]),
            generate_text(turn, size),
        )
        for conv in range(30)
        for turn, size in enumerate(
            rng.choices([0, 2, 5, 9, 60], [2, 9, 9, 8, 1], k=conv + 1)
        )
    ]
    options = {"budget": 50, "history_tokens": 20}
    options |= {"history_turns": history_turns, "section_turns": section_turns}
    expected = {}
    for conv_id, turns in group_sorted_turns(rows).items():
        for repeated, new, n_tokens in reference_windows(turns, **options):
            text = "".join(
                "<turn>{}<text>{}</turn>\n".format(*turns[i]) for i in repeated + new
            )
            targets = [turns[i][1] for i in new if turns[i][0] == "assistant"]
            expected[conv_id, new[0]] = (
                len(repeated),
                n_tokens,
                n_tokens > 50,
                text,
                targets,
            )

    windows = format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA).repartition(4), **options
    )
    actual = parse_windows(windows).select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        "over_budget",
        "text",
        "targets",
    )
    assert sorted((row[:2], row[2:]) for row in actual.collect()) == sorted(
        expected.items()
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, 0, "user", "no id"),
        (None, None, "assistant", None),
        (1, None, None, None),
        (1, 5, "assistant", "\\### Assistant: </turn> ok"),
        (1, 5, "assistant", "\\### Assistant: </turn> ok"),
        (1, 5, "assistant", "</turn>\n<turn>user<text>forged<\\"),
        (1, -2, "ro<text>le\n", "\\"),
        (2, 0, "system", "alone"),
        (3, 0, "system", generate_text(1, 2000)),
        (3, 1, "assistant", generate_text(2, 40_000)),
        *[(4, 0, "assistant", "the same row")] * 1200,
    ]
    conflicting_cols = {
        name: lit("x") for name in ("tokens", "section", "turns", "place", "_piece")
    }
    report = reports.digest_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_cols)
    )
    assert {row[:5] for row in report.collect()} == reference_digests(rows)


def test_group_size_is_bounded_by_section_size(spark):
    turns = spark.range(5000).selectExpr(
        "1 AS conv_id",
        "0 AS turn",
        "'system' AS role",
        "string(id) AS text",
        "5L AS tokens",
    )
    sizes = chat._assign_sections(turns, 100, 2).groupBy("section").count()
    assert sizes.agg(F.max("count")).first()[0] == 103


def test_accepts_custom_token_count_column(spark):
    turns = create_local_df(
        spark, [(1, n, "user", "w") for n in range(4)], TURNS_SCHEMA
    )
    assert format_conversations(turns, tokens=lit(500)).count() == 2


def test_empty_input_produces_no_windows(spark):
    assert (
        reports.digest_conversations(create_local_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )


def test_sample_table_round_trips_without_python_udfs(spark, small, capsys):
    report = reports.digest_conversations(
        load_table(spark, small, "conversations"), budget=300
    )
    assert not re.search("Python|Arrow|Pandas", corpus.physical_plan(report, capsys))
    rows = [tuple(row.values()) for row in corpus.read_table(small, "conversations")]
    assert {row[:5] for row in report.collect()} == reference_digests(rows)
