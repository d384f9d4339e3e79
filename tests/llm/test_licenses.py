"""Tests for license notice detection."""

import math
import random
import re

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    collect_dicts,
    windows,
)
from touchline.llm import reports
from touchline.llm.license_templates import LICENSE_TEMPLATES
from touchline.llm.licenses import min_lsh_bands, scan_licenses


def shingles(text: str | None) -> list[tuple]:
    return windows(re.findall(r"[^\W_]+", (text or "").lower()), 3)


def brute_force_license_scores(
    text: str | None, templates=LICENSE_TEMPLATES
) -> dict[str, float]:
    """Return the highest containment per matched license, over all templates and windows."""
    doc_shingles, scores = shingles(text), {}
    for name, variants in templates.items():
        for template_shingles in map(shingles, variants):
            stride = 2 ** math.ceil(math.log2(1.25 * len(template_shingles)))
            distinct = set(template_shingles)
            for start in range(0, len(doc_shingles), stride):
                containment = len(
                    distinct & set(doc_shingles[start : start + 2 * stride])
                ) / len(distinct)
                if containment >= 0.8:
                    scores[name] = max(containment, scores.get(name, 0))
    return scores


def assert_matches_brute_force(spark, rows, templates=LICENSE_TEMPLATES, **options):
    actual = collect_dicts(scan_licenses(documents(spark, rows), templates, **options))
    assert len(actual) == len(rows)
    for row in actual:
        scores = {
            match["license"]: match["containment"] for match in row["license_matches"]
        }
        assert scores == brute_force_license_scores(row["text"], templates)
    return {row["doc_id"]: row for row in actual}


def test_detects_every_template_at_any_position(spark):
    cases = [
        (name, template)
        for name, variants in LICENSE_TEMPLATES.items()
        for template in variants
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n)}\n# {template.upper().replace(' ', '\n# ')}\n{generate_text(99, n % 3)}",
        )
        for n, (_, template) in enumerate(cases)
    ]
    actual = assert_matches_brute_force(spark, rows)
    for n, (name, _) in enumerate(cases):
        assert actual[n]["license"] == name
        assert actual[n]["license_matches"][0] == {
            "license": name,
            "containment": 1,
            "position": n,
        }


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_lsh_retrieves_all_edited_templates_that_pass_verification(
    spark, rows_per_band
):
    rng = random.Random(5)
    templates = {"short": [generate_text(1, 12)], "long": [generate_text(2, 42)]}
    rows = []
    for n in range(40):
        (template,) = templates["short" if n % 2 else "long"]
        edited = replace_words(template, rng.sample(range(42), n % 5))
        rows.append(
            (n, f"{generate_text(100 + n, n)} {edited} {generate_text(200 + n, 40)}")
        )
    actual = assert_matches_brute_force(
        spark, rows, templates, rows_per_band=rows_per_band
    )
    assert {row["license"] for row in actual.values()} == {"short", "long", None}


def test_scattered_shingles_do_not_match(spark):
    text = f" {generate_text(1, 200)} ".join(
        ["GNU General Public License", "Public License, version 3"]
    )
    assert assert_matches_brute_force(spark, [(1, text)])[1]["license"] is None


def test_edge_case_rows_and_tie_breaking(spark):
    duplicate_row = (30, "CC0 1.0 Universal. CC BY 4.0. All rights reserved.")
    rows = [
        *EDGE_CASE_ROWS,
        duplicate_row,
        duplicate_row,
        (31, EDGE_CASE_ROWS[-1][1] + " all rights reserved"),
    ]
    actual = assert_matches_brute_force(spark, rows)
    reserved = "LicenseRef-All-Rights-Reserved"
    ranked = [match["license"] for match in actual[30]["license_matches"]]
    assert ranked == ["CC-BY-4.0", "CC0-1.0", reserved]
    assert (actual[31]["license"], actual[1]["license"]) == (reserved, None)


def test_min_lsh_bands_meets_false_negative_target():
    n_bands = min_lsh_bands(0.2, 2, 1e-6)
    assert (1 - 0.2**2) ** n_bands <= 1e-6 < (1 - 0.2**2) ** (n_bands - 1)


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3"):
        scan_licenses(documents(spark, []), {"tiny": ["two words"]})


def test_report_on_sample_table_uses_no_python_udfs(spark, tiny, capsys):
    report = reports.license_report(spark, tiny)
    assert not re.search(
        "Python|Arrow|Pandas|RDD", corpus.physical_plan(report, capsys)
    )
    rows = corpus.read_table(tiny, "documents")
    expected = {
        row["doc_id"]: set(brute_force_license_scores(row["text"])) for row in rows
    }
    assert {
        r["doc_id"]: set(r["licenses"].split(",")) - {""} for r in collect_dicts(report)
    } == expected
    assert any(expected.values())
