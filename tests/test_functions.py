"""Test column expressions on edge cases and malformed text. All inputs are synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, reverse

from tests.support import create_points_df, column, pairwise_distances
from touchline.functions import draws, parsing, seasons, sql_text, text, vectors
from touchline.runtime import create_local_df


def assert_function_output(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    input_df = create_local_df(spark, zip(expected), f"x {input_type}")
    assert dict(input_df.select("x", function(col("x"))).collect()) == expected


def test_collapse_and_strip_use_same_whitespace_characters(spark):
    padded = f"{text.WHITE_SPACE}a{text.WHITE_SPACE}b{text.WHITE_SPACE}"
    zero_width = "a\N{ZERO WIDTH SPACE}"
    assert_function_output(
        spark,
        text.collapse_whitespace,
        {padded: "a b", " ": "", zero_width: zero_width, None: None},
    )
    assert_function_output(
        spark,
        text.stripped_or_null,
        {padded: f"a{text.WHITE_SPACE}b", "\t": None, None: None},
    )


def test_split_items_splits_on_double_space_only(spark):
    expected = {
        "B  A  B  Costa Rica": ["A", "B", "Costa Rica"],
        "B   a    B\t": ["B", "a"],
        "  ": [],
        None: None,
    }
    assert_function_output(spark, lambda field: text.split_items(field, "  "), expected)


def test_parse_number_strips_non_numeric_characters(spark):
    valid = {
        "€1,200.50": 1200.5,
        "1.5m": 1.5,
        "1e5": 15,
        "24/25": 2425,
        "12.": 12,
        "-.5": -0.5,
    }
    invalid = dict.fromkeys(
        ["1.2.3", "-", ".", "24-25", "free", "", "+-1", "NaN", None]
    )
    assert_function_output(spark, parsing.parse_number, valid | invalid)


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    invalid = [
        "2023-02-29",
        "2024-2-1",
        " 2024-02-01",
        "2024-02-01\n",
        "0000-01-01",
        "2024",
        None,
    ]
    assert_function_output(spark, parsing.parse_day, valid | dict.fromkeys(invalid))


def test_season_label_parsing(spark):
    labels = {
        "24/25": 2025,
        " 24-25 ": 2025,
        "99/00": 2000,
        "98/99": 2099,
        "2023/2024": 2020,
    }
    assert_function_output(
        spark,
        seasons.season_of_label,
        labels | dict.fromkeys(["2024", "4/5", "", None]),
    )


def test_transfer_season_ends_in_january_and_playing_season_in_june(spark):
    transfer_seasons = {
        date(2024, 1, 31): 2024,
        date(2024, 2, 1): 2025,
        date(2024, 12, 31): 2025,
    }
    assert_function_output(spark, seasons.season_of_day, transfer_seasons, "date")
    playing_seasons = {date(2024, 6, 30): 2024, date(2024, 7, 1): 2025}
    assert_function_output(
        spark, lambda day: seasons.season_of_day(day, 6), playing_seasons, "date"
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    dates = [date(2000, 2, 1), date(2021, 2, 28), date(2021, 3, 1), date(2024, 2, 29)]
    ages = dict(zip(dates, [-1, 20, 21, 24]))
    assert_function_output(
        spark,
        lambda day: seasons.age_in_years(lit(date(2000, 2, 29)), day),
        ages,
        "date",
    )


def test_seeded_uniform_is_uniform_and_independent_across_salts(spark):
    first, second = (draws.seeded_uniform(1, salt, "id") for salt in ("a", "b"))
    samples = spark.range(20_000).select("id", first, second).toPandas().to_numpy()
    assert (
        np.abs(np.sort(samples[:, 1]) - np.linspace(0, 1, len(samples))).max() < 0.015
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(3)).max() < 0.03


@pytest.mark.parametrize("value", [0.1, -1e-320, 1.7976931348623157e308, float("-inf")])
def test_double_literals_are_exact(spark, value):
    assert spark.sql(f"SELECT 0D -{sql_text.double(value)}").first()[0] == -value


def test_quoted_identifiers_and_string_literals_round_trip(spark):
    special_chars = "it's `a`.b \\n"
    result = spark.sql(
        f"SELECT {sql_text.string(special_chars)} AS {sql_text.quoted(special_chars)}"
    )
    assert column(result, special_chars) == [special_chars]


def test_log_scale_is_finite_for_large_negative_counts(spark):
    expected = {
        0.0: 0.0,
        1e15: pytest.approx(34.538776),
        -1e15: pytest.approx(-34.538776),
    }
    assert_function_output(spark, lambda _: vectors.log_scale("x"), expected, "double")


@pytest.mark.parametrize("width", [3, vectors.MAX_UNROLLED_TERMS + 1])
def test_squared_distances_of_short_and_long_vectors(spark, width):
    matrix, centroids = np.random.default_rng(0).normal(size=(2, 4, width))
    distances_df = create_points_df(spark, matrix).withColumns(
        {
            "fixed": vectors.squared_distances("features", centroids.tolist()),
            "reversed": reverse("features"),
        }
    )
    pair_distances_df = distances_df.select(
        vectors.squared_distance("features", "reversed", width).alias("d")
    )
    assert np.allclose(
        column(distances_df, "fixed"), pairwise_distances(matrix, centroids) ** 2
    )
    assert np.allclose(
        column(pair_distances_df, "d"), np.square(matrix - matrix[:, ::-1]).sum(axis=1)
    )
