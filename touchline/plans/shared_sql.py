"""DuckDB SQL expressions shared by the queries of several jobs."""

from collections.abc import Iterable

# Duplicated from the jobs on purpose, so that tests catch an incorrect column list in a job.
PERFORMANCE_MEASURES = tuple(
    """nb_in_group nb_on_pitch goals assists own_goals yellow_cards second_yellow_cards
    direct_red_cards penalty_goals minutes_played goals_conceded clean_sheets""".split()
)
INJURY_MEASURES = ("days_missed", "games_missed")
CAREER_VECTOR = tuple(
    f"{name}_total"
    for name in """nb_on_pitch minutes_played goals assists penalty_goals clean_sheets
    goals_conceded yellow_cards national_matches national_goals""".split()
)

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def collapse_whitespace(expr: str) -> str:
    """Return SQL that collapses runs of whitespace to one space and trims the result."""
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(expr: str) -> str:
    """Return SQL that extracts a number from a string, or null if it cannot be parsed."""
    cleaned = f"regexp_replace({expr}, '[^0-9.+-]', '', 'g')"
    return f"CASE WHEN regexp_full_match({cleaned}, '{DECIMAL_PATTERN}') THEN try_cast({cleaned} AS DOUBLE) END"


def day(expr: str) -> str:
    """Return SQL that parses an ISO date string, or null if it is invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} > '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def transfer_season(date_expr: str) -> str:
    """Return SQL that derives the transfer season from a date."""
    return f"(year({date_expr}) + (month({date_expr}) <> 1)::INTEGER)::INTEGER"


def parse_season_label(expr: str) -> str:
    """Return SQL that parses a season label into its end year, or null if it is invalid."""
    return f"(2000 + try_cast(regexp_extract({expr}, '[0-9][0-9][/-]([0-9][0-9])', 1) AS INTEGER))"


def value(column: str) -> str:
    """Return SQL that casts a column to DOUBLE and replaces NaN with null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def total(column: str, condition: str = "true") -> str:
    """Return SQL that sums the non-NaN values matching a condition, defaulting to 0."""
    return f"coalesce(sum({value(column)}) FILTER (WHERE {condition}), 0)"


def build_season_subquery(table: str, first_season: int = 0) -> str:
    """Build a subquery that adds ``season_year`` and keeps seasons ``first_season`` to 2026."""
    return f"""(SELECT *, {parse_season_label("season_name")} AS season_year FROM {table}
        WHERE season_year BETWEEN {first_season} AND 2026)"""


DATED_TRANSFERS = f"""(
    SELECT *, {transfer_season("transfer_date")} AS season_id
    FROM (SELECT * REPLACE ({day("transfer_date")} AS transfer_date) FROM transfer_history)
    WHERE transfer_date IS NOT NULL)"""
