"""DuckDB SQL equivalents of the teammate reports."""

from touchline.plans.shared_sql import strip_whitespace

_TEAMMATE_PAIRS_CTES = f"""births AS (
    SELECT player_id, {strip_whitespace("country_of_birth")} AS country
    FROM player_profiles WHERE country <> ''),
links AS (
    SELECT least(a.country, b.country) AS country_a, greatest(a.country, b.country) AS country_b
    FROM player_teammates_played_with t
    JOIN births a ON a.player_id = t.player_id
    JOIN births b ON b.player_id = t.teammate_player_id)"""

_MATRIX_CTES = """axis AS (
    SELECT country, count(*) AS endpoints,
        row_number() OVER (ORDER BY endpoints DESC, country)::INTEGER AS place
    FROM (SELECT unnest([country_a, country_b]) AS country FROM shown) GROUP BY 1),
matrix AS (
    SELECT r.country AS row_country, c.country AS col_country, r.place AS row_rank,
        c.place AS col_rank, r.endpoints AS row_endpoints, coalesce(n, 0) AS n
    FROM axis r JOIN axis c ON true
    LEFT JOIN (SELECT *, count(*) AS n FROM shown GROUP BY ALL)
        ON country_a = least(r.country, c.country)
        AND country_b = greatest(r.country, c.country))"""

TEAMMATE_NATIONALITY_PAIRS = f"""
WITH {_TEAMMATE_PAIRS_CTES}
SELECT country_a, country_b, country_a || ' | ' || country_b AS pair, count(*) AS n,
    row_number() OVER (ORDER BY n DESC, country_a, country_b)::INTEGER AS pair_rank
FROM links GROUP BY 1, 2"""

TEAMMATE_NATIONALITY_MATRIX = f"""
WITH {_TEAMMATE_PAIRS_CTES}, shown AS (FROM links), {_MATRIX_CTES}
SELECT row_country, col_country, n FROM matrix"""

TEAMMATE_TOP_COUNTRIES_MATRIX = f"""
WITH {_TEAMMATE_PAIRS_CTES}, shown AS (FROM links), {_MATRIX_CTES}
SELECT * FROM matrix WHERE row_rank <= 30 AND col_rank <= 30"""

TEAMMATE_CROSS_COUNTRY_MATRIX = f"""
WITH {_TEAMMATE_PAIRS_CTES}, shown AS (FROM links WHERE country_a <> country_b), {_MATRIX_CTES}
SELECT * FROM matrix WHERE row_rank <= 30 AND col_rank <= 30"""
