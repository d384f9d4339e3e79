"""DuckDB reference queries for the citizenship reports."""

from touchline.plans.shared_sql import collapse_whitespace, strip_whitespace

_CITIZENSHIP_CTES = f"""countries AS (
    SELECT DISTINCT player_id, {strip_whitespace("item")} AS country
    FROM (SELECT player_id, unnest(string_split(citizenship, '  ')) AS item FROM player_profiles)
    WHERE country <> ''
        AND player_id IN (SELECT player_id FROM player_national_performances WHERE matches > 0)),
holdings AS (
    SELECT player_id, a.country AS country_a, b.country AS country_b
    FROM countries a JOIN countries b USING (player_id) WHERE a.country < b.country),
ranked AS (
    SELECT country_a, country_b, count(*) AS n_players,
        row_number() OVER (ORDER BY n_players DESC, country_a, country_b)::INTEGER AS pair_rank
    FROM holdings GROUP BY 1, 2)"""

_MATRIX_CTES = """axis AS (
    SELECT country, row_number() OVER (ORDER BY country)::INTEGER AS place
    FROM (SELECT country_a AS country FROM shown UNION SELECT country_b FROM shown)),
matrix AS (
    SELECT r.country AS row_country, c.country AS col_country, r.place AS row_order,
        c.place AS col_order, coalesce(n_players, 0) AS n_players
    FROM axis r JOIN axis c ON true
    LEFT JOIN shown
        ON country_a = least(r.country, c.country)
        AND country_b = greatest(r.country, c.country))"""

DUAL_CITIZENSHIP_PAIRS = (
    f"WITH {_CITIZENSHIP_CTES} SELECT * FROM ranked WHERE pair_rank <= 30"
)

DUAL_CITIZENSHIP_MATRIX = f"""
WITH {_CITIZENSHIP_CTES}, shown AS (FROM ranked), {_MATRIX_CTES}
SELECT row_country, col_country, n_players FROM matrix"""

DUAL_CITIZENSHIP_TOP_MATRIX = f"""
WITH {_CITIZENSHIP_CTES}, shown AS (FROM ranked WHERE pair_rank <= 30), {_MATRIX_CTES}
SELECT * FROM matrix"""

DUAL_CITIZEN_TEAM_CHOICE = f"""
WITH {_CITIZENSHIP_CTES},
represents AS (
    SELECT player_id, {strip_whitespace("country_name")} AS country
    FROM player_national_performances JOIN team_details ON team_id = club_id WHERE matches > 0),
choices AS (
    SELECT country_a, country_b,
        EXISTS (FROM represents r WHERE r.player_id = h.player_id AND country = country_a) AS a,
        EXISTS (FROM represents r WHERE r.player_id = h.player_id AND country = country_b) AS b
    FROM holdings h)
SELECT country_a, country_b, count(*) AS n_players,
    count(*) FILTER (WHERE a AND NOT b) AS n_only_a,
    count(*) FILTER (WHERE b AND NOT a) AS n_only_b,
    count(*) FILTER (WHERE a AND b) AS n_both,
    count(*) FILTER (WHERE NOT a AND NOT b) AS n_neither
FROM choices GROUP BY 1, 2"""

NATIONAL_TEAM_APPEARANCES = f"""
SELECT *, lower(team_country) <> lower(country_of_birth) AS born_abroad
FROM (
    SELECT player_id, team_id, nullif({collapse_whitespace("club_name")}, '') AS team_name,
        nullif({collapse_whitespace("country_name")}, '') AS team_country,
        nullif({collapse_whitespace("country_of_birth")}, '') AS country_of_birth, matches, goals
    FROM player_national_performances JOIN team_details ON team_id = club_id
    LEFT JOIN player_profiles USING (player_id))"""
