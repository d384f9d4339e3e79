"""DuckDB SQL for the transfer flow reports."""

from touchline.plans.shared_sql import (
    DATED_TRANSFERS,
    collapse_whitespace,
    day,
    strip_whitespace,
)

LEAGUE_TRANSFERS_CTES = f"""leagues AS (
    SELECT club_id, {collapse_whitespace("competition_name")} AS league FROM team_details WHERE league <> ''
    QUALIFY row_number() OVER (
        PARTITION BY club_id ORDER BY season_year DESC NULLS LAST, league) = 1),
dated AS (FROM {DATED_TRANSFERS} WHERE season_id <= 2026),
moves AS (
    SELECT dated.*, f.league AS from_league, t.league AS to_league,
        (SELECT max(season_id) FROM dated) - season_id AS seasons_ago
    FROM dated
    JOIN leagues f ON f.club_id = from_team_id
    JOIN leagues t ON t.club_id = to_team_id)"""

LEAGUE_FLOWS = f"""
WITH {LEAGUE_TRANSFERS_CTES}
SELECT horizon, from_league, to_league, count(*) AS n
FROM moves JOIN (SELECT unnest([5, 10, 15]) AS horizon) ON seasons_ago < horizon
GROUP BY ALL"""

TOP_CORRIDORS = f"""
SELECT *, row_number() OVER (span ORDER BY n DESC, from_league, to_league)::INTEGER AS path_rank,
    n / sum(n) OVER span AS share
FROM ({LEAGUE_FLOWS})
WINDOW span AS (PARTITION BY horizon)
QUALIFY path_rank <= 30"""

FLOWS_BY_POSITION = f"""
WITH {LEAGUE_TRANSFERS_CTES}
SELECT coalesce(nullif({strip_whitespace("main_position")}, ''), 'unknown') AS main_position,
    from_league, to_league, count(*) AS n
FROM moves LEFT JOIN player_profiles USING (player_id)
WHERE seasons_ago < 10 GROUP BY 1, 2, 3"""

LEAGUE_POSITION_BALANCE = f"""
WITH paths AS ({FLOWS_BY_POSITION})
SELECT league, main_position, coalesce(sum(stays), 0)::BIGINT AS n_within,
    coalesce(sum(comes), 0)::BIGINT AS n_in, coalesce(sum(goes), 0)::BIGINT AS n_out
FROM (
    SELECT main_position, to_league AS league, n AS stays FROM paths WHERE from_league = to_league
    UNION ALL BY NAME
    SELECT main_position, to_league AS league, n AS comes FROM paths WHERE from_league <> to_league
    UNION ALL BY NAME
    SELECT main_position, from_league AS league, n AS goes FROM paths WHERE league <> to_league)
GROUP BY ALL"""

MIDFIELD_LEAGUE_MATRIX = f"""
WITH paths AS (FROM ({FLOWS_BY_POSITION}) WHERE main_position = 'Midfield'),
axis AS (
    SELECT league, row_number() OVER (ORDER BY sum(n) DESC, league)::INTEGER AS place
    FROM (SELECT unnest([from_league, to_league]) AS league, n FROM paths)
    GROUP BY 1 QUALIFY place <= 30)
SELECT f.league AS from_league, t.league AS to_league, f.place AS from_rank, t.place AS to_rank,
    coalesce(n, 0) AS n
FROM axis f JOIN axis t ON true
LEFT JOIN paths ON paths.from_league = f.league AND paths.to_league = t.league"""

FLOWS_BY_AGE = f"""
WITH {LEAGUE_TRANSFERS_CTES},
aged AS (
    SELECT from_league, to_league, floor((
        strftime(transfer_date, '%Y%m%d')::INTEGER
        - strftime({day("date_of_birth")}, '%Y%m%d')::INTEGER) / 10000) AS years
    FROM moves LEFT JOIN player_profiles USING (player_id) WHERE seasons_ago < 10)
SELECT CASE WHEN years >= 31 THEN '31+' WHEN years >= 26 THEN '26-30' WHEN years >= 21 THEN '21-25'
        WHEN years >= 0 THEN 'under 21' ELSE 'unknown' END AS age_group,
    from_league, to_league, count(*) AS n
FROM aged GROUP BY ALL"""

LEAGUE_FLOWS_AT_THE_TIME = f"""
WITH leagues AS (
    SELECT club_id, season_year, min({collapse_whitespace("competition_name")}) AS league
    FROM team_competitions_seasons WHERE {collapse_whitespace("competition_name")} <> '' GROUP BY ALL),
clubs AS (
    SELECT season_id,
        coalesce((SELECT min(parent_team_id) FROM team_children
            WHERE child_team_id = from_team_id), from_team_id) AS from_club,
        coalesce((SELECT min(parent_team_id) FROM team_children
            WHERE child_team_id = to_team_id), to_team_id) AS to_club
    FROM {DATED_TRANSFERS})
SELECT season_id AS season_year, f.league AS from_league, t.league AS to_league, count(*) AS n,
    count(*) FILTER (WHERE from_club = to_club) AS n_internal
FROM clubs
JOIN leagues f ON f.club_id = from_club AND f.season_year = season_id
JOIN leagues t ON t.club_id = to_club AND t.season_year = season_id
GROUP BY 1, 2, 3"""

CORRIDOR_ASSOCIATION_RULES = f"""
WITH {LEAGUE_TRANSFERS_CTES},
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY from_league, season_id) AS basket,
        to_league AS item
    FROM moves WHERE from_league <> to_league),
antecedents AS (
    SELECT basket, item AS antecedent_1, '' AS antecedent_2 FROM items
    UNION ALL
    SELECT basket, a.item, b.item FROM items a JOIN items b USING (basket) WHERE a.item < b.item),
rules AS (
    SELECT antecedent_1, antecedent_2, item AS consequent, count(*) AS n_baskets
    FROM antecedents JOIN items USING (basket)
    WHERE item NOT IN (antecedent_1, antecedent_2) GROUP BY ALL),
baskets AS (SELECT count(DISTINCT basket) AS n FROM items)
SELECT antecedent_1, antecedent_2, consequent, n_baskets, n_baskets / (FROM baskets) AS support,
    n_baskets / n_given AS confidence, confidence / (n_consequent / (FROM baskets)) AS lift
FROM rules
JOIN (SELECT antecedent_1, antecedent_2, count(*) AS n_given FROM antecedents GROUP BY ALL)
    USING (antecedent_1, antecedent_2)
JOIN (SELECT item AS consequent, count(*) AS n_consequent FROM items GROUP BY ALL)
    USING (consequent)
WHERE support >= 0.002 AND confidence >= 0.3"""
