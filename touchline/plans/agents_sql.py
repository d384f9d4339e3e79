"""DuckDB reference queries for the agent reports."""

from touchline.plans.shared_sql import collapse_whitespace

_AGENT_CLUB_PAIRS_CTE = f"""pairings AS (
    FROM (
        SELECT {collapse_whitespace("player_agent_name")} AS player_agent_name,
            {collapse_whitespace("club_name")} AS club_name,
            {collapse_whitespace("competition_name")} AS competition_name
        FROM player_profiles JOIN team_details ON current_club_id = club_id)
    WHERE player_agent_name <> '' AND club_name <> '' AND competition_name <> '')"""

_RANKED_PAIRS_CTES = f"""{_AGENT_CLUB_PAIRS_CTE},
ranked AS (
    SELECT player_agent_name, club_name, count(*) AS n,
        row_number() OVER (ORDER BY n DESC, player_agent_name, club_name)::INTEGER AS pair_rank
    FROM pairings GROUP BY 1, 2)"""

_RANKED_PAIRS_PER_LEAGUE_CTES = f"""{_AGENT_CLUB_PAIRS_CTE},
ranked AS (
    SELECT competition_name, player_agent_name, club_name, count(*) AS n,
        row_number() OVER (league ORDER BY n DESC, player_agent_name, club_name)::INTEGER
            AS pair_rank,
        n / sum(n) OVER league AS league_share
    FROM pairings GROUP BY 1, 2, 3
    WINDOW league AS (PARTITION BY competition_name))"""

AGENT_CLUB_TOP_PAIRS = (
    f"WITH {_RANKED_PAIRS_CTES} SELECT * FROM ranked WHERE pair_rank <= 30"
)

AGENT_CLUB_COUNTS = f"""
WITH {_AGENT_CLUB_PAIRS_CTE}
SELECT player_agent_name, club_name, count(*) AS n,
    count(*) FILTER (WHERE competition_name = 'Premier League') AS n_premier_league,
    count(*) FILTER (WHERE competition_name = 'LaLiga') AS n_laliga
FROM pairings GROUP BY 1, 2"""

AGENT_CLUB_TOP_MATRIX = f"""
WITH {_RANKED_PAIRS_CTES},
agents AS (
    SELECT player_agent_name, row_number() OVER (ORDER BY min(pair_rank))::INTEGER AS agent_order
    FROM ranked WHERE pair_rank <= 30 GROUP BY 1),
clubs AS (
    SELECT club_name, row_number() OVER (ORDER BY min(pair_rank))::INTEGER AS club_order
    FROM ranked WHERE pair_rank <= 30 GROUP BY 1)
SELECT player_agent_name, club_name, agent_order, club_order, coalesce(n, 0) AS n
FROM (FROM agents, clubs) LEFT JOIN ranked USING (player_agent_name, club_name)"""

AGENT_CLUB_LEAGUE_MATRICES = f"""
WITH {_RANKED_PAIRS_PER_LEAGUE_CTES},
top AS (FROM ranked WHERE pair_rank <= 30 AND competition_name IN ('Premier League', 'LaLiga'))
SELECT competition_name, player_agent_name, club_name, coalesce(n, 0) AS n
FROM (SELECT DISTINCT competition_name, player_agent_name FROM top)
JOIN (SELECT DISTINCT competition_name, club_name FROM top) USING (competition_name)
LEFT JOIN top USING (competition_name, player_agent_name, club_name)"""

AGENT_CLUB_TOP_PAIRS_PER_LEAGUE = f"""
WITH {_RANKED_PAIRS_PER_LEAGUE_CTES} SELECT * FROM ranked WHERE pair_rank <= 30"""

CLUB_AGENT_CONCENTRATION = f"""
WITH clients AS (
    SELECT current_club_id AS club_id, {collapse_whitespace("player_agent_name")} AS agent, count(*) AS n
    FROM player_profiles
    WHERE agent <> '' AND current_club_id IN (
        SELECT club_id FROM team_details WHERE {collapse_whitespace("competition_name")} <> '')
    GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY n DESC, agent) AS place
    FROM clients)
SELECT club_id, sum(n)::BIGINT AS n_players, count(*) AS n_agents,
    arg_min(agent, place) AS top_agent, max(n) / sum(n) AS top_agent_share,
    sum(n) FILTER (WHERE place <= 3) / sum(n) AS top3_share
FROM ranked GROUP BY 1"""
