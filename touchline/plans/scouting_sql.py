"""Brute-force DuckDB SQL equivalents of the scouting reports."""

from touchline.plans.careers_sql import SCALED_CAREER_VECTORS
from touchline.plans.shared_sql import CAREER_VECTOR, each, strip_whitespace

_POINTS_CTE = f"""points AS MATERIALIZED (
    SELECT player_id, [{each("@", CAREER_VECTOR)}] AS v,
        nullif({strip_whitespace("p.main_position")}, '') AS main_position,
        nullif({strip_whitespace("p.position")}, '') AS detailed_position
    FROM ({SCALED_CAREER_VECTORS}) JOIN player_profiles p USING (player_id))"""

_CENTROID_EXPR = f"[{each('avg(v[@])', range(1, len(CAREER_VECTOR) + 1))}]"

_GROUP_MEMBERS_CTES = f"""{_POINTS_CTE},
groupings AS (SELECT unnest(['main_position', 'position']) AS grouped_by),
members AS (
    SELECT grouped_by, player_id, v,
        if(grouped_by = 'position', detailed_position, main_position) AS team
    FROM points, groupings WHERE team IS NOT NULL)"""

SIMILAR_PLAYERS = f"""
WITH {_POINTS_CTE}
SELECT a.player_id,
    row_number() OVER (PARTITION BY a.player_id
        ORDER BY round(list_distance(a.v, b.v), 10), b.player_id)::INTEGER AS neighbour_rank,
    b.player_id AS neighbour_id, list_distance(a.v, b.v) AS distance
FROM points a JOIN points b ON a.player_id <> b.player_id
QUALIFY neighbour_rank <= 3"""

NEAREST_POSITION_CENTROID = f"""
WITH {_POINTS_CTE},
centres AS (
    SELECT main_position AS nearest_position, {_CENTROID_EXPR} AS centre
    FROM points WHERE main_position IS NOT NULL GROUP BY 1)
SELECT player_id, main_position, nearest_position, list_distance(v, centre) AS distance
FROM points LEFT JOIN centres ON true
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY distance, nearest_position) = 1"""

POSITION_SEPARATION_INDICES = f"""
WITH {_GROUP_MEMBERS_CTES},
centres AS (SELECT grouped_by, team, {_CENTROID_EXPR} AS centre FROM members GROUP BY ALL),
overall AS (SELECT grouped_by, {_CENTROID_EXPR} AS middle FROM members GROUP BY ALL),
teams AS (
    SELECT grouped_by, team, centre, count(*) AS size, avg(list_distance(v, centre)) AS scatter,
        sum(list_distance(v, centre) ** 2) AS inside,
        sum(list_distance(centre, middle) ** 2) AS outside
    FROM members JOIN centres USING (grouped_by, team) JOIN overall USING (grouped_by)
    GROUP BY ALL),
rated AS (
    SELECT *, (
        SELECT max((a.scatter + b.scatter) / list_distance(a.centre, b.centre)) FROM teams b
        WHERE b.grouped_by = a.grouped_by AND b.team <> a.team) AS worst
    FROM teams a)
SELECT grouped_by, coalesce(sum(size), 0)::BIGINT AS n_players, count(team)::INTEGER AS n_groups,
    coalesce(sum(inside), 0) AS within_ss, coalesce(sum(outside), 0) AS between_ss,
    CASE WHEN n_groups > 1 AND within_ss > 0
        THEN between_ss / (n_groups - 1) / (within_ss / (n_players - n_groups)) END
        AS calinski_harabasz,
    CASE WHEN isfinite(avg(worst)) THEN avg(worst) END AS davies_bouldin
FROM groupings LEFT JOIN rated USING (grouped_by) GROUP BY 1"""

POSITION_SILHOUETTE = f"""
WITH {_GROUP_MEMBERS_CTES},
mean_distances AS (
    SELECT grouped_by, p.player_id, p.team = q.team AS own, avg(list_distance(p.v, q.v)) AS d
    FROM members p JOIN members q USING (grouped_by) WHERE p.player_id <> q.player_id
    GROUP BY grouped_by, p.player_id, p.team, q.team),
scores AS (
    SELECT grouped_by, player_id, min(d) FILTER (WHERE own) AS a,
        min(d) FILTER (WHERE NOT own) AS b, (b - a) / nullif(greatest(a, b), 0) AS score
    FROM mean_distances GROUP BY 1, 2)
SELECT grouped_by, count(team) AS n_players, count(DISTINCT team)::INTEGER AS n_groups,
    CASE WHEN n_groups > 1 THEN avg(coalesce(score, 0)) END AS silhouette
FROM groupings LEFT JOIN members USING (grouped_by) LEFT JOIN scores USING (grouped_by, player_id)
GROUP BY 1"""

KNN_CLASSIFY_VECTORS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
        AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
neighbours AS (
    SELECT a.vec_id, b.vec_id AS other_id, b.label AS vote, list_distance(a.v, b.v) AS distance,
        row_number() OVER (PARTITION BY a.vec_id ORDER BY distance, b.vec_id) AS place
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id QUALIFY place <= 3),
winners AS (
    SELECT vec_id, vote AS predicted, count(*)::INTEGER AS votes FROM neighbours GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY votes DESC, min(place)) = 1)
SELECT vec_id, label, predicted, votes, other_id AS nearest_id, distance AS nearest_distance
FROM usable
LEFT JOIN winners USING (vec_id)
LEFT JOIN (FROM neighbours WHERE place = 1) USING (vec_id)"""
