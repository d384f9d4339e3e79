"""DuckDB SQL for the transfer prediction baseline metrics."""

from touchline.plans.transfer_features_sql import (
    PREDICTION_TASK_CTES,
    TRANSFER_FEATURES,
)

TRANSFER_BASELINE_SCORES = f"""
WITH {PREDICTION_TASK_CTES},
guesses AS (
    SELECT baseline, transferred = 1 AS moved,
        baseline = 'always' OR baseline = 'moved_before'
            AND player_id IN (SELECT player_id FROM moves JOIN anchors ON season_id = e) AS said
    FROM (SELECT unnest(['never', 'always', 'moved_before']) AS baseline)
    LEFT JOIN ({TRANSFER_FEATURES}) ON true)
SELECT baseline, count(moved) AS n_players,
    count(*) FILTER (WHERE NOT moved AND NOT said) AS tn,
    count(*) FILTER (WHERE NOT moved AND said) AS fp,
    count(*) FILTER (WHERE moved AND NOT said) AS fn,
    count(*) FILTER (WHERE moved AND said) AS tp,
    (tp + tn) / greatest(n_players, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM guesses GROUP BY 1"""
