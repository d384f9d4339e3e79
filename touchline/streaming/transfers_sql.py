"""DuckDB SQL equivalents of the final tables produced by the transfer streaming jobs."""

from touchline.plans.careers_sql import LAST_MOVES
from touchline.plans.flows_sql import LEAGUE_TRANSFERS_CTES
from touchline.plans.shared_sql import DATED_TRANSFERS

STREAM_TRANSFER_INGEST = f"SELECT DISTINCT * FROM {DATED_TRANSFERS}"

STREAM_LEAGUE_FLOWS = f"""
WITH {LEAGUE_TRANSFERS_CTES}
SELECT season_id, from_league, to_league, count(*) AS n, max(transfer_date) AS last_transfer_date
FROM moves GROUP BY ALL"""

STREAM_LAST_MOVES = LAST_MOVES
