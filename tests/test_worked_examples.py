"""End-to-end job tests on a small synthetic dataset with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from math import sqrt

import pytest

from tests.datasets import write_raw_tables
from touchline.cli import all_jobs


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


# Club 1 resolves to East, from its latest row. Club 2 has two leagues in one season; North wins
# the alphabetical tie-break. Club 3 has a duplicate row in West, club 4 has no league, and 8 and 9
# are national teams.
TEAMS = table(
    "club_id club_name competition_name season_year country_name",
    (1, "Ayr", "North", 2020),
    (1, "Ayr", " East ", 2024),
    (2, "Bree", "West", 2024),
    (2, "Bree", "North", 2024),
    (3, "Cove", "West"),
    (3, "Cove", "West"),
    (4, "Dale", " "),
    (8, "Peru  team", None, None, "Peru"),
    (9, "Mali team", None, None, " Mali"),
)
PROFILES = table(
    """player_id current_club_id player_agent_name main_position date_of_birth country_of_birth
    citizenship height foot""",
    (1, 1, "Ann", "Midfield ", "2000-02-29", "PERU", "Peru  Mali", "170 cm", "left"),
    (
        2,
        1,
        " Ann",
        "Attack",
        "1990-07-01",
        "Mali",
        "Mali  Peru  Chad  Mali",
        "180",
        " ",
    ),
    (3, 1, "Bob", None, "soon", "Mali", "Mali Peru", "190", "right"),
    (4, 3, "Bob", "Attack", None, "Chad", "Chad  Mali", None, "right"),
    (5, 4, "Cy"),
)
# The last included season is 2026, so the 5-, 10- and 15-season horizons start in 2022, 2017
# and 2012.
TRANSFERS = table(
    "player_id transfer_date from_team_id to_team_id value_at_transfer transfer_fee",
    (1, "2026-01-31", 1, 2, 1.0, "€2"),
    (1, "2026-02-01", 1, 3, 2.0, "free"),
    (1, "2021-02-28", 1, 2, 2.0, "4"),
    (1, "2021-03-01", 2, 1, 3.0, "6.0m"),
    (2, "2021-01-31", 1, 3),
    (2, "2021-01-31", 1, 3),
    (2, "2024-07-01", 4, 1),
    (7, "2016-02-01", 3, 3),
    (3, "2016-01-31", 3, 1),
    (3, "2011-01-31", 3, 2),
    (3, "2021-07-01", 30, 2),
    (4, "2024-02-30", 1, 2, 6.0, "12"),
)
TABLES = {
    "team_details": TEAMS,
    "player_profiles": PROFILES,
    "transfer_history": TRANSFERS,
    "team_children": table("parent_team_id child_team_id", (3, 30), (2, 30), (2, 30)),
    "team_competitions_seasons": table(
        "club_id season_year competition_name",
        (1, 2022, "Old"),
        (2, 2022, "Second"),
        (2, 2022, "First"),
        (1, 2021, "Old"),
    ),
    "player_performances": table(
        "player_id season_name goals assists",
        (1, "24/25", 0.0, 4.0),
        (1, "24-25", 1.0, float("nan")),
        (1, "21/22", 5.0, 2.0),
        (2, "2023/2024", 10.0, 0.0),
        (2, "26/27", 4.0),
        (3, "2024"),
    ),
    "player_injuries": table("player_id season_name days_missed", (2, "22/23", 7.0)),
    "player_national_performances": table(
        "player_id team_id matches goals",
        (1, 8, 3, 1),
        (2, 8, 1, 0),
        (2, 9, 2, None),
        (3, 99, 1, 0),
        (4, 9, 0, 0),
    ),
    "player_teammates_played_with": table(
        "player_id teammate_player_id",
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 4),
        (4, 7),
        (None, 1),
    ),
    "player_market_value": table(
        "player_id valuation_date market_value recorded_at",
        (1, "2025-06-30", 50.0, datetime(2025, 7, 1)),
        (1, "2025-06-30", 0.0, datetime(2025, 8, 1)),
        (1, "2025-07-01", 99.0),
        (1, "2022-07-01", 20.0),
        (2, "2009-01-01", 5.0),
        (2, "2019-01-01", None),
    ),
    "player_latest_market_value": [],
}

# Test case name -> (job name, job options, selected columns, filter condition, expected rows).
EXAMPLES = {}


def example(
    job: str, columns: str, *rows: tuple, where: str = "true", **options
) -> None:
    EXAMPLES[" ".join([job, *options])] = (
        job,
        options,
        columns.split(),
        where,
        list(rows),
    )


league_flows_example = partial(example, "league_flows", "*")
league_flows_example(
    *[(horizon, "East", "North", 2) for horizon in (5, 10, 15)],
    *[(horizon, "North", "East", 1) for horizon in (5, 10, 15)],
    *[(horizon, "East", "West", 2) for horizon in (10, 15)],
    *[(horizon, "West", "West", 1) for horizon in (10, 15)],
    (15, "West", "East", 1),
)
league_flows_example((1, "East", "West", 1), horizons=(1,), last_season=2027)
example(
    "top_corridors",
    "from_league to_league path_rank share",
    ("East", "North", 1, 2 / 7),
    ("East", "West", 2, 2 / 7),
    ("North", "East", 3, 1 / 7),
    where="horizon = 15",
    n=3,
)
example(
    "flows_by_position",
    "*",
    ("Midfield", "East", "North", 2),
    ("Midfield", "North", "East", 1),
    ("Attack", "East", "West", 2),
    ("unknown", "West", "West", 1),
)
example(
    "league_position_balance",
    "*",
    ("East", "Midfield", 0, 1, 2),
    ("North", "Midfield", 0, 2, 1),
    ("East", "Attack", 0, 0, 2),
    ("West", "Attack", 0, 2, 0),
    ("West", "unknown", 1, 0, 0),
)
example(
    "midfield_league_matrix",
    "*",
    ("East", "East", 1, 1, 0),
    ("East", "North", 1, 2, 2),
    ("North", "East", 2, 1, 1),
    ("North", "North", 2, 2, 0),
)
example(
    "flows_by_age",
    "*",
    ("under 21", "East", "North", 1),
    ("21-25", "North", "East", 1),
    ("21-25", "East", "North", 1),
    ("26-30", "East", "West", 2),
    ("unknown", "West", "West", 1),
)
example(
    "league_flows_at_the_time",
    "*",
    (2022, "Old", "First", 1, 0),
    (2022, "First", "Old", 1, 0),
    (2022, "First", "First", 1, 1),
)
example(
    "season_market_values",
    "*",
    (1, 2022, None, None),
    (1, 2025, date(2025, 6, 30), 0),
    (2, 2020, date(2009, 1, 1), 5),
)
example("agent_club_top_pairs", "*", ("Ann", "Ayr", 4, 1), ("Bob", "Ayr", 2, 2), n=2)
example(
    "agent_club_counts",
    "*",
    ("Ann", "Ayr", 4, 0, 0),
    ("Bob", "Ayr", 2, 0, 0),
    ("Bob", "Cove", 2, 0, 0),
)
example(
    "agent_club_top_matrix",
    "*",
    ("Ann", "Ayr", 1, 1, 4),
    ("Ann", "Cove", 1, 2, 0),
    ("Bob", "Ayr", 2, 1, 2),
    ("Bob", "Cove", 2, 2, 2),
)
example(
    "agent_club_league_matrices", "*", ("West", "Bob", "Cove", 2), leagues=("West",)
)
example(
    "agent_club_top_pairs_per_league",
    "player_agent_name n pair_rank league_share",
    ("Ann", 2, 1, 2 / 3),
    ("Bob", 1, 2, 1 / 3),
    where="competition_name = 'East'",
)
example(
    "club_agent_concentration", "*", (1, 3, 2, "Ann", 2 / 3, 1), (3, 1, 1, "Bob", 1, 1)
)
example(
    "dual_citizenship_pairs",
    "*",
    ("Mali", "Peru", 2, 1),
    ("Chad", "Mali", 1, 2),
    ("Chad", "Peru", 1, 3),
)
example(
    "dual_citizenship_matrix",
    "col_country n_players",
    ("Chad", 1),
    ("Mali", 2),
    ("Peru", 0),
    where="row_country = 'Peru'",
)
example(
    "dual_citizenship_top_matrix",
    "col_country col_order n_players",
    ("Chad", 1, 0),
    ("Mali", 2, 2),
    ("Peru", 3, 0),
    where="row_country = 'Peru'",
    n=2,
)
example(
    "dual_citizen_team_choice",
    "*",
    ("Chad", "Mali", 1, 0, 1, 0, 0),
    ("Chad", "Peru", 1, 0, 1, 0, 0),
    ("Mali", "Peru", 2, 0, 1, 1, 0),
)
example(
    "national_team_appearances",
    "player_id team_name matches goals born_abroad",
    (1, "Peru team", 3, 1, False),
    (2, "Peru team", 1, 0, True),
    (2, "Mali team", 2, None, False),
    (4, "Mali team", 0, 0, True),
)
example(
    "teammate_nationality_matrix",
    "col_country n",
    ("Chad", 1),
    ("Mali", 1),
    ("PERU", 2),
    where="row_country = 'Mali'",
)
example(
    "teammate_top_countries_matrix",
    "col_country n",
    ("Mali", 1),
    ("PERU", 2),
    where="row_country = 'Mali'",
    n=2,
)
example(
    "teammate_cross_country_matrix",
    "col_country n",
    ("Mali", 0),
    ("PERU", 2),
    where="row_country = 'Mali'",
    n=2,
)
example(
    "join_key_audit",
    "*",
    ("player_profiles", "current_club_id", 5, 0, 0, 0, 9, 3),
    ("transfer_history", "from_team_id", 12, 0, 1, 1, 21, 6),
    ("player_teammates_played_with", "teammate_player_id", 6, 0, 1, 1, 5, 2),
    where="column_name IN ('current_club_id', 'from_team_id', 'teammate_player_id')",
)
example(
    "fee_value_correlation",
    "*",
    ("all", 4, 6, 3, 1),
    ("2022", 2, 5, 2.5, 1),
    ("2026", 1, 2, 1, None),
)
example(
    "performance_pair_density",
    "*",
    ("assists", "goals", 0, 9, 1),
    ("assists", "goals", 5, 5, 1),
    ("assists", "goals", 9, 0, 1),
)
example(
    "performance_correlations",
    "n correlation",
    (3, -1),
    where="measure_a = 'goals' AND measure_b = 'assists'",
)
example(
    "category_frequencies",
    "category n share",
    ("(missing)", 2, 0.4),
    ("left", 1, 0.2),
    ("right", 2, 0.4),
    where="variable = 'foot'",
)
example(
    "missing_profile",
    "n_rows n_missing n_blank",
    (5, 1, 1),
    where="column_name = 'foot'",
)
example(
    "numeric_histograms",
    "*",
    ("height", 0, 170, 180, 1),
    ("height", 1, 180, 190, 2),
    where="variable = 'height'",
    bins=2,
)
example(
    "distribution_shape",
    "n mean median skewness",
    (3, 180, 180, 0),
    where="variable = 'height'",
)
example(
    "stream_career_totals",
    "player_id n_rows goals_total assists_total own_goals_total",
    (1, 3, 6, 6, None),
    (2, 1, 10, 0, None),
)
example(
    "stream_last_moves",
    "move_rank transfer_date",
    (1, date(2024, 7, 1)),
    (2, date(2021, 1, 31)),
    (3, date(2021, 1, 31)),
    where="player_id = 2",
)
example(
    "stream_league_flows",
    "season_id to_league n last_transfer_date",
    (2021, "West", 2, date(2021, 1, 31)),
    (2022, "North", 1, date(2021, 2, 28)),
    (2026, "North", 1, date(2026, 1, 31)),
    where="from_league = 'East'",
)

model_tables_example = partial(
    example, "prepare_model_tables", "*", where="table_name = 'transfer_history'"
)
model_tables_example(
    ("prediction", "transfer_history", 12, 1, 2, 9),
    ("tiers", "transfer_history", 12, 1, 1, 10),
)
model_tables_example(
    ("prediction", "transfer_history", 12, 1, 8, 3),
    ("tiers", "transfer_history", 12, 1, 0, 11),
    first_season=2025,
    last_season=2027,
)
example(
    "prepare_transfer_seasons",
    "season_id",
    (2022,),
    (2022,),
    (2026,),
    where="player_id = 1",
)
example(
    "prepare_performance_seasons",
    "season_year goals",
    (2020, 10),
    where="player_id = 2",
)
career_features_example = partial(
    example,
    "career_features",
    "move_1_to_team_id goals_total national_matches_total",
    where="player_id < 3",
)
career_features_example((2, 6, 3), (1, 10, 3))
career_features_example((3, 6, 3), (1, 14, 3), last_season=2027)
example(
    "scaled_career_vectors",
    "player_id national_goals_total",
    (1, sqrt(2)),
    (2, -sqrt(0.5)),
    (3, -sqrt(0.5)),
)
example(
    "scaled_feature_summary",
    "n mean std min max",
    (3, 0, 1.225, -0.707, 1.414),
    where="feature = 'national_goals_total'",
)
example(
    "player_season_totals",
    "season_year goals days_missed",
    (2020, 10, 0),
    (2023, 0, 7),
    where="player_id = 2",
)
features = partial(
    example,
    "transfer_features",
    "player_id goals_3yr goals_6yr days_missed_inj_3yr transferred",
)
features((1, 1, 6, 0, 1), (2, 0, 10, 7, 0), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0))
features(
    (1, 1, 1, 0, 1),
    (2, 0, 0, 0, 0),
    where="player_id < 3",
    first_season=2023,
    last_season=2027,
)
example(
    "transfer_features_by_season",
    "player_id goals_last6 season_2025_goals",
    (1, 6, 1),
    (2, 10, 0),
)
example(
    "minmax_transfer_features", "player_id goals_6yr", (1, 0.6), (2, 1), (3, 0), (4, 0)
)
example(
    "rolling_season_features",
    "target_season goals_3yr goals_6yr transferred",
    *[(season, 5, 5, 0) for season in (2023, 2024, 2025)],
    (2026, 1, 6, 1),
    where="player_id = 1",
)
example("transfer_class_balance", "*", (2026, 2025, 4, 1, 3, 0.25))
example(
    "transfer_baseline_scores",
    "*",
    ("never", 4, 3, 0, 1, 0, 0.75, 0, 0, 0),
    ("always", 4, 0, 3, 0, 1, 0.25, 0.25, 1, 0.4),
    ("moved_before", 4, 2, 1, 1, 0, 0.5, 0, 0, 0),
)
example(
    "score_next_window", "for_season", (2028,), where="player_id = 1", last_season=2027
)
# As in 2026, only player 1 transfers in 2027. Player 2 scores four more goals in 2027.
example("transfer_class_balance", "*", (2027, 2026, 4, 1, 3, 0.25), last_season=2027)
example(
    "stream_career_totals",
    "goals_total",
    (14,),
    where="player_id = 2",
    last_season=2027,
)
example(
    "stream_last_moves",
    "move_rank to_team_id",
    *[(1, 3), (2, 2), (3, 1)],
    where="player_id = 1",
    last_season=2027,
)
example(
    "stream_league_flows",
    "from_league to_league n",
    ("East", "West", 1),
    where="season_id = 2027",
    last_season=2027,
)
example(
    "season_market_values",
    "player_id season_year",
    *[(1, 2025), (2, 2027)],
    first_season=2025,
    last_season=2027,
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield a future per example. The jobs run concurrently, as each alone leaves cores idle."""
    root = write_raw_tables(spark, tmp_path_factory.mktemp("examples"), **TABLES)

    def run_job(job: str, options: dict, columns: list[str], where: str) -> list[tuple]:
        result_df = (
            all_jobs()[job](spark, root, **options).filter(where).select(columns)
        )
        return list(map(tuple, result_df.collect()))

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_job, *case[:-1]) for name, case in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    expected = sorted(EXAMPLES[name][-1])
    assert sorted(outcomes[name].result()) == [pytest.approx(row) for row in expected]


def test_corridor_association_rules_over_four_seasons(spark, tmp_path):
    # East sells to both North and West in two seasons and to North only in two more.
    # The fifth season has only an intra-league transfer.
    sales = [
        (2001, 2),
        (2001, 3),
        (2001, 3),
        (2002, 2),
        (2002, 3),
        (2003, 2),
        (2004, 2),
        (2005, 1),
    ]
    transfers = table(
        "player_id transfer_date from_team_id to_team_id",
        *((1, f"{year}-07-01", 1, to_team_id) for year, to_team_id in sales),
    )
    root = write_raw_tables(
        spark, tmp_path, team_details=TEAMS, transfer_history=transfers
    )
    assert sorted(all_jobs()["corridor_association_rules"](spark, root).collect()) == [
        ("North", "", "West", 2, 0.5, 0.5, 1),
        ("West", "", "North", 2, 0.5, 1, 1),
    ]
