"""Names and declared schemas of the raw football tables."""

PROFILES = "player_profiles"
PERFORMANCES = "player_performances"
TRANSFERS = "transfer_history"
NATIONAL = "player_national_performances"
INJURIES = "player_injuries"
TEAMMATES = "player_teammates_played_with"
VALUATIONS = "player_market_value"
LATEST_VALUES = "player_latest_market_value"
TEAMS = "team_details"
TEAM_SEASONS = "team_competitions_seasons"
TEAM_CHILDREN = "team_children"

SCHEMAS = {
    PROFILES: """
        player_id bigint, player_slug string, player_name string, player_image_url string,
        date_of_birth string, country_of_birth string, citizenship string, height string,
        is_eu boolean, position string, main_position string, foot string,
        current_club_id bigint, on_loan_from_club_id bigint, player_agent_id bigint,
        player_agent_name string, release_clause double, outfitter string,
        contract_option string, contract_there_expires string, second_club_name string,
        fourth_club_url string, date_of_death string""",
    PERFORMANCES: """
        player_id bigint, season_name string, competition_id bigint, competition_name string,
        team_id bigint, team_name string, nb_in_group double, nb_on_pitch double, goals double,
        assists double, own_goals double, yellow_cards double, second_yellow_cards double,
        direct_red_cards double, penalty_goals double, minutes_played double,
        goals_conceded double, clean_sheets double""",
    TRANSFERS: """
        player_id bigint, season_name string, transfer_date string, from_team_id bigint,
        to_team_id bigint, transfer_type string, value_at_transfer double, transfer_fee string""",
    NATIONAL: """
        player_id bigint, team_id bigint, matches bigint, goals bigint""",
    INJURIES: """
        player_id bigint, season_name string, injury_reason string, from_date string,
        end_date string, days_missed double, games_missed double""",
    TEAMMATES: """
        player_id bigint, teammate_player_id bigint, minutes_played_with double""",
    VALUATIONS: """
        player_id bigint, valuation_date string, market_value double, recorded_at timestamp_ntz""",
    LATEST_VALUES: """
        player_id bigint, valuation_date string, market_value double, recorded_at timestamp_ntz""",
    TEAMS: """
        club_id bigint, club_name string, town string, country_name string, season_year bigint,
        competition_id bigint, competition_name string, logo_url string""",
    TEAM_SEASONS: """
        club_id bigint, season_year bigint, competition_id bigint, competition_name string,
        season_rank string, season_points double""",
    TEAM_CHILDREN: """
        parent_team_id bigint, child_team_id bigint, child_team_name string""",
}

TABLE_NAMES = tuple(SCHEMAS)

# Additive measures that are summed per player, in feature table column order.
PERFORMANCE_MEASURES = (
    "nb_in_group",
    "nb_on_pitch",
    "goals",
    "assists",
    "own_goals",
    "yellow_cards",
    "second_yellow_cards",
    "direct_red_cards",
    "penalty_goals",
    "minutes_played",
    "goals_conceded",
    "clean_sheets",
)
INJURY_MEASURES = ("days_missed", "games_missed")
NATIONAL_MEASURES = ("matches", "goals")
