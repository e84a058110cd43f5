"""Batch game jobs over the data folders, checked against expected-result SQL."""

import os

import pytest

from tallyho.plans import game, game_sql
from tests.helpers import assert_same_bag

CASES = [
    (game.parse_game_events, game_sql.PARSED_GAME_EVENTS_SQL),
    (game.parse_error_counts, game_sql.PARSE_COUNTS_SQL),
    (game.user_score, game_sql.USER_TOTALS_SQL),
    (game.team_score, game_sql.TEAM_TOTALS_SQL),
    (game.hourly_team_score, game_sql.HOURLY_TEAM_TOTALS_SQL),
    (game.hourly_team_score_in_range, game_sql.HOURLY_TEAM_TOTALS_IN_RANGE_SQL),
    (game.spammy_users, game_sql.SPAMMY_USERS_SQL),
    (game.spammy_users_per_window, game_sql.SPAMMY_USERS_PER_WINDOW_SQL),
    (game.events_without_spammers, game_sql.EVENTS_WITHOUT_SPAMMERS_SQL),
    (game.hourly_clean_team_scores, game_sql.HOURLY_CLEAN_TEAM_TOTALS_SQL),
    (game.flagged_user_counts, game_sql.FLAGGED_USER_COUNTS_SQL),
    (game.league_table, game_sql.LEAGUE_TABLE_SQL),
    (game.user_sessions, game_sql.USER_SESSIONS_SQL),
    (game.mean_session_duration, game_sql.MEAN_SESSION_DURATION_SQL),
    (game.user_session_summary, game_sql.USER_SESSION_SUMMARY_SQL),
    (game.threshold_crossings, game_sql.THRESHOLD_CROSSINGS_SQL),
    (game.threshold_crossings_per_window, game_sql.THRESHOLD_CROSSINGS_PER_WINDOW_SQL),
    (game.player_retention, game_sql.PLAYER_RETENTION_SQL),
    (game.hourly_totals_upkeep, game_sql.HOURLY_TOTALS_UPKEEP_SQL),
    (game.lateness_report, game_sql.LATENESS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} folder")
    n = assert_same_bag(job(spark, tables), tables, sql)
    assert n >= 0


def test_crossings_of_a_low_threshold_per_window(spark, sf_mid):
    sql = game_sql.THRESHOLD_CROSSINGS_PER_WINDOW_SQL
    assert "5000" in sql
    assert assert_same_bag(game.threshold_crossings_per_window(spark, sf_mid, threshold=200), sf_mid, sql.replace("5000", "200")) > 50
