"""Plan shape: native jobs stay on the JVM, scans read only the columns they need."""

import os

import pytest

from tallyho.plans import auctions, game, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDTF")

NATIVE = [
    game.parse_game_events, game.user_score, game.hourly_team_score, game.spammy_users,
    game.spammy_users_per_window, game.hourly_clean_team_scores, game.user_sessions,
    game.mean_session_duration, game.threshold_crossings, text.word_count, text.extract_words,
    text.windowed_word_count, text.line_metrics,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_run_no_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_game_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(game.team_score(spark, sf_small))
    assert "ReadSchema: struct<value:string>" in plan
    assert "attributes" not in plan and "publish_time" not in plan


def test_global_mean_is_a_scalar_subquery_not_a_join(spark, sf_small):
    plan = _plan(game.spammy_users(spark, sf_small))
    assert "Subquery" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _full_shuffles(df):
    """Shuffles of rows that were not summed up before, in the plan that ran."""
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    return [line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]


def test_crossings_shuffle_the_events_once(spark, sf_small):
    assert len(_full_shuffles(game.threshold_crossings(spark, sf_small))) == 1


def test_only_withdrawal_auctions_use_python(spark, sf_small):
    plan = _plan(auctions.auction_accept_bids(spark, sf_small))
    assert plan.count("MapInPandas") == 1
    assert "Window" in plan
