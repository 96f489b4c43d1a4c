"""Tests for the daily pipeline, the historical rebuild and the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from homestand import cli
from homestand.models.classifier import TreeSettings
from homestand.plans.daily import DailyRunResult, run_daily
from homestand.queries.features import game_features
from homestand.queries.runs import history_rebuild
from homestand.queries.shared_sql import LOGGED_GAMES, PITCH_DAYS, rated
from tests.comparison import assert_matches_sql
from tests.odd_tables import GAME_INFO
from tests.rows import day

RUN_DATE = day("2019-08-15")
SMALL_TREE_SETTINGS = TreeSettings(max_depth=3, n_estimators=3)


def test_daily_run_with_unknown_mode_writes_nothing(spark, odd_dir, folder):
    assert run_daily(spark, odd_dir, "purge", RUN_DATE, folder) == DailyRunResult(
        "invalid", 0
    )
    assert not list(Path(folder).iterdir())


def test_resumed_rebuild_rates_each_game_once_and_trains_predictive_model(
    spark, small_dir
):
    games = history_rebuild(spark, small_dir, settings=SMALL_TREE_SETTINGS)
    reference_sql = f"""
        WITH RECURSIVE {LOGGED_GAMES}, {rated()}, {PITCH_DAYS}
        SELECT game_id, league, season, elo_home, elo_away, (
            SELECT count(*) FROM pitch_days p
            WHERE p.league = g.league AND day = g.date AND batting_team = g.home_team
              AND day BETWEEN '2015-04-05' AND '2019-08-15') AS home_pitch_rows
        FROM rated g"""
    assert_matches_sql(games.drop("win_prob"), small_dir, reference_sql)
    logs = spark.read.parquet(f"{small_dir}/game_logs.parquet").dropna(
        subset=["home_score", "away_score"]
    )
    avg_prob_by_outcome = dict(
        games.join(logs, "game_id")
        .groupBy(expr("home_score > away_score"))
        .avg("win_prob")
        .collect()
    )
    assert avg_prob_by_outcome[True] > avg_prob_by_outcome[False]


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        ("daily ingest --run-date 2019-08-15", {"status": "ok", "rows_stored": 3}),
        (
            "history --run-date 2019-08-15 --start 2019-08-01 --last-stage ingest",
            {"ingest": 3},
        ),
        ("backfill --end 2018-12-31", {"2015": 1}),
        ("park-factors --years 2014 2014", {"rows": 1}),
        ("merge", {"rows": 20}),
        ("ratings --k 10 --hfa -100", {"rows": 14}),
        ("season-features", {"rows": 14}),
        ("game-features", {"rows": 11}),
        ("update-features", {"rows": len(GAME_INFO)}),
        ("merge --csv-files", {"rows": 0}),
    ],
)
def test_cli_runs_job_and_prints_result(
    spark, odd_dir, folder, capsys, arguments, printed
):
    cli.main([*arguments.split(), "--data-dir", odd_dir, "--root", folder])
    assert json.loads(capsys.readouterr().out) == printed


def test_cli_rejects_unknown_mode(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily", "purge", "--data-dir", "in", "--root", "out"])
    assert "invalid choice" in capsys.readouterr().err
