"""Command-line interface with one subcommand per commonly scheduled job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestand.functions.dates import tomorrow
from homestand.models.inputs import CONDITION_INPUTS
from homestand.models.search import RETRAIN_SPACE, RangeSearch, choose_search
from homestand.operators.elo import EloRule
from homestand.operators.games import is_labelled
from homestand.plans.backtests import walk_forward
from homestand.plans.daily import DEFAULT_PITCH_PREFIX, MODE_HANDLERS, run_daily
from homestand.plans.feature_upkeep import IncrementalFeatureUpdater
from homestand.plans.game_features import build_feature_table, read_feature_table
from homestand.plans.history import HISTORY_START, STAGE_PARTITION_COLUMNS, HistoryBuild
from homestand.plans.park_factors import ingest_park_factors
from homestand.plans.pitch_backfill import backfill_pitches
from homestand.plans.ratings import store_ratings
from homestand.plans.seasons import (
    merge_season_folders,
    merge_seasons,
    store_season_features,
)
from homestand.plans.training import train_with_holdout
from homestand.session import build_session, local_session
from homestand.sinks.reports import read_report
from homestand.sources.pitch_files import read_landed_files
from homestand.sources.tables import read_table, read_tables

Options = argparse.Namespace


def _run_daily(spark: SparkSession, options: Options) -> object:
    """Run one mode of the daily cycle."""
    search = RangeSearch(RETRAIN_SPACE, options.trials, options.seed)
    paths = options.root, options.pitch_prefix, options.model_dir
    return asdict(
        run_daily(
            spark, options.data_dir, options.mode, options.run_date, *paths, search
        )
    )


def _run_history(spark: SparkSession, options: Options) -> object:
    """Rebuild the whole history, resuming after the last finished stage."""
    build = HistoryBuild(
        spark,
        options.data_dir,
        options.root,
        options.run_date,
        options.start,
        _build_elo_rule(options),
    )
    return build.run(options.last_stage)


def _run_backfill(spark: SparkSession, options: Options) -> object:
    """Load landed pitch files into yearly CSV datasets."""
    if options.csv_files:
        files = read_landed_files(spark, options.data_dir)
    else:
        files = read_table(spark, options.data_dir, "pitch_files")
    return backfill_pitches(
        files,
        f"{options.root}/yearly_pitches",
        _reports_path(options),
        options.start,
        options.end,
    )


def _run_park_factors(spark: SparkSession, options: Options) -> object:
    """Scrape park factors from fetched pages into yearly CSV datasets."""
    pages = read_table(spark, options.data_dir, "park_pages")
    return _row_count_summary(
        ingest_park_factors(
            pages,
            f"{options.root}/scraped_factors",
            _reports_path(options),
            *options.years,
        )
    )


def _run_merge(spark: SparkSession, options: Options) -> object:
    """Store the cleaned games with their home side's pitches, by season."""
    outputs = f"{options.root}/merged", _reports_path(options)
    if options.csv_files:
        pitch_dir = options.pitch_dir or f"{options.root}/yearly_pitches"
        return _row_count_summary(
            merge_season_folders(spark, options.data_dir, pitch_dir, *outputs)
        )
    return _row_count_summary(
        merge_seasons(
            *read_tables(spark, options.data_dir, "game_logs", "pitches"), *outputs
        )
    )


def _run_ratings(spark: SparkSession, options: Options) -> object:
    """Store pre-game Elo ratings, by season."""
    logs = read_table(spark, options.data_dir, "game_logs")
    return _row_count_summary(
        store_ratings(logs, f"{options.root}/ratings", _build_elo_rule(options))
    )


def _run_season_features(spark: SparkSession, options: Options) -> object:
    """Store ratings, margins and home form, by season."""
    logs = read_table(spark, options.data_dir, "game_logs")
    return _row_count_summary(
        store_season_features(
            logs, f"{options.root}/season_features", _build_elo_rule(options)
        )
    )


def _run_game_features(spark: SparkSession, options: Options) -> object:
    """Build the labelled feature table that the daily cycle extends and the models train on."""
    inputs = read_tables(
        spark, options.data_dir, "game_info", "pitches", "park_factors"
    )
    return _row_count_summary(
        build_feature_table(
            *inputs, f"{options.root}/game_features", _reports_path(options)
        )
    )


def _run_update_features(spark: SparkSession, options: Options) -> object:
    """Carry the feed rows and backfill files that landed in a range of days into the feature table."""
    updater = IncrementalFeatureUpdater(
        *read_tables(spark, options.data_dir, "game_info", "park_factors"), options.root
    )
    feed, files = read_tables(spark, options.data_dir, "pitches", "pitch_files")
    landed_in_range = (col("landed_at") >= options.start) & (
        col("landed_at") < tomorrow(options.end)
    )
    updater.add_feed(feed.where(landed_in_range))
    updater.add_files(files.where(landed_in_range))
    return _row_count_summary(_read_game_features(spark, options))


def _run_train(spark: SparkSession, options: Options) -> object:
    """Train on a SQL query over the table game_features, and report the accuracy on a random holdout."""
    tables = {"game_features": _read_game_features(spark, options)}
    model_dir = options.model_dir or f"{options.root}/model"
    train_with_holdout(
        spark,
        options.sql,
        tables,
        model_dir,
        _reports_path(options),
        options.test_size,
        options.seed,
    )
    return _collect_records(
        read_report(spark, _reports_path(options), "holdout_accuracy")
    )


def _run_backtest(spark: SparkSession, options: Options) -> object:
    """Backtest season by season on the table game_features."""
    games = _read_game_features(spark, options).where(is_labelled())
    model_dir = f"{options.root}/backtest"
    search = choose_search(options.grid, options.ranges, options.trials, options.seed)
    backtest = walk_forward(
        games, CONDITION_INPUTS, options.model_dir or model_dir, *options.years, search
    )
    return _collect_records(backtest.seasons.orderBy("season"))


def _row_count_summary(df: DataFrame) -> dict[str, int]:
    return {"rows": df.count()}


def _collect_records(summary: DataFrame) -> list[dict]:
    return [row.asDict() for row in summary.collect()]


def _build_elo_rule(options: Options) -> EloRule:
    return EloRule(options.k, options.hfa)


def _reports_path(options: Options) -> str:
    return f"{options.root}/reports"


def _read_game_features(spark: SparkSession, options: Options) -> DataFrame:
    return read_feature_table(spark, f"{options.root}/game_features")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    today = datetime.now(UTC).date()
    argument_specs = {
        "mode": dict(choices=MODE_HANDLERS),
        "--data-dir": dict(required=True, help="folder of the input tables"),
        "--root": dict(required=True, help="folder below which all output is kept"),
        "--cores": dict(
            type=int, help="run on this machine, in a session sized for so many cores"
        ),
        "--model-dir": dict(help="model folder; by default below the root"),
        "--run-date": dict(
            type=date.fromisoformat, default=today, help="by default today in UTC"
        ),
        "--start": dict(
            type=date.fromisoformat, default=HISTORY_START, help="first day of pitches"
        ),
        "--end": dict(
            type=date.fromisoformat, default=today, help="last day of pitches"
        ),
        "--years": dict(type=int, nargs=2, required=True, metavar=("FIRST", "LAST")),
        "--pitch-prefix": dict(
            default=DEFAULT_PITCH_PREFIX,
            help="where below the root daily CSV files land",
        ),
        "--csv-files": dict(
            action="store_true",
            help="read the CSV files below the data folder, not Parquet tables",
        ),
        "--pitch-dir": dict(
            help="with --csv-files, the folder of yearly pitch files; by default the backfill's"
        ),
        "--last-stage": dict(choices=STAGE_PARTITION_COLUMNS, default="train"),
        "--k": dict(
            type=float,
            default=EloRule.k,
            help="the most that one game can move a rating",
        ),
        "--hfa": dict(
            type=float,
            default=EloRule.hfa,
            help="rating points that count against the home side",
        ),
        "--sql": dict(
            required=True,
            help="query for game_id, home_team, away_team, game_date, label and inputs",
        ),
        "--test-size": dict(type=float, default=0.2),
        "--seed": dict(type=int, default=42),
        "--trials": dict(
            type=int, default=50, help="settings that a range search tries"
        ),
        "--grid": dict(action="store_true", help="choose settings from a grid"),
        "--ranges": dict(
            action="store_true",
            help="choose settings by a range search; wins over --grid",
        ),
    }
    parser = argparse.ArgumentParser(
        prog="homestand", description="Baseball data jobs for Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable[[SparkSession, Options], object], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--root", "--cores", *options):
            subparser.add_argument(option, **argument_specs[option])

    add_job(
        "daily",
        _run_daily,
        "mode",
        "--data-dir",
        "--run-date",
        "--pitch-prefix",
        "--model-dir",
        "--trials",
        "--seed",
    )
    add_job(
        "history",
        _run_history,
        "--data-dir",
        "--run-date",
        "--start",
        "--last-stage",
        "--k",
        "--hfa",
    )
    add_job("backfill", _run_backfill, "--data-dir", "--csv-files", "--start", "--end")
    add_job("park-factors", _run_park_factors, "--data-dir", "--years")
    add_job("merge", _run_merge, "--data-dir", "--csv-files", "--pitch-dir")
    add_job("ratings", _run_ratings, "--data-dir", "--k", "--hfa")
    add_job("season-features", _run_season_features, "--data-dir", "--k", "--hfa")
    add_job("game-features", _run_game_features, "--data-dir")
    add_job("update-features", _run_update_features, "--data-dir", "--start", "--end")
    add_job("train", _run_train, "--sql", "--model-dir", "--test-size", "--seed")
    add_job(
        "backtest",
        _run_backtest,
        "--years",
        "--model-dir",
        "--grid",
        "--ranges",
        "--trials",
        "--seed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its result as JSON."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("homestand").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        local_session(options.cores) if options.cores else build_session()
    )
    print(json.dumps(options.job(spark, options)))
