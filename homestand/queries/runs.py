"""End-to-end pipeline runs: the daily run and the full history rebuild."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import create_small_dataframe
from homestand.models.classifier import TreeSettings
from homestand.plans.daily import run_daily
from homestand.plans.history import HistoryBuild
from homestand.queries.defaults import RUN_DATE
from homestand.queries.models import save_model_as_of
from homestand.workspace import make_unique_folder_path

# The four daily modes in execution order, plus an invalid mode that the entry point must reject.
DAILY_CALLS = ("ingest", "schedule", "features", "predict", "purge")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run the daily pipeline on an empty output root, and return each step's status and stored row count."""
    root = make_unique_folder_path(spark, "daily")
    model_dir = save_model_as_of(spark, data_dir, run_date, settings)
    step_results = [
        {
            "step": step,
            "mode": mode,
            **asdict(
                run_daily(spark, data_dir, mode, run_date, root, model_dir=model_dir)
            ),
        }
        for step, mode in enumerate(DAILY_CALLS, start=1)
    ]
    return create_small_dataframe(
        spark, step_results, "step int, mode string, status string, rows_stored bigint"
    )


def history_rebuild(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Rebuild the history through the rating stage, resume through training, and return every game's forecast."""
    build = HistoryBuild(
        spark,
        data_dir,
        make_unique_folder_path(spark, "history"),
        run_date,
        settings=settings,
    )
    build.run(last_stage="rate")
    build.run()
    return build.output("train").select(
        "game_id",
        "league",
        "season",
        "elo_home",
        "elo_away",
        "home_pitch_rows",
        "win_prob",
    )
