"""Entry point for the daily pipeline. Each call runs one mode and is safe to rerun.

The output root contains ``pitches/``, ``schedule/``, ``game_features/``, ``predictions/`` and ``reports/``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestand.functions.dates import tomorrow, yesterday
from homestand.models.inputs import CONDITION_INPUTS
from homestand.models.search import RETRAIN_SPACE, RangeSearch, Search
from homestand.operators.features import labelled_features
from homestand.operators.games import is_labelled
from homestand.operators.pitches import filter_pitches_by_date_range
from homestand.operators.splits import filter_games_before
from homestand.plans.daily_pitches import ingest_yesterday, read_pitch_table
from homestand.plans.game_features import add_yesterdays_features, read_feature_table
from homestand.plans.schedule import ingest_schedule, open_schedule_table
from homestand.plans.scoring import FeatureSource, score_tomorrow
from homestand.plans.training import retrain
from homestand.sinks.reports import write_report
from homestand.sources.tables import read_table, read_table_with_extra_columns

DEFAULT_PITCH_PREFIX = "data/statcast"


@dataclass(frozen=True)
class DailyRunResult:
    """``status`` is 'ok' or 'invalid'; ``rows_stored`` counts the day's rows as read back from the mode's output."""

    status: str
    rows_stored: int


@dataclass(frozen=True)
class _DailyJob:
    spark: SparkSession
    data_dir: str
    run_date: date
    root: str
    pitch_prefix: str
    model_dir: str
    search: Search

    def ingest(self) -> DataFrame:
        feed = read_table_with_extra_columns(self.spark, self.data_dir, "pitches")
        table_dir = f"{self.root}/pitches"
        ingest_yesterday(
            feed, f"{self.root}/{self.pitch_prefix}", table_dir, self.run_date
        )
        return read_pitch_table(self.spark, table_dir).where(
            col("game_date") == yesterday(self.run_date).isoformat()
        )

    def schedule(self) -> DataFrame:
        table = open_schedule_table(self.spark, f"{self.root}/schedule")
        ingest_schedule(
            self._input("schedule_fetches"),
            table,
            f"{self.root}/reports",
            self.run_date,
            catch_up=False,
        )
        return table.read().where(col("target_date") == tomorrow(self.run_date))

    def features(self) -> DataFrame:
        pitches = read_pitch_table(self.spark, f"{self.root}/pitches")
        return add_yesterdays_features(
            self._input("game_info"),
            pitches,
            self._input("park_factors"),
            f"{self.root}/game_features",
            self.run_date,
        )

    def predict(self) -> DataFrame:
        entries = open_schedule_table(self.spark, f"{self.root}/schedule").read()
        # Reuse the feature table's logic so that a model trained on any of its columns can be served.
        target_date = tomorrow(self.run_date)
        pitches = filter_pitches_by_date_range(
            read_pitch_table(self.spark, f"{self.root}/pitches"),
            target_date,
            target_date,
        )
        park_factors = self._input("park_factors")
        feature_source = FeatureSource(
            self._input("game_info"),
            lambda games: labelled_features(games, pitches, park_factors).drop("label"),
        )
        return score_tomorrow(
            entries,
            feature_source,
            self.model_dir,
            f"{self.root}/predictions",
            f"{self.root}/reports",
            self.run_date,
        )

    def retrain(self) -> DataFrame:
        labelled_games = read_feature_table(
            self.spark, f"{self.root}/game_features"
        ).where(is_labelled())
        trials = retrain(
            filter_games_before(labelled_games, self.run_date),
            CONDITION_INPUTS,
            self.model_dir,
            self.search,
        )
        write_report(trials, f"{self.root}/reports", "trials")
        return trials

    def _input(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)


MODE_HANDLERS = {
    "ingest": _DailyJob.ingest,
    "schedule": _DailyJob.schedule,
    "features": _DailyJob.features,
    "predict": _DailyJob.predict,
    "retrain": _DailyJob.retrain,
}


def run_daily(
    spark: SparkSession,
    data_dir: str,
    mode: str,
    run_date: date,
    output_root: str,
    pitch_prefix: str = DEFAULT_PITCH_PREFIX,
    model_dir: str | None = None,
    search: Search = RangeSearch(RETRAIN_SPACE),
) -> DailyRunResult:
    """Run one mode for ``run_date``. An unknown mode writes nothing and returns status 'invalid'.

    - ``ingest`` lands yesterday's pitches under ``pitch_prefix`` and loads them into the pitch table.
    - ``schedule`` replaces each league's schedule with tomorrow's, unless its response is empty or invalid.
    - ``features`` writes yesterday's labelled games, with contact averages from the pitch table.
    - ``predict`` scores tomorrow's schedule with the model in ``model_dir``, by default ``<output_root>/model``.
    - ``retrain`` tunes hyperparameters on the feature table and replaces that model.
    """
    if mode not in MODE_HANDLERS:
        return DailyRunResult("invalid", 0)
    job = _DailyJob(
        spark,
        data_dir,
        run_date,
        output_root,
        pitch_prefix,
        model_dir or f"{output_root}/model",
        search,
    )
    return DailyRunResult("ok", MODE_HANDLERS[mode](job).count())
