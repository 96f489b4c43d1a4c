"""Historical build pipeline: ingest, merge, rate, features and train. Stages read the persisted upstream outputs."""

import logging
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, substring

from homestand import filesystem
from homestand.functions.outcomes import has_both_scores
from homestand.models.classifier import TreeSettings, fit_model
from homestand.models.inputs import FORM_INPUTS
from homestand.models.store import save_model
from homestand.operators.contact import daily_contact, with_prior_speeds
from homestand.operators.elo import EloRule, rate_games
from homestand.operators.form import with_home_form
from homestand.operators.games import LOG_COLUMNS, join_home_pitches, rateable_games
from homestand.operators.pitches import filter_pitches_by_date_range
from homestand.sinks.versions import get_latest_version, new_version
from homestand.sources.datasets import read_parquet
from homestand.sources.tables import read_table
from homestand.workspace import materialize

log = logging.getLogger(__name__)

# Earliest date with pitch tracking data.
HISTORY_START = date(2015, 4, 5)
# Output partition column for each stage, in execution order.
STAGE_PARTITION_COLUMNS = {
    "ingest": "year",
    "merge": "season",
    "rate": "season",
    "features": "season",
    "train": "season",
}


@dataclass(frozen=True)
class HistoryBuild:
    """Build for one run date. Writes stages to ``<root>/builds/<run_date>``, the model to ``<root>/models/<run_date>``."""

    spark: SparkSession
    data_dir: str
    root: str
    run_date: date
    start: date = HISTORY_START
    rule: EloRule = EloRule()
    settings: TreeSettings = TreeSettings()

    def run(self, last_stage: str = "train") -> dict[str, int]:
        """Run the incomplete stages through ``last_stage`` and return the row count of each stage.

        A stage is complete only once its output is fully written. A failed stage is retried once.
        """
        stages = list(STAGE_PARTITION_COLUMNS)
        row_counts = {}
        for stage in stages[: stages.index(last_stage) + 1]:
            if get_latest_version(self.spark, self._folder(stage)) is None:
                try:
                    self._store(stage)
                except (PySparkException, Py4JJavaError, OSError):
                    log.warning(
                        "The stage %s failed; trying it once more", stage, exc_info=True
                    )
                    self._store(stage)
            row_counts[stage] = self.output(stage).count()
        log.info("Rows per stage: %s", row_counts)
        return row_counts

    def output(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        path = get_latest_version(self.spark, self._folder(stage))
        if path is None:
            raise FileNotFoundError(
                f"The stage {stage} has not finished for {self.run_date}."
            )
        return read_parquet(
            self.spark,
            f"{path}/rows",
            filesystem.read_text(self.spark, f"{path}/schema.ddl"),
        )

    def _folder(self, stage: str) -> str:
        return f"{self.root}/builds/{self.run_date}/{stage}"

    def _store(self, stage: str) -> None:
        df = getattr(self, f"_{stage}")()
        with new_version(self.spark, self._folder(stage)) as path:
            df.write.partitionBy(STAGE_PARTITION_COLUMNS[stage]).parquet(f"{path}/rows")
            filesystem.write_text(self.spark, f"{path}/schema.ddl", df.schema.toDDL())

    def _ingest(self) -> DataFrame:
        pitches = filter_pitches_by_date_range(
            read_table(self.spark, self.data_dir, "pitches"), self.start, self.run_date
        )
        return pitches.withColumn("year", substring("game_date", 1, 4).try_cast("int"))

    def _merge(self) -> DataFrame:
        games = rateable_games(read_table(self.spark, self.data_dir, "game_logs"))
        return join_home_pitches(games, self.output("ingest"))

    def _rate(self) -> DataFrame:
        """Compute Elo ratings, first aggregating to one row per game to avoid rating a game once per pitch."""
        per_game = self.output("merge").groupBy(*LOG_COLUMNS, "label", "run_diff")
        return rate_games(
            materialize(per_game.agg(count("game_pk").alias("home_pitch_rows"))),
            self.rule,
        )

    def _features(self) -> DataFrame:
        return with_prior_speeds(
            with_home_form(self.output("rate")), daily_contact(self.output("ingest"))
        )

    def _train(self) -> DataFrame:
        games = self.output("features")
        model = fit_model(games.where(has_both_scores()), FORM_INPUTS, self.settings)
        save_model(model, f"{self.root}/models/{self.run_date}")
        return model.score(games)
