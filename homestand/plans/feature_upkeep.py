"""Propagate backfilled, late and corrected pitches to the feature table used for training and scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from homestand.operators.contact import (
    MATCHUP_KEYS,
    contact_totals,
    with_averages_from_totals,
)
from homestand.operators.pitches import filter_dated_pitches
from homestand.plans.current_pitches import (
    open_current_pitch_table,
    prepare_feed_deliveries,
    prepare_file_deliveries,
    detect_pitch_changes,
)
from homestand.plans.game_features import update_matchups
from homestand.sinks.keyed_table import KeyedTable
from homestand.sources.tables import PITCH_KEY
from homestand.workspace import materialize

# Contact totals are partial aggregates, with one row per matchup and game id.
_CONTACT_TOTALS_KEY = (*MATCHUP_KEYS, "game_pk")


@dataclass(frozen=True)
class IncrementalFeatureUpdater:
    """Keeps the ``current_pitches``, ``contact_totals`` and ``game_features`` tables under ``root`` in sync.

    Pitches are deduplicated to their latest version. The first batch writes all games; later batches recompute
    only games with an added, removed or updated pitch. The pitch table is committed last, so retrying an
    interrupted batch completes it, and replaying a completed batch is a no-op.
    """

    game_info: DataFrame
    park_factors: DataFrame
    root: str

    @property
    def table_dir(self) -> str:
        """The feature table directory."""
        return f"{self.root}/game_features"

    def add_feed(self, pitches: DataFrame) -> None:
        """Ingest rows from the daily feed."""
        self._add(prepare_feed_deliveries(pitches))

    def add_files(self, files: DataFrame) -> None:
        """Ingest records from backfill files."""
        self._add(prepare_file_deliveries(files))

    def _add(self, deliveries: DataFrame) -> None:
        pitch_table = open_current_pitch_table(
            deliveries.sparkSession, f"{self.root}/current_pitches"
        )
        with pitch_table.upserting(
            detect_pitch_changes(pitch_table, deliveries)
        ) as changes:
            self._update_games(pitch_table, changes)

    def _update_games(self, pitch_table: KeyedTable, changes: DataFrame) -> None:
        totals_table = KeyedTable(
            pitch_table.spark, f"{self.root}/contact_totals", _CONTACT_TOTALS_KEY
        )
        existing = (
            pitch_table.rows_for(changes, ["game_pk"])
            if pitch_table.exists()
            else changes.limit(0)
        )
        updated_totals = materialize(_recompute_changed_totals(existing, changes))
        had_totals = totals_table.exists()
        totals_table.upsert(updated_totals)

        sums = [
            F.sum(name).alias(name)
            for name in updated_totals.columns
            if name not in _CONTACT_TOTALS_KEY
        ]
        partial_totals = (
            totals_table.rows_for(updated_totals, MATCHUP_KEYS)
            if had_totals
            else updated_totals
        )
        matchups = with_averages_from_totals(
            partial_totals.groupBy(*MATCHUP_KEYS).agg(*sums)
        )
        update_matchups(
            self.game_info,
            matchups,
            self.park_factors,
            self.table_dir,
            all_games=not pitch_table.exists(),
        )


def _recompute_changed_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute contact totals for the old and new group of each changed pitch. Groups left empty get zeros."""
    changed_keys = changes.select(*PITCH_KEY, lit(True).alias("changed"))
    existing_versions = existing.join(changed_keys, list(PITCH_KEY), "left").withColumn(
        "current", col("changed").isNull()
    )
    versions = existing_versions.unionByName(
        changes.withColumns({"changed": lit(True), "current": lit(True)})
    )
    grouped = versions.dropna(subset=list(MATCHUP_KEYS)).groupBy(*_CONTACT_TOTALS_KEY)
    backfilled_count = count_if(col("current") & (col("source") == "file")).alias(
        "backfilled"
    )
    totals = grouped.agg(
        *contact_totals(col("current")),
        backfilled_count,
        F.max("changed").alias("changed"),
    )
    return filter_dated_pitches(totals.where("changed").drop("changed"))
