"""Streaming jobs for pitch files and pitch records."""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from homestand.frames import run_concurrently
from homestand.operators.contact import (
    MATCHUP_KEYS,
    contact_totals,
    with_averages_from_totals,
)
from homestand.operators.joins import top_n_per_key
from homestand.operators.pitches import filter_dated_pitches
from homestand.operators.quality import compute_load_counts
from homestand.plans.current_pitches import merge_feed
from homestand.plans.game_features import update_matchups
from homestand.sinks.datasets import write_parquet_by
from homestand.sinks.keyed_table import KeyedTable
from homestand.sources.pitch_files import parse_file_records
from homestand.sources.tables import PITCH_COLUMNS, SCHEMAS
from homestand.streaming.delivery import add_to_totals, for_each_batch
from homestand.workspace import materialize

LOAD_LOG_KEY = ("load_date", "league")
FILE_RECORD_SCHEMA = f"file_name string, {SCHEMAS['pitches']}"


def append_file_records(
    files: DataFrame, table_dir: str, checkpoint: str
) -> DataStreamWriter:
    """Append well-formed records from incoming files to a Parquet table, loading each file name exactly once.

    Output is partitioned by batch ID. A state table in the checkpoint directory tracks which batch loaded each file.
    """
    loaded_files = KeyedTable(
        files.sparkSession, f"{checkpoint}/loaded_files", ["file_name"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        names = batch.groupBy("file_name").agg(count("*").alias("copies"))
        if loaded_files.exists():
            names = names.join(
                loaded_files.rows_for(batch).where(col("batch_id") != batch_id),
                "file_name",
                "anti",
            )
        names = materialize(names.withColumn("batch_id", lit(batch_id).cast("long")))

        def write_records() -> None:
            new_files = batch.join(names, "file_name")
            if not names.where(col("copies") > 1).isEmpty():
                new_files = top_n_per_key(new_files, ["file_name"], ["landed_at"])
            records = parse_file_records(
                new_files, PITCH_COLUMNS, keep=["file_name", "landed_at", "batch_id"]
            )
            write_parquet_by(records, table_dir, "batch_id")

        # A retried batch ignores its own state entries, so the two writes can finish in either order.
        run_concurrently(
            files.sparkSession,
            call,
            [write_records, lambda: loaded_files.upsert(names)],
        )

    return for_each_batch(files, process_batch, checkpoint)


def upsert_current_pitches(
    pitches: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Merge the feed into the table of current pitches."""
    return for_each_batch(
        pitches, lambda batch, _: merge_feed(table, batch), checkpoint
    )


def maintain_load_log(
    pitches: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain running counts per load date and league, upserting only those that each batch changes."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        add_to_totals(table, compute_load_counts(batch), batch_id)

    return for_each_batch(pitches, process_batch, checkpoint)


def maintain_game_features(
    pitches: DataFrame,
    game_info: DataFrame,
    park_factors: DataFrame,
    table_dir: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Update game features as pitches arrive, using running totals stored in the checkpoint directory."""
    totals = KeyedTable(
        pitches.sparkSession, f"{checkpoint}/matchup_totals", MATCHUP_KEYS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = filter_dated_pitches(
            batch.dropna(subset=list(MATCHUP_KEYS))
            .groupBy(*MATCHUP_KEYS)
            .agg(*contact_totals())
        )
        matchups = with_averages_from_totals(add_to_totals(totals, deltas, batch_id))
        update_matchups(
            game_info,
            matchups.withColumn("backfilled", lit(0).cast("long")),
            park_factors,
            table_dir,
        )

    return for_each_batch(pitches, process_batch, checkpoint)
