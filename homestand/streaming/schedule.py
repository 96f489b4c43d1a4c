"""Streaming jobs for schedule API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from homestand.functions.outcomes import has_both_scores, home_win_by_score
from homestand.plans.schedule import replace_schedules
from homestand.sinks.keyed_table import KeyedTable
from homestand.sources.schedule_feed import (
    parse_responses,
    rejected_responses,
    schedule_entries,
)
from homestand.streaming.delivery import for_each_batch
from homestand.workspace import materialize

START_KEY = ("game_id", "game_datetime")
# A result arriving more than this many hours after a scheduled start belongs to another start of the same game.
RESULT_WINDOW_HOURS = 48


def maintain_schedules(
    fetches: DataFrame, table: KeyedTable, rejected: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain each league's latest valid, non-empty schedule, and upsert invalid fetches into ``rejected`` by ID."""

    def process_batch(responses: DataFrame, _: int) -> None:
        replace_schedules(table, responses)
        rejected.upsert(rejected_responses(responses))

    return for_each_batch(parse_responses(fetches), process_batch, checkpoint)


def match_starts_with_results(
    fetches: DataFrame, game_logs: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert each scheduled start on arrival, and populate ``result_at`` and ``label`` once its result is available.

    A stream-stream join would need unbounded state or would drop late rows. Instead, results are stored in the
    checkpoint directory, and each batch rejoins only the games for which it contains a start or a result.
    """
    results = KeyedTable(fetches.sparkSession, f"{checkpoint}/results", ["game_id"])
    scheduled = schedule_entries(parse_responses(fetches)).select(*START_KEY)
    completed = game_logs.where(has_both_scores()).select(
        "game_id",
        col("landed_at").alias("result_at"),
        home_win_by_score().alias("label"),
    )
    window_end = col("game_datetime") + expr(f"INTERVAL {RESULT_WINDOW_HOURS} HOURS")
    in_window = col("result_at").between(col("game_datetime"), window_end)

    def process_batch(events: DataFrame, _: int) -> None:
        results.upsert(
            events.select(completed.columns).dropna().dropDuplicates(["game_id"])
        )
        starts = events.select(*START_KEY).dropna()
        if table.exists():
            starts = starts.union(
                table.rows_for(events, ["game_id"]).select(*START_KEY)
            )
        starts = materialize(starts.distinct())
        joined_df = starts.join(results.rows_for(starts), "game_id", "left")
        table.upsert(
            joined_df.withColumns(
                {name: when(in_window, col(name)) for name in ("result_at", "label")}
            )
        )

    return for_each_batch(
        scheduled.unionByName(completed, allowMissingColumns=True),
        process_batch,
        checkpoint,
    )
