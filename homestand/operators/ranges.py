"""Backfill planning: split, merge, size and find inclusive date ranges.

Rows are aggregated to one per league and day before any window function runs, so the number of calendar days
bounds the size of every window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from homestand.functions.outcomes import to_indicator, has_both_scores
from homestand.operators.joins import lookup_join
from homestand.operators.pitches import filter_dated_pitches


def _is_valid_range() -> Column:
    return col("start_date") <= col("end_date")


def split_by_month(ranges: DataFrame) -> DataFrame:
    """Split each range into calendar months, clipped to its bounds. Ranges with null or reversed bounds are dropped."""
    months = sequence(
        trunc("start_date", "month"), col("end_date"), expr("INTERVAL 1 MONTH")
    )
    return (
        ranges.where(_is_valid_range())
        .select("*", posexplode(months).alias("month_index", "month"))
        .select(
            *ranges.columns,
            (col("month_index") + 1).alias("chunk_no"),
            greatest("start_date", "month").alias("chunk_start"),
            least("end_date", last_day("month")).alias("chunk_end"),
        )
    )


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge each league's overlapping and adjacent ranges, so that no day is fetched twice."""
    by_start_date = requests.where(_is_valid_range()).groupBy("league", "start_date")
    longest_ranges = by_start_date.agg(
        F.max("end_date").alias("end_date"), count("*").alias("requests")
    )
    league_window = Window.partitionBy("league").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        league_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_ranges.withColumn(
            "after_gap", to_indicator(datediff("start_date", previous_max_end) > 1)
        )
        .withColumn("stretch", F.sum("after_gap").over(league_window))
        .groupBy("league", "stretch")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            (datediff(F.max("end_date"), F.min("start_date")) + 1).alias("days"),
            F.sum("requests").alias("requests"),
        )
        .drop("stretch")
    )


def _pitch_days(pitches: DataFrame) -> DataFrame:
    daily_counts = pitches.groupBy("league", "game_date").agg(
        count("*").alias("pitch_rows")
    )
    return filter_dated_pitches(daily_counts).withColumnRenamed("game_date", "day")


def count_pitches_in_ranges(requests: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return the pitch row count, game day count, and first and last game day for each requested league and range.

    Running totals are computed for every day that has pitches or is a range boundary. Each request then takes two
    lookups and a subtraction, regardless of its length or how many other requests overlap it.
    """
    boundaries = requests.where(_is_valid_range()).select(
        "league", explode(array("start_date", "end_date")).alias("day")
    )
    by_day = (
        _pitch_days(pitches)
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("league", "day")
    )
    ascending_window = Window.partitionBy("league").orderBy("day")
    descending_window = Window.partitionBy("league").orderBy(desc("day"))
    game_day = when(col("rows") > 0, col("day"))
    running_totals = by_day.agg(
        F.sum(coalesce("pitch_rows", lit(0))).alias("rows")
    ).select(
        "league",
        "day",
        struct(
            "rows",
            F.sum("rows").over(ascending_window).alias("rows_so_far"),
            count(game_day).over(ascending_window).alias("days_so_far"),
            F.max(game_day).over(ascending_window).alias("last_game_day"),
            F.min(game_day).over(descending_window).alias("next_game_day"),
        ).alias("totals"),
    )
    for bound in ("start", "end"):
        join_keys = {
            "league": "league",
            "day": when(_is_valid_range(), col(f"{bound}_date")),
        }
        requests = lookup_join(
            requests, running_totals.withColumnRenamed("totals", bound), join_keys
        )

    row_count = col("end.rows_so_far") - col("start.rows_so_far") + col("start.rows")
    game_day_count = (
        col("end.days_so_far")
        - col("start.days_so_far")
        + to_indicator(col("start.rows") > 0)
    )
    return requests.select(
        "request_id",
        coalesce(row_count, lit(0)).alias("pitch_rows"),
        coalesce(game_day_count, lit(0)).alias("game_days"),
        when(row_count > 0, col("start.next_game_day")).alias("first_day"),
        when(row_count > 0, col("end.last_game_day")).alias("last_day"),
    )


def find_missing_pitch_ranges(game_logs: DataFrame, pitches: DataFrame) -> DataFrame:
    """Find each league's ranges of consecutive game days without pitches. Ranges span rest days but not years."""
    played_games = game_logs.where(has_both_scores() & col("date").isNotNull())
    game_days = played_games.groupBy("league", col("date").alias("day")).agg(
        count_distinct("game_id").alias("games")
    )
    cumulative_covered_days = count("pitch_rows").over(
        Window.partitionBy("league", "year").orderBy("day")
    )
    return (
        game_days.join(_pitch_days(pitches), ["league", "day"], "left")
        .withColumn("year", year("day"))
        .withColumn("stretch", cumulative_covered_days)
        .where(col("pitch_rows").isNull())
        .groupBy("league", "year", "stretch")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("game_days"),
            F.sum("games").alias("games"),
        )
        .drop("year", "stretch")
    )
