"""Data quality checks and profiles that surface records the feature build would drop or miscompute."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    datediff,
    explode,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from homestand.functions.dates import compact_day
from homestand.functions.numbers import finite, plain_number
from homestand.operators.contact import MATCHUP_KEYS, join_matchups, matchup_averages
from homestand.operators.joins import lookup_join
from homestand.operators.parks import with_park_factor
from homestand.operators.pitches import (
    MAX_LANDING_DELAY_DAYS,
    filter_dated_pitches,
    is_late,
    parse_pitch_date,
)
from homestand.sources.tables import PITCH_KEY

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Theta sketches retain 2**SKETCH_BITS hashes: distinct counts are exact below that, and typically within 1% above.
SKETCH_BITS = 14


def validate_games(game_info: DataFrame, park_factors: DataFrame) -> DataFrame:
    """Return one (``game_id``, ``problem``) row for each validation rule that a game fails."""
    parsed_date = compact_day(F.col("date"))
    rules = {
        "bad_date": parsed_date.isNull(),
        "date_mismatch": parsed_date.isNotNull()
        & ~parsed_date.eqNullSafe(F.col("game_date")),
        "missing_team": F.col("hometeam").isNull()
        | F.col("home_team").isNull()
        | F.col("away_team").isNull(),
        "home_mismatch": F.col("hometeam") != F.col("home_team"),
        "no_result": F.col("wteam").isNull(),
        "no_park_factor": F.col("park_factor").isNull(),
    }
    failed_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return (
        with_park_factor(game_info, park_factors)
        .select("game_id", failed_rule.alias("problem"))
        .dropna()
    )


def compute_coverage_by_season(
    game_info: DataFrame, pitches: DataFrame, park_factors: DataFrame
) -> DataFrame:
    """Count dated games per league and season, and how many have a result, pitches, launch speed or park factor."""
    dated_games = game_info.where(F.col("game_date").isNotNull())
    games = with_park_factor(
        join_matchups(dated_games, matchup_averages(pitches)), park_factors
    )
    return games.groupBy("league", year("game_date").alias("season")).agg(
        count("*").alias("games"),
        count("wteam").alias("with_result"),
        count("pitch_rows").alias("with_pitches"),
        count("avg_launch_speed").alias("with_launch_speed"),
        count(finite(F.col("park_factor"))).alias("with_park_factor"),
    )


def count_orphan_pitches(pitches: DataFrame, game_info: DataFrame) -> DataFrame:
    """Count the pitch rows whose date and teams match no game, per ``game_pk`` and ``reason``."""
    pitch_counts = (
        pitches.groupBy("game_pk", *MATCHUP_KEYS)
        .count()
        .withColumn("game_date", parse_pitch_date())
    )
    orphans = join_matchups(
        pitch_counts, game_info.select(*MATCHUP_KEYS).distinct(), "anti"
    )
    games = game_info.select("game_id", struct("game_date").alias("game"))
    reason = (
        when(F.col("game_date").isNull(), "bad_date")
        .when(F.col("game").isNull(), "unknown_game")
        .when(F.col("game.game_date") == F.col("game_date"), "team_mismatch")
        .otherwise("date_mismatch")
    )
    joined = lookup_join(orphans, games, {"game_id": "game_pk"})
    return joined.groupBy("game_pk", reason.alias("reason")).agg(
        F.sum("count").alias("pitch_rows")
    )


def audit_pitch_deliveries(pitches: DataFrame) -> DataFrame:
    """Summarize late and duplicate deliveries, grouped by the league and game date of each pitch's first delivery."""
    deliveries = pitches.groupBy(*PITCH_KEY).agg(
        F.min(struct("landed_at", "league", "game_date")).alias("first"),
        F.max("landed_at").alias("last_landed_at"),
        count("*").alias("rows"),
    )
    delay_days = datediff(F.col("landed_at").cast("date"), "game_date")
    return (
        filter_dated_pitches(deliveries.select("first.*", "last_landed_at", "rows"))
        .groupBy("league", "game_date")
        .agg(
            count("*").alias("pitch_count"),
            count_if(delay_days > MAX_LANDING_DELAY_DAYS).alias("late_pitches"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(F.col("last_landed_at") > F.col("landed_at")).alias(
                "resent_pitches"
            ),
            F.sum(F.col("rows") - 1).alias("extra_rows"),
        )
    )


def compute_load_counts(pitches: DataFrame) -> DataFrame:
    """Count total, undated and late rows per league and load date. Also supports streaming DataFrames."""
    return pitches.groupBy(
        "league", F.col("landed_at").cast("date").alias("load_date")
    ).agg(
        count("*").alias("pitch_rows"),
        count_if(parse_pitch_date().isNull()).alias("undated_rows"),
        count_if(is_late()).alias("late_rows"),
    )


def estimate_distinct_counts_by_season(pitches: DataFrame) -> DataFrame:
    """Return each season's exact row count and approximate distinct counts of pitches, games and players."""
    columns_to_count = {
        "distinct_pitches": xxhash64(*PITCH_KEY),
        "games": F.col("game_pk"),
        "batters": F.col("batter"),
        "pitchers": F.col("pitcher"),
    }
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(col, SKETCH_BITS)).alias(name)
        for name, col in columns_to_count.items()
    ]
    by_season = filter_dated_pitches(pitches).groupBy(year("game_date").alias("season"))
    return by_season.agg(count("*").alias("pitch_rows"), *estimates)


def _approx_quantile_columns(
    column_name: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from a single sketch."""
    percentiles = percentile_approx(
        column_name, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_launch_speed_quantiles(pitches: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of launch speed per season and batting team."""
    measured_pitches = pitches.where(
        F.col("batting_team").isNotNull() & finite(F.col("launch_speed")).isNotNull()
    )
    grouped = filter_dated_pitches(measured_pitches).groupBy(
        year("game_date").alias("season"), "batting_team"
    )
    return grouped.agg(
        count("*").alias("measured"),
        *_approx_quantile_columns("launch_speed", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    )


def profile_numeric_strings(
    game_info: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Count missing or non-numeric strings per season and feature, and summarize the numeric values."""
    dated_games = game_info.where(F.col("game_date").isNotNull()).withColumn(
        "season", year("game_date")
    )
    values = dated_games.unpivot(
        "season", list(feature_columns), "feature", "text"
    ).withColumn("value", plain_number("text"))
    return values.groupBy("season", "feature").agg(
        count("*").alias("games"),
        count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *_approx_quantile_columns("value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
    )
