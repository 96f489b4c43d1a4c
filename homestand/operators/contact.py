"""Contact quality: launch speed, launch angle and expected wOBA, by game and by team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    year,
)

from homestand.functions.numbers import finite
from homestand.operators.games import SIDES, explode_by_side
from homestand.operators.joins import lookup_join
from homestand.operators.pitches import current_pitches, filter_dated_pitches
from homestand.workspace import materialize

# Maps each average's output column to its source column.
CONTACT_MEASURES = {
    "avg_launch_speed": "launch_speed",
    "avg_launch_angle": "launch_angle",
    "avg_xwoba": "estimated_woba_using_speedangle",
}
# Join keys between pitches and games. Both games of a doubleheader share one matchup.
MATCHUP_KEYS = ("game_date", "home_team", "away_team")
TEAM_DAY_KEYS = ("batting_team", "game_date")


def contact_averages() -> list[Column]:
    """Return aggregate expressions for the three contact averages, each ignoring its own null and non-finite values."""
    return [
        avg(finite(col(measure))).alias(name)
        for name, measure in CONTACT_MEASURES.items()
    ]


def contact_totals(condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for the row count and each measure's sum and count. Unlike averages, these are additive."""
    condition = lit(True) if condition is None else condition
    totals = [count_if(condition).alias("pitch_rows")]
    for measure in CONTACT_MEASURES.values():
        value = when(condition, finite(col(measure)))
        totals += [
            F.sum(value).alias(f"{measure}_sum"),
            count(value).alias(f"{measure}_count"),
        ]
    return totals


def with_averages_from_totals(totals: DataFrame) -> DataFrame:
    """Add the three contact averages to rows aggregated with :func:`contact_totals`."""
    return totals.withColumns(
        {
            name: try_divide(f"{measure}_sum", f"{measure}_count")
            for name, measure in CONTACT_MEASURES.items()
        }
    )


def matchup_averages(pitches: DataFrame) -> DataFrame:
    """Compute the row count and contact averages per matchup, across both teams."""
    return filter_dated_pitches(
        pitches.groupBy(*MATCHUP_KEYS).agg(
            count("*").alias("pitch_rows"), *contact_averages()
        )
    )


def join_matchups(
    games: DataFrame, matchups: DataFrame, how: str = "left"
) -> DataFrame:
    """Join games to matchups on the matchup keys."""
    return lookup_join(games, matchups, MATCHUP_KEYS, how)


def with_contact_averages(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add the three contact averages for each game's matchup. Pitches are aggregated before the join."""
    return join_matchups(games, matchup_averages(pitches).drop("pitch_rows"))


def contact_by_side(game_info: DataFrame, pitches: DataFrame) -> DataFrame:
    """Aggregate home and away batting metrics by game id, using only the latest version of each pitch."""
    measures = {
        "pitches": count("*"),
        "launch_speed": avg(finite(col("launch_speed"))),
        "xwoba": avg(finite(col("estimated_woba_using_speedangle"))),
    }
    by_game_and_team = current_pitches(pitches).groupBy("game_pk", "batting_team")
    totals = by_game_and_team.agg(
        *(value.alias(name) for name, value in measures.items())
    )
    games = game_info
    for side in SIDES:
        renamed = totals.withColumnsRenamed(
            {name: f"{side}_{name}" for name in measures}
        )
        games = lookup_join(
            games, renamed, {"game_pk": "game_id", "batting_team": f"{side}_team"}
        )
    columns = [f"{side}_{name}" for name in measures for side in SIDES]
    return games.select("game_id", *columns).fillna(0, ["home_pitches", "away_pitches"])


def daily_contact(pitches: DataFrame) -> DataFrame:
    """Aggregate pitches into counts and sums per ``batting_team`` and ``game_date``."""
    return filter_dated_pitches(
        pitches.where(col("batting_team").isNotNull())
        .groupBy(*TEAM_DAY_KEYS)
        .agg(*contact_totals())
    )


def contact_to_date(daily_totals: DataFrame) -> DataFrame:
    """Compute each team's year-to-date contact metrics from :func:`daily_contact`, excluding the current day.

    Each window partition has at most 366 rows, regardless of the team's pitch volume.
    """
    team_year_window = Window.partitionBy("batting_team", year("game_date")).orderBy(
        "game_date"
    )

    def sum_prior_days(column: str) -> Column:
        return F.sum(column).over(
            team_year_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    averages = [
        try_divide(
            sum_prior_days(f"{measure}_sum"), sum_prior_days(f"{measure}_count")
        ).alias(name)
        for name, measure in CONTACT_MEASURES.items()
    ]
    return daily_totals.select(
        *TEAM_DAY_KEYS,
        coalesce(sum_prior_days("pitch_rows"), lit(0)).alias("prior_pitches"),
        *averages,
    )


def with_prior_speeds(
    games: DataFrame, daily_totals: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Add ``home_prior_speed`` and ``away_prior_speed``: each team's average launch speed earlier that year.

    ``daily_totals`` comes from :func:`daily_contact`. Adding the game dates to it turns an as-of join into an equi-join.
    """
    game_days = explode_by_side(games).select(
        col("team").alias("batting_team"), col(date_col).alias("game_date")
    )
    all_days = daily_totals.join(
        game_days.dropna().distinct(), list(TEAM_DAY_KEYS), "full"
    )
    speeds = materialize(
        contact_to_date(all_days).select(*TEAM_DAY_KEYS, "avg_launch_speed")
    )
    for side in SIDES:
        side_speeds = speeds.withColumnRenamed(
            "avg_launch_speed", f"{side}_prior_speed"
        )
        games = lookup_join(
            games, side_speeds, {"batting_team": f"{side}_team", "game_date": date_col}
        )
    return games
