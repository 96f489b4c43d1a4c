"""Clean the season logs, label the game table and merge the two sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from homestand.frames import as_column
from homestand.functions.outcomes import (
    home_win_by_score,
    home_win_by_winner,
    run_difference,
)
from homestand.functions.text import empty_to_null, team_code
from homestand.operators.joins import lookup_join, null_safe_key_condition
from homestand.operators.ordering import with_group_positions
from homestand.operators.pitches import replace_nan_with_null
from homestand.operators.sieve import split_by_bloom_filter

SIDES = ("home", "away")
LEAGUE_SEASON_KEYS = ("league", "season")
# The game id breaks ties within a day, so results don't depend on the order of the input rows.
GAME_ORDER = ("date", "game_id")
LOG_COLUMNS = (
    "game_id",
    "league",
    "season",
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
)


def normalise_team_codes(games: DataFrame) -> DataFrame:
    """Strip and upper-case both teams' codes."""
    return games.withColumns(
        {f"{side}_team": team_code(f"{side}_team") for side in SIDES}
    )


def normalise_logs(game_logs: DataFrame) -> DataFrame:
    """Normalise team codes and add the home-win ``label`` and ``run_diff`` to each log row."""
    outcome_cols = {"label": home_win_by_score(), "run_diff": run_difference()}
    return normalise_team_codes(game_logs.select(*LOG_COLUMNS)).withColumns(
        outcome_cols
    )


def clean_games(game_logs: DataFrame) -> DataFrame:
    """Normalise and deduplicate the game logs."""
    return normalise_logs(game_logs).distinct()


def rateable_logs(game_logs: DataFrame) -> DataFrame:
    """Return normalised rows that have both team codes. Deduplication is deferred to the next shuffle."""
    return normalise_logs(game_logs).where(
        (col("home_team") != "") & (col("away_team") != "")
    )


def rateable_games(game_logs: DataFrame) -> DataFrame:
    """Return normalised, deduplicated games that have both team codes."""
    return rateable_logs(game_logs).distinct()


def explode_by_side(
    games: DataFrame, **column_pairs: tuple[Column | str, Column | str]
) -> DataFrame:
    """Explode each game into two rows, adding ``side``, ``team`` and one column for each (home, away) pair."""

    def build_side_struct(index: int, side: str) -> Column:
        fields = {"side": lit(side), "team": f"{side}_team"} | {
            name: pair[index] for name, pair in column_pairs.items()
        }
        return struct(*(as_column(value).alias(name) for name, value in fields.items()))

    return games.select(
        "*",
        inline(
            array(*(build_side_struct(index, side) for index, side in enumerate(SIDES)))
        ),
    )


def team_appearances(games: DataFrame) -> DataFrame:
    """Count each team's home and away games per league and season."""
    counts = [count_if(col("side") == side).alias(f"{side}_games") for side in SIDES]
    return explode_by_side(games).groupBy(*LEAGUE_SEASON_KEYS, "team").agg(*counts)


def is_labelled() -> Column:
    """Check whether a game-table row has the date and winner required for training."""
    return col("game_date").isNotNull() & col("wteam").isNotNull()


def labelled_games(game_info: DataFrame) -> DataFrame:
    """Keep the games with a date and a winner, and add their home-win ``label``."""
    return game_info.where(is_labelled()).withColumn("label", home_win_by_winner())


def number_by_date(game_info: DataFrame) -> DataFrame:
    """Number the games by date, then id, both overall and within their year. Null dates sort last."""
    game_dates = game_info.select(
        "game_id", "game_date", year("game_date").alias("season")
    )
    return with_group_positions(
        game_dates, ["season"], ["game_date", "game_id"]
    ).select(
        *game_dates.columns, "position", col("group_position").alias("season_position")
    )


def join_home_pitches(
    games: DataFrame,
    pitches: DataFrame,
    within: Sequence[str] = ("league",),
    sift: bool = True,
) -> DataFrame:
    """Left join each game to the pitches its home team faced that day, also matching on the ``within`` columns.

    A game without pitches keeps one row, null teams match each other, and pitch columns whose names collide
    with game columns get the suffix ``_pitch``. The matches come from an inner join, because Spark can split a
    skewed key on the right side of an inner join but not of a left join. With ``sift`` enabled, a Bloom filter drops
    the pitches faced by away teams, about half the total, before the shuffle; the result is the same either way.
    """

    def build_join_key(*columns: str) -> Column:
        *shared_cols, day, team = map(col, columns)
        parts = [*shared_cols, day.cast("string"), team]
        return struct(
            *(part.alias(f"part_{index}") for index, part in enumerate(parts))
        )

    renames = {
        name: f"{name}_pitch" for name in pitches.columns if name in games.columns
    }
    clean_pitches = (
        replace_nan_with_null(pitches)
        .where(col("game_date").isNotNull())
        .withColumnsRenamed(renames)
    )
    game_key = build_join_key(*within, "date", "home_team")
    pitch_key = build_join_key(
        *(renames.get(name, name) for name in (*within, "game_date", "batting_team"))
    )
    # Cast both keys to a common type, since equal values only hash the same if their types match.
    key_type = (
        games.select(game_key).union(clean_pitches.select(pitch_key)).schema[0].dataType
    )
    game_key = game_key.cast(key_type)
    pitch_key = pitch_key.cast(key_type)

    keyed_games = games.withColumn("_batting", game_key)
    clean_pitches = clean_pitches.withColumn("_batting", pitch_key)
    if sift:
        clean_pitches, _ = split_by_bloom_filter(
            clean_pitches, keyed_games.select("_batting")
        )
    unmatched = lookup_join(
        games,
        clean_pitches.select("_batting").distinct(),
        {"_batting": game_key},
        "anti",
    )
    matched = games.join(
        clean_pitches.drop("_batting"), null_safe_key_condition(game_key, pitch_key)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def unify_games(game_logs: DataFrame, game_info: DataFrame) -> DataFrame:
    """Merge both game sources into one row per game, preferring log values, and flag conflicting results."""

    def clean_team_codes(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {name: empty_to_null(team_code(name)) for name in columns}
        )

    log = clean_team_codes(
        game_logs.select(*LOG_COLUMNS).distinct(), "home_team", "away_team"
    ).alias("log")
    info = clean_team_codes(game_info, "home_team", "away_team", "wteam").alias("info")
    log_id = col("log.game_id")
    info_id = col("info.game_id")
    games = log.join(info, log_id == info_id, "full").select(
        coalesce(log_id, info_id).alias("game_id"),
        when(log_id.isNull(), "info")
        .when(info_id.isNull(), "logs")
        .otherwise("both")
        .alias("source"),
        coalesce("log.league", "info.league").alias("league"),
        coalesce("log.date", "info.game_date").alias("game_date"),
        coalesce("log.season", year("info.game_date")).alias("season"),
        coalesce("log.home_team", "info.home_team").alias("home_team"),
        coalesce("log.away_team", "info.away_team").alias("away_team"),
        "site",
        "home_score",
        "away_score",
        "wteam",
    )
    has_conflict = (col("home_score") > col("away_score")) != (
        col("wteam") == col("home_team")
    )
    return games.withColumn("result_conflict", coalesce(has_conflict, lit(False)))
