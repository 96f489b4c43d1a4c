"""Streaming jobs for game results, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.streaming import DataStreamWriter

from homestand.operators.elo import EloRule, team_ratings
from homestand.operators.form import HOME_TEAM_SEASON_KEYS, current_home_form
from homestand.operators.games import GAME_ORDER, LEAGUE_SEASON_KEYS, rateable_games
from homestand.plans.ratings import update_ratings
from homestand.sinks.keyed_table import KeyedTable
from homestand.streaming.delivery import for_each_batch


def maintain_team_ratings(
    game_logs: DataFrame,
    rated_games: KeyedTable,
    teams: KeyedTable,
    checkpoint: str,
    rule: EloRule = EloRule(),
) -> DataStreamWriter:
    """Maintain each team's current rating in ``teams``, keyed by league, season and team.

    A late result affects all subsequent ratings, so games are stored in ``rated_games`` for recomputation.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        update_ratings(rated_games, batch, rule)
        teams.upsert(team_ratings(rated_games.rows_for(batch, LEAGUE_SEASON_KEYS)))

    return for_each_batch(game_logs, process_batch, checkpoint)


def maintain_home_form(
    game_logs: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain each team's home form in a table keyed by league, season and home team.

    Only a team's last three home games are kept as state, since older games can't affect its form.
    """
    columns = [*HOME_TEAM_SEASON_KEYS, *GAME_ORDER, "run_diff"]

    def process_batch(batch: DataFrame, _: int) -> None:
        games = rateable_games(batch).select(*columns)
        if table.exists():
            state_df = (
                table.rows_for(games)
                .select(*HOME_TEAM_SEASON_KEYS, inline("recent_games"))
                .select(*columns)
            )
            games = state_df.unionByName(games).distinct()
        table.upsert(current_home_form(games))

    return for_each_batch(game_logs, process_batch, checkpoint)
