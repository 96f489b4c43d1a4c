"""Training data preparation: selecting, encoding and splitting labelled games."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from homestand.models.inputs import CONDITION_INPUTS, Encoder
from homestand.operators.encoding import (
    cast_to_doubles,
    fit_category_codes,
    with_category_codes,
)
from homestand.operators.games import labelled_games
from homestand.operators.parks import with_park_factor
from homestand.operators.splits import (
    describe_season_splits,
    train_test_split_by_season,
    with_holdout_split,
    with_stratified_folds,
)
from homestand.queries.defaults import FIRST_TESTED_SEASON, LAST_SEASON
from homestand.sources.feature_query import run_feature_query
from homestand.sources.tables import read_table

GAMES_BEFORE_SEASON = """
SELECT g.game_id, g.game_date, g.home_team, g.away_team, g.site, p.basic_pf AS park_factor,
       IF(g.wteam = g.hometeam, 1, 0) AS label
FROM game_info g
LEFT JOIN (SELECT DISTINCT year, park_id, basic_pf FROM park_factors) p
       ON p.park_id = g.site AND p.year = year(g.game_date)
WHERE g.game_date < make_date(:season, 1, 1)
"""


def _read_labelled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_games(read_table(spark, data_dir, "game_info"))


def sql_feature_source(
    spark: SparkSession,
    data_dir: str,
    sql: str = GAMES_BEFORE_SEASON,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Load training rows with a SQL query over ``game_info`` and ``park_factors``; defaults to prior seasons."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("game_info", "park_factors")
    }
    return run_feature_query(
        spark,
        sql,
        tables,
        {"season": LAST_SEASON} if parameters is None else parameters,
    )


def season_split_sizes(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_TESTED_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Summarise the train/test split of each backtest season without fitting a model."""
    return describe_season_splits(
        _read_labelled_games(spark, data_dir), range(first_season, last_season + 1)
    )


def category_codes(
    spark: SparkSession, data_dir: str, test_season: int = LAST_SEASON
) -> DataFrame:
    """Fit an ordinal encoding of the categorical features on the seasons before the test season."""
    train_games, _ = train_test_split_by_season(
        _read_labelled_games(spark, data_dir), test_season
    )
    return fit_category_codes(train_games, CONDITION_INPUTS.categorical)


def feature_matrix(
    spark: SparkSession, data_dir: str, test_season: int = LAST_SEASON
) -> DataFrame:
    """Build the numeric feature matrix for all labelled games, with the label as the last column.

    Categorical features use codes fitted on the training seasons, and numeric strings are cast to doubles.
    """
    games = with_park_factor(
        _read_labelled_games(spark, data_dir),
        read_table(spark, data_dir, "park_factors"),
    )
    is_train = col("game_date") < date(test_season, 1, 1)
    categorical_columns = CONDITION_INPUTS.categorical
    encoder = Encoder.learn(
        _read_labelled_games(spark, data_dir).where(is_train), CONDITION_INPUTS
    )
    return (
        with_category_codes(games, encoder.codes, categorical_columns)
        .withColumns(
            {"is_train": is_train, **cast_to_doubles(games, CONDITION_INPUTS.numeric)}
        )
        .select(
            "game_id",
            "is_train",
            *(f"{name}_code" for name in categorical_columns),
            *CONDITION_INPUTS.numeric,
            "label",
        )
    )


def holdout_split(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign the labelled games to a reproducible random holdout split with an exact test set size."""
    games = _read_labelled_games(spark, data_dir).select(
        "game_id", year("game_date").alias("season"), "label"
    )
    return with_holdout_split(games, test_size, seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labelled game to one of three unshuffled folds, stratified by label."""
    return with_stratified_folds(
        _read_labelled_games(spark, data_dir).select("game_id", "game_date", "label")
    )
