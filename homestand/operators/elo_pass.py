"""Sequential Elo updates, which a window function cannot express because each game changes two teams' ratings.

Executor code is defined in closures that are serialised with the job, so executors don't need this package.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import isnan

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from homestand.functions.outcomes import ELO_SCALE
from homestand.operators.ordering import ascending

INITIAL_RATING = 1500.0
RATING_COLUMNS = ("elo_home", "elo_away", "elo_home_after", "elo_away_after")


def rate_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add both teams' ratings before and after every game. Rows with equal ``keys`` must share a partition.

    Requires the columns ``home_team``, ``away_team``, ``label``, ``k`` and ``hfa``. Spark sorts the games, spilling if
    necessary, and streams them in batches, so a task's only state is the current ratings of one pool.
    """
    if "_opening" not in df.columns:
        df = df.withColumn("_opening", lit(None).cast("double"))
    input_cols = ("_opening", "home_team", "away_team", "label", "k", "hfa")

    def iter_rows(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
        return zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
        )

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool = None
        ratings = defaultdict(lambda: INITIAL_RATING)
        for batch in batches:
            batch_ratings = []
            for pool, (initial_rating, home, away, home_won, k, hfa) in zip(
                iter_rows(batch, keys), iter_rows(batch, input_cols)
            ):
                if pool != current_pool:
                    current_pool = pool
                    ratings.clear()
                home_before = ratings[home]
                away_before = ratings[away]
                if isnan(initial_rating):
                    delta = k * (
                        home_won
                        - 1.0
                        / (
                            1.0
                            + 10.0 ** ((away_before - home_before + hfa) / ELO_SCALE)
                        )
                    )
                    ratings[home] += delta
                    ratings[away] -= delta
                else:
                    ratings[home] = initial_rating
                batch_ratings += home_before, away_before, ratings[home], ratings[away]
            for name, column in zip(
                RATING_COLUMNS, np.reshape(batch_ratings, (-1, len(RATING_COLUMNS))).T
            ):
                batch = batch.append_column(name, pa.array(column))
            yield batch

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in RATING_COLUMNS)]
    )
    is_game = col("_opening").isNull()
    sorted_df = df.sortWithinPartitions(*keys, is_game, *ascending(order_by))
    return sorted_df.mapInArrow(rate_partition, schema).where(is_game).drop("_opening")


def with_initial_ratings(
    games: DataFrame, initial_ratings: DataFrame | None
) -> DataFrame:
    """Append a row for each (pool, ``team``, ``rating``) that initialises the team's rating before the pool's games."""
    if initial_ratings is None:
        return games
    renamed = initial_ratings.withColumnsRenamed(
        {"team": "home_team", "rating": "_opening"}
    )
    return games.unionByName(renamed, allowMissingColumns=True)
