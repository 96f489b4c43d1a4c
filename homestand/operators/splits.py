"""Deterministic splits of labelled games, based only on keys and dates and independent of row order."""

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
    year,
)

from homestand.frames import cached, create_small_dataframe
from homestand.functions.dates import in_year_range
from homestand.operators.ordering import with_group_positions

DEFAULT_NUM_FOLDS = 3
# Each pass resolves up to 12 more bits of the threshold, so it collects at most 4096 bucket counts.
_PREFIX_SHIFTS = (52, 40, 28, 16, 4, 0)


def with_holdout_split(
    games: DataFrame, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_size)`` of n distinct games, 'train' for the others.

    The test set holds the games with the lowest seeded hashes of ``game_id``. The threshold is computed from
    histograms of the hashes, which scans the games once without sorting or shuffling them.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}.")
    game_hash = xxhash64(lit(seed), "game_id")
    with cached(games.select(game_hash.alias("draw"))) as hashes:
        threshold = _exact_quantile(hashes, Fraction(str(test_size)))
    return games.withColumn(
        "split", when(game_hash <= threshold, "test").otherwise("train")
    )


def _exact_quantile(hashes: DataFrame, fraction: Fraction) -> int:
    """Use radix selection to find a threshold that exactly ``ceil(n * fraction)`` of n hashes do not exceed.

    The hashes must be distinct 64-bit integers.
    """
    remaining, threshold = None, 0
    for shift in _PREFIX_SHIFTS:
        hash_prefix = shiftright("draw", shift)
        histogram = sorted(hashes.groupBy(hash_prefix).count().collect())
        if remaining is None:
            remaining = math.ceil(fraction * sum(count for _, count in histogram))
        for prefix, count in histogram:
            if count > remaining:
                hashes = hashes.where(hash_prefix == prefix)
                break
            remaining = remaining - count
            threshold = ((prefix + 1) << shift) - 1
        if remaining == 0:
            break
    return threshold


def with_stratified_folds(
    games: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Add ``fold`` by splitting each label's games, in date order, into contiguous folds, larger folds first."""
    numbered = with_group_positions(games, ["label"], ["game_date", "game_id"])
    base_size = expr(f"group_size div {num_folds}")
    remainder = col("group_size") % num_folds
    fold_offsets = [
        base_size * fold + least(remainder, lit(fold)) for fold in range(1, num_folds)
    ]
    fold = sum(
        ((col("group_position") > offset).cast("int") for offset in fold_offsets),
        lit(0),
    )
    return numbered.select(*games.columns, fold.alias("fold"))


def filter_games_before(games: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep the games strictly before ``cutoff_date``, i.e. those available for training on that date."""
    return games.where(col("game_date") < cutoff_date)


def train_test_split_by_season(
    games: DataFrame, season: int
) -> tuple[DataFrame, DataFrame]:
    """Return a training set of all games before ``season`` and a test set of that season's games."""
    return filter_games_before(games, date(season, 1, 1)), games.where(
        in_year_range(col("game_date"), season, season)
    )


def describe_season_splits(games: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Summarize both sets of :func:`train_test_split_by_season` per season in one pass, including empty sets."""
    yearly_stats = games.groupBy(year("game_date").alias("year")).agg(
        F.count("*").alias("games"),
        F.sum("label").alias("home_wins"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
    split_assignments = (
        yearly_stats.withColumn(
            "season", explode(lit(list(seasons)).cast("array<int>"))
        )
        .where(col("year") <= col("season"))
        .withColumn(
            "split", when(col("year") < col("season"), "train").otherwise("test")
        )
    )
    zero_counts = create_small_dataframe(
        games.sparkSession,
        [
            dict(season=season, split=split, games=0, home_wins=0)
            for season in seasons
            for split in ("train", "test")
        ],
        "season int, split string, games bigint, home_wins bigint",
    )
    return (
        split_assignments.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("season", "split")
        .agg(
            F.sum("games").alias("games"),
            F.sum("home_wins").alias("home_wins"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
