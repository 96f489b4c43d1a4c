"""Block-parallel Elo for rating pools with too many games for a single task.

The games are split into consecutive blocks, and all blocks are rated in parallel from estimates of their
teams' initial ratings. Each iteration corrects the estimates using the blocks' final ratings, until every
team starts a block with its final rating from the previous one. That fixed point is the sequential result.
The first n blocks are exact after n iterations, and because the effect of earlier ratings decays, convergence
usually takes far fewer. Blocks whose initial ratings have converged are skipped in the next iteration.
This is multiple shooting (Bellen and Zennaro, 1989) with a diagonal Jacobian.
"""

import logging
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, max_by, min_by

from homestand.functions.outcomes import ELO_SCALE, elo_expected_score
from homestand.operators.elo_pass import (
    INITIAL_RATING,
    rate_in_order,
    with_initial_ratings,
)
from homestand.operators.games import explode_by_side
from homestand.operators.ordering import with_group_positions
from homestand.workspace import materialize

log = logging.getLogger(__name__)

# Convergence tolerance in rating points. Smaller changes in an initial rating are floating-point noise.
TOLERANCE = 1e-10


def rate_in_blocks(
    games: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_size: int,
    initial_ratings: DataFrame | None = None,
) -> DataFrame:
    """Compute the same ratings as :func:`rate_in_order`, in blocks of at most ``block_size`` games."""
    block_id = expr(f"(group_position - 1) div {block_size}").alias("_block")
    blocked_games = materialize(
        with_group_positions(games, keys, order_by).select(
            *games.columns, "position", block_id
        )
    )
    block_keys = [*keys, "_block"]
    elo_inputs = blocked_games.select(
        *dict.fromkeys(
            [*block_keys, "position", "home_team", "away_team", "label", "k", "hfa"]
        )
    )

    def rate_blocks(blocks: DataFrame, estimates: DataFrame) -> DataFrame:
        df = with_initial_ratings(
            blocks, estimates.select(*block_keys, "team", "rating")
        )
        return rate_in_order(df.repartition(*block_keys), block_keys, ["position"])

    estimates = explode_by_side(blocked_games).select(*block_keys, "team").distinct()
    if initial_ratings is None:
        estimates = estimates.withColumn("rating", lit(INITIAL_RATING))
    else:
        estimates = estimates.join(initial_ratings, [*keys, "team"], "left").fillna(
            INITIAL_RATING, "rating"
        )

    last_block = blocked_games.agg(F.max("_block")).first()[0]
    # One row per `block_size` games, so this is small enough to broadcast.
    active_blocks, summaries = (
        materialize(blocked_games.select(*block_keys).distinct()),
        None,
    )
    for iteration in range(1, last_block + 1):
        active_count = active_blocks.count()
        if not active_count:
            break
        log.info("Elo sweep %d plays %d blocks", iteration, active_count)
        active_inputs = (
            df.join(broadcast(active_blocks), block_keys, "semi")
            for df in (elo_inputs, estimates)
        )
        new_summaries = _block_summaries(rate_blocks(*active_inputs), block_keys)
        if summaries is not None:
            new_summaries = new_summaries.unionByName(
                summaries.join(broadcast(active_blocks), block_keys, "anti")
            )
        estimates = materialize(_propagate_corrections(new_summaries, keys))
        summaries = estimates.drop("rating")
        unconverged = estimates.where(F.abs(col("rating") - col("opened")) > TOLERANCE)
        active_blocks = materialize(unconverged.select(*block_keys).distinct())
    return rate_blocks(blocked_games, estimates).drop("position", "_block")


def _block_summaries(rated_games: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return each team's initial and final rating per block, and the fraction of an initial rating error retained."""
    expected_score = elo_expected_score(col("hfa"))
    decay_rate = (
        col("k") * math.log(10) / ELO_SCALE * expected_score * (1 - expected_score)
    )
    team_games = explode_by_side(
        rated_games,
        before=("elo_home", "elo_away"),
        after=("elo_home_after", "elo_away_after"),
    )
    return team_games.groupBy(*block_keys, "team").agg(
        min_by("before", "position").alias("opened"),
        max_by("after", "position").alias("closed"),
        exp(-F.sum(decay_rate)).alias("retention"),
    )


def _propagate_corrections(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate each team's corrections through its blocks, adding the updated initial ``rating`` for each block."""
    team_keys = [*keys, "team"]

    def correct_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_team, carried_rating = None, None
        for batch in batches:
            teams = zip(*(batch[name].to_pylist() for name in team_keys))
            blocks = zip(
                *(batch[name].to_pylist() for name in ("opened", "closed", "retention"))
            )
            ratings = []
            for team, (initial_rating, final_rating, retention) in zip(teams, blocks):
                rating = carried_rating if team == current_team else initial_rating
                current_team = team
                carried_rating = final_rating + retention * (rating - initial_rating)
                ratings.append(rating)
            yield batch.append_column("rating", pa.array(ratings, pa.float64()))

    schema = summaries.withColumn("rating", lit(None).cast("double")).schema
    sorted_summaries = summaries.repartition(*team_keys).sortWithinPartitions(
        *team_keys, "_block"
    )
    return sorted_summaries.mapInArrow(correct_partition, schema)
