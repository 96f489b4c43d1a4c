"""Clique detection in dense vector clusters without all-pairs comparison.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the threshold angle of
each other. One cosine similarity per vector therefore verifies every edge in a near-duplicate group of any size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from homestand.llm.components import connected_components, with_component
from homestand.llm.spans import let
from homestand.llm.staging import Stage

# Safety margin well above cosine rounding error, so a pair below the threshold is never accepted.
_MARGIN = 1e-9


def find_cliques(
    bucket_leaders_df: DataFrame, vectors_df: DataFrame, min_cosine: float, stage: Stage
) -> DataFrame:
    """Return each clique member's ``id``, ``clique`` (smallest member ID) and ``links`` (edge count in the clique).

    ``bucket_leaders_df`` maps each ``id`` to the ``leader`` of every oversized bucket that contains it. ``vectors_df``
    provides the ``group``, ``embedding`` and number of ``copies`` per ``id``. Vectors connected through their leaders
    form a cluster. Those too far from its centroid are excluded from the clique and still need pairwise comparison.
    """
    if bucket_leaders_df.isEmpty():
        return bucket_leaders_df.select(
            "id", col("id").alias("clique"), lit(0).cast("long").alias("links")
        ).limit(0)
    candidates_df = vectors_df.join(bucket_leaders_df.select("id").distinct(), "id")
    normalised_df = stage(
        candidates_df.select(
            "id", "group", "copies", _l2_normalise(col("embedding")).alias("unit")
        )
    )
    leader_vectors_df = normalised_df.select(
        col("id").alias("leader"), "group", col("unit").alias("leading")
    )
    pairs_df = (
        bucket_leaders_df.distinct()
        .join(normalised_df, "id")
        .join(leader_vectors_df, ["leader", "group"])
    )
    edges_df = pairs_df.where(_dot("unit", "leading") >= min_cosine).selectExpr(
        "leader AS left", "id AS right"
    )
    clustered_df = with_component(
        normalised_df, "id", connected_components(stage(edges_df), stage), "cluster"
    )

    is_near_centroid = (
        _dot("unit", "centre") >= math.sqrt((1 + min_cosine) / 2) + _MARGIN
    )
    members_df = clustered_df.join(
        stage(_compute_centroids(clustered_df)), "cluster"
    ).where(is_near_centroid)
    members_df = stage(members_df.select("id", "cluster", "copies"))
    cliques_df = stage(
        members_df.groupBy("cluster").agg(
            F.min("id").alias("clique"), F.sum("copies").alias("size")
        )
    )
    link_counts_df = members_df.join(cliques_df, "cluster").select(
        "id", "clique", (col("size") - col("copies")).alias("links")
    )
    return stage(link_counts_df.where(col("links") > 0))


def _compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's unit centroid. Summing per dimension allows partial aggregation before the shuffle."""
    exploded_df = clustered_df.select(
        "cluster", posexplode("unit").alias("axis", "value")
    )
    sums_df = exploded_df.groupBy("cluster", "axis").agg(F.sum("value").alias("total"))
    sorted_sums_df = sums_df.groupBy("cluster").agg(
        sort_array(collect_list(struct("axis", "total"))).alias("axes")
    )
    return sorted_sums_df.select(
        "cluster", _l2_normalise(col("axes.total")).alias("centre")
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit length, first dividing by its largest absolute component to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(
                values, lambda value: try_divide(value, denominator)
            ),
        )

    vector = vector.cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, sqrt(_dot(scaled, scaled))),
    )
