"""Connected components by hooking and contraction, implemented as aggregations and joins over staged tables."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from homestand.llm.staging import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each node ``id`` to its ``component``, the smallest reachable id. Root nodes themselves are omitted.

    ``edges`` has the columns ``left`` and ``right``. Each iteration hooks every node to its smallest neighbour with a
    lower id, then contracts the trees to their roots. Every two iterations at least halve the number of nodes that
    still have edges. Partial aggregation and adaptive joins handle skew from high-degree nodes, so no task holds an
    entire component.
    """
    forests = []
    while True:
        directed = edges.select(
            greatest("left", "right").alias("id"),
            least("left", "right").alias("component"),
        )
        edges_by_node = directed.where(col("id") != col("component")).groupBy("id")
        forests.append(
            _compress_paths(
                stage(edges_by_node.agg(F.min("component").alias("component"))), stage
            )
        )
        edges = _contract_edges(edges, forests[-1])
        if edges.isEmpty():
            return (
                forests[0]
                if len(forests) == 1
                else _compress_paths(reduce(DataFrame.union, forests), stage)
            )
        edges = stage(edges.distinct())


def _compress_paths(forest: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``id`` to its root by pointer jumping: replace parents with grandparents until convergence."""
    while True:
        grandparents = forest.select(
            col("id").alias("component"), col("component").alias("above")
        )
        if forest.join(grandparents, "component").isEmpty():
            return forest
        with_grandparents = forest.join(grandparents, "component", "left")
        forest = stage(
            with_grandparents.select(
                "id", coalesce("above", "component").alias("component")
            )
        )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their component ids and drop self-loops."""
    for endpoint in ("left", "right"):
        edges = with_component(edges, endpoint, components, endpoint)
    return edges.where(col("left") != col("right")).select("left", "right")


def with_component(
    df: DataFrame, id_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of the id in ``id_col``, defaulting to the id itself if unmatched."""
    lookup = components.select(
        col("id").alias(id_col), col("component").alias("_component")
    )
    return (
        df.join(lookup, id_col, "left")
        .withColumn(output_col, coalesce("_component", id_col))
        .drop("_component")
    )


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place within one task, pointing every node at the smallest node in its tree."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
