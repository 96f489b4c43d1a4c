"""Near-duplicate embedding detection: find candidates with learned hash codes, then rerank by cosine similarity.

Vectors are compared only if they have the same non-null label and the same dimension. A vector that is null, empty or
all zeros, or has a null or non-finite component, never matches. Rows with a null id are ignored, rows are
deduplicated by id, and other columns do not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from homestand.llm.arrays import columns_to_numpy, to_list_array, parent_indices, ranges
from homestand.llm.components import connected_components, union_trees, with_component
from homestand.llm.quantisation import Quantiser, fit_quantiser
from homestand.llm.staging import Stage, bounded_sample, scratch, stored
from homestand.llm.tables import deduplicate_by_id
from homestand.llm.tiles import BLOCK_ROWS, Pairs, compare_in_tiles
from homestand.llm.vector_cliques import find_cliques

MIN_COSINE = 0.98

# Extra hash key bits beyond those needed to index the largest label's vectors, so that most buckets are empty.
_SPARE_BITS = 6
_MAX_KEY_BITS = 32


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    sample_rows: int = 10_000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``.

    The quantiser is fitted on at most ``sample_rows`` vectors, but all vectors are indexed. ``recall`` is the target
    recall for pairs exactly at ``min_cosine``; it is higher for more similar pairs, and pairs below it never match.
    Exact duplicates are compared once, and near-duplicates in oversized buckets are linked through their clique's
    centre. All other pairs in a bucket are compared in tiles, which emit link counts and a spanning forest rather
    than every edge.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = when(is_valid, unhex(sha2(to_json(struct("label", vector)), 256)))
    group = xxhash64("label", size(vector))

    with scratch(deduplicated) as stage:
        hashed = stage(
            deduplicated.select(
                col("vec_id").cast("long"),
                vector,
                group.alias("group"),
                digest.alias("digest"),
            )
        )
        by_content = hashed.where(col("digest").isNotNull()).groupBy(
            "digest", "group", "embedding"
        )
        distinct_vectors = stage(
            by_content.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        quantiser = _fit_quantiser_on_sample(
            distinct_vectors, min_cosine, recall, sample_rows
        )
        indexed = stage(_with_hash_keys(distinct_vectors.drop("digest"), quantiser))
        collisions = _find_bucket_collisions(indexed, stage)
        clique_candidates = collisions.where(col("size") > block_rows).select(
            "id", "leader"
        )
        cliques = find_cliques(clique_candidates, indexed, min_cosine, stage)
        members = _mark_largest_clique(collisions, cliques, stage).join(indexed, "id")
        rerank = partial(_rerank, min_cosine, quantiser.radius)
        tile_matches = stage(
            compare_in_tiles(
                members, rerank, "id long, links long, root long", block_rows
            )
        )
        matches = tile_matches.unionByName(cliques.withColumnRenamed("clique", "root"))

        forest = matches.select(col("id").alias("left"), col("root").alias("right"))
        link_counts = distinct_vectors.drop("embedding").join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        components = stage(
            with_component(
                link_counts, "id", connected_components(forest, stage), "component_id"
            )
        )
        result = hashed.join(components, "digest", "left").select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        return stored(result.withColumn("kept", col("vec_id") == col("component_id")))


def _to_padded_matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of the vectors and its row norms. Rows are scaled by a power of two to avoid overflow."""
    lengths = pc.list_value_length(column).to_numpy()
    vectors = np.zeros((len(column), lengths.max(initial=1)))
    vectors[parent_indices(lengths), ranges(np.zeros_like(lengths), lengths)] = (
        column.flatten().to_numpy()
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _fit_quantiser_on_sample(
    distinct_vectors: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> Quantiser:
    max_group_size = (
        distinct_vectors.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    sample = (
        bounded_sample(distinct_vectors.select("id", "embedding"), "id", sample_rows)
        .toArrow()
        .sort_by("id")
    )
    vectors, norms = _to_padded_matrix(
        sample["embedding"].combine_chunks() if len(sample) else pa.array([[1.0]])
    )
    key_bits = min(max_group_size.bit_length() + _SPARE_BITS, _MAX_KEY_BITS)
    return fit_quantiser(vectors / norms[:, None], min_cosine, key_bits, recall)


def _with_hash_keys(distinct_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def compute_keys(column: pa.Array) -> pa.Array:
        vectors, norms = _to_padded_matrix(column)
        keys = quantiser.keys(vectors / norms[:, None])
        return to_list_array(
            np.full(len(keys), keys.shape[1]), keys.view(np.int32).ravel()
        )

    return distinct_vectors.withColumn(
        "keys", arrow_udf(compute_keys, "array<int>")("embedding")
    )


def _find_bucket_collisions(indexed: DataFrame, stage: Stage) -> DataFrame:
    """Bucket each vector in every hash table and return the colliding entries with their bucket's size and minimum id."""
    entries = indexed.select("id", "group", posexplode("keys").alias("table", "key"))
    entries = entries.select(
        "id", "table", xxhash64("group", "table", "key").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("id").alias("leader")
    )
    return stage(entries.join(stage(buckets.where(col("size") > 1)), "bucket"))


def _mark_largest_clique(
    collisions: DataFrame, cliques: DataFrame, stage: Stage
) -> DataFrame:
    """Flag the members of each bucket's largest clique as ``settled``. A vector with no clique becomes a singleton."""
    clique_sizes = collisions.join(cliques, "id").groupBy("bucket", "clique").count()
    largest_cliques = stage(
        clique_sizes.groupBy("bucket").agg(
            F.max(struct("count", "clique")).alias("largest")
        )
    )
    joined = collisions.join(cliques, "id", "left").join(
        largest_cliques, "bucket", "left"
    )
    clique = coalesce("clique", "id")
    n_settled = coalesce("largest.count", lit(0))
    return joined.select(
        "id",
        "table",
        "bucket",
        clique.alias("clique"),
        clique.eqNullSafe(col("largest.clique")).alias("settled"),
        n_settled.alias("n_settled"),
        (col("size") - n_settled).alias("n_open"),
    )


def _rerank(
    min_cosine: float, radius: int, batch: pa.RecordBatch, pairs: Pairs
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each matched vector's link count and smallest connected id within these tiles."""
    ids, groups, tables, copies, cliques = columns_to_numpy(
        batch, "id", "group", "table", "copies", "clique"
    )
    keys = batch["keys"].flatten().to_numpy().view(np.uint32).reshape(len(batch), -1)
    vectors, norms = _to_padded_matrix(batch["embedding"])
    nodes, node_indices = np.unique(ids, return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        needs_comparison = (cliques[left] != cliques[right]) & (
            groups[left] == groups[right]
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        # Process a pair only in the first hash table where its keys match, to avoid double counting.
        differing_bits = keys[left] ^ keys[right]
        is_candidate = (differing_bits == 0).argmax(axis=1) == tables[left]
        is_candidate[is_candidate] = (
            np.bitwise_count(differing_bits[is_candidate]).sum(axis=1) <= radius
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= min_cosine
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, node_indices[left], copies[right])
        np.add.at(link_counts, node_indices[right], copies[left])
        union_trees(roots, node_indices[left], node_indices[right])
    yield pa.record_batch(
        {"id": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)
