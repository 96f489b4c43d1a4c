"""Tests for text and vector near-duplicates against brute force, plus sketches, quantisation and graph components."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from homestand.llm import queries
from homestand.llm.arrays import mix64
from homestand.llm.components import connected_components
from homestand.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from homestand.llm.quantisation import fit_quantiser, learn_rotation
from homestand.llm.set_sketch import JointEstimate, merge_sketches, sketch_sets
from homestand.llm.staging import scratch
from homestand.llm.vector_cliques import find_cliques
from homestand.llm.vector_duplicates import group_similar_vectors
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_matching_pairs,
    generate_prose,
    find_connected_components,
    stored_rows,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_duplicate_groups_brute_force(texts: dict, width: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = find_matching_pairs(
        shingles, lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(shingles, edges).items()
    ]


def build_sketches(*sets: range, n_registers: int = 256) -> np.ndarray:
    hashes = mix64(np.concatenate([np.array(values, np.uint64) for values in sets]))
    return sketch_sets(hashes, np.array([len(values) for values in sets]), n_registers)


def test_sketches_are_mergeable_and_independent_of_batch():
    left, right, union, empty = build_sketches(
        range(3), range(2, 900), range(900), range(0)
    )
    assert (merge_sketches(left, right) == union).all() and not empty.any()
    assert (build_sketches(range(3))[0] == left).all()


@pytest.mark.parametrize(
    "size, other_size, shared",
    [(1000, 1000, 889), (9, 9, 8), (500, 2000, 400), (50, 50, 0)],
)
def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_pairs(
    size, other_size, shared
):
    bases = range(0, 10**6, 10**4)
    left = build_sketches(*(range(base, base + size) for base in bases))
    right = build_sketches(
        *(
            range(base + size - shared, base + size - shared + other_size)
            for base in bases
        )
    )
    estimate = JointEstimate(left, right, np.full(100, size), np.full(100, other_size))
    exact_jaccard = shared / (size + other_size - shared)
    assert estimate.similarity().mean() == pytest.approx(exact_jaccard, abs=0.01)
    assert estimate.similarity().std() < 0.03
    assert (estimate.may_reach(0.8) == (exact_jaccard >= 0.8)).all()


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (601, 600),
        (601, 600),
    ]
    df = spark.createDataFrame(edges, "left long, right long")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch(df) as stage:
        assert_rows_equal(
            connected_components(df, stage),
            [pair for pair in expected.items() if pair[0] != pair[1]],
        )


@pytest.mark.parametrize(("width", "block_rows"), [(2, 512), (5, 4)])
def test_groups_of_mutated_documents_match_brute_force(spark, width, block_rows):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "oNE",
        "É",
        "a b",
        "A\tB",
        "a b c d e f",
        "a b c d e",
        "a a a a a a",
        "a",
    ]
    for _ in range(6):
        variants = [generate_words(rng, 60 * width)]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 9)):
                words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        with_clashing_columns(documents(spark, texts)),
        SimilarityConfig(width),
        block_rows,
    )
    assert_rows_equal(
        groups_df, find_duplicate_groups_brute_force(dict(enumerate(texts)), width)
    )


def test_finds_duplicate_pair_when_all_bucket_leaders_are_dissimilar(spark):
    words = generate_words(random.Random(4), 100)
    leaders = [
        " ".join(words[:start] + words[start + 30 :]) for start in range(0, 70, 2)
    ]
    texts = [*leaders, " ".join(words), " ".join([*words, "more"])]
    groups_df = group_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(1, bands=1, band_registers=1),
        block_rows=3,
    )
    pair_df = groups_df.where(f"doc_id >= {len(leaders)}").select("component_id")
    assert_rows_equal(pair_df, [(len(leaders),)] * 2)


def test_keeps_one_row_per_group_with_long_texts_duplicate_rows_and_null_ids(spark):
    text = generate_prose(random.Random(2), 10_000)
    docs_df = with_clashing_columns(
        documents(
            spark, [text + " end", text, "x", "x", "y", None], [1, 2, 3, 3, None, 4]
        )
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.where("doc_id in (1, 3, 4)").distinct()
    )
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    texts = dict(stored_rows(small_dir, "documents", "doc_id", "text"))
    assert_rows_equal(
        queries.near_duplicate_groups(spark, small_dir),
        find_duplicate_groups_brute_force(texts, 2),
    )


def generate_clustered_vectors(count: int, dim: int, offset: float) -> np.ndarray:
    """Generate tightly clustered unit vectors, with many pairs on either side of 0.98 cosine similarity."""
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(count // 10, dim)) * np.linspace(2, 0.5, dim) + offset
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    cluster_ids = np.where(
        np.arange(count) < count // 3, 0, rng.integers(len(centres), size=count)
    )
    vectors = centres[cluster_ids] + rng.normal(size=(count, dim)) * 0.14 / math.sqrt(
        dim
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_learned_rotation_is_orthogonal_reduces_error_and_balances_bits():
    rng = np.random.default_rng(0)
    data = rng.normal(size=(2000, 16)) * np.linspace(3, 0.1, 16)
    initial, learned = (
        learn_rotation(data, np.random.default_rng(1), steps) for steps in (0, 30)
    )
    assert np.allclose(learned.T @ learned, np.eye(16))
    assert (
        np.abs(data @ learned).sum() > np.abs(data @ initial).sum() > np.abs(data).sum()
    )
    vectors = (data + 1) / np.linalg.norm(data + 1, axis=1, keepdims=True)
    quantiser = fit_quantiser(vectors, 0.98, key_bits=12, recall=0.99)
    assert (
        np.abs(
            ((vectors - quantiser.centre) @ quantiser.projection > 0).mean(axis=0) - 0.5
        ).max()
        < 0.1
    )


@pytest.mark.parametrize(
    ("width", "offset", "block_rows"), [(64, 0.0, 512), (200, 2.0, 16)]
)
def test_vector_link_counts_meet_target_recall_without_exceeding_brute_force(
    spark, width, offset, block_rows
):
    vectors = generate_clustered_vectors(900, width, offset)
    labels = np.arange(900) % 2
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    vectors_df = spark.createDataFrame(
        zip(range(900), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    rows = sorted(
        group_similar_vectors(
            vectors_df, sample_rows=400, block_rows=block_rows
        ).collect()
    )
    degrees = np.array([row.n_links for row in rows])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.99 * adjacency.sum() > 10_000
    roots = find_connected_components(range(900), zip(*np.nonzero(adjacency)))
    assert all(roots[row.component_id] == roots[row.vec_id] for row in rows)
    assert (
        Counter(row.component_id == roots[row.vec_id] for row in rows)[True]
        >= 0.99 * 900
    )


def test_clique_includes_vectors_near_centre_at_any_magnitude_and_counts_duplicates(
    spark,
):
    angles = {1: 0.15, 2: -0.04, 3: 0.0, 4: 0.04, 5: -0.15, 6: 1.5}
    norms = {2: 1e300, 4: 1e-300}
    rows = [
        (i, 7, [norms.get(i, 1.0) * f(angle) for f in (math.cos, math.sin)], i)
        for i, angle in angles.items()
    ]
    rows.append((8, 9, [1.0, 0.0], 1))
    vectors_df = spark.createDataFrame(
        rows, "id long, group long, embedding array<double>, copies long"
    )
    leaders_df = spark.createDataFrame(
        [(row[0], leader) for row in rows for leader in (3, 3, 6)],
        "id long, leader long",
    )
    with scratch(vectors_df) as stage:
        assert_rows_equal(
            find_cliques(leaders_df, vectors_df, 0.98, stage),
            [(2, 2, 7), (3, 2, 6), (4, 2, 5)],
        )


def test_links_in_and_around_dense_clusters_are_counted_once(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(2, 32))
    noise_scale = rng.choice([0.02, 0.02, 0.02, 0.12, 3.0], size=(700, 1))
    vectors = centres[np.arange(700) % 2] + noise_scale * rng.normal(size=(700, 32))
    vectors = np.vstack([vectors, vectors[:90]])
    labels = np.arange(790) % 700 % 3 // 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.where(
        (labels[:, None] == labels) & ~np.eye(790, dtype=bool),
        unit_vectors @ unit_vectors.T,
        0,
    )
    vectors_df = spark.createDataFrame(
        zip(range(790), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    rows = sorted(group_similar_vectors(vectors_df, block_rows=16).collect())
    degrees = np.array([row.n_links for row in rows])
    adjacency = cosines >= 0.98
    assert ((cosines >= 0.995).sum(axis=1) <= degrees).all() and (
        degrees <= adjacency.sum(axis=1)
    ).all()
    assert degrees.sum() >= 0.999 * adjacency.sum()
    assert {row.vec_id: row.component_id for row in rows} == find_connected_components(
        range(790), zip(*np.nonzero(adjacency))
    )


def test_invalid_vectors_are_isolated_and_duplicates_count_as_links(spark):
    valid = [1.0, 2.0, 3.0]
    invalid = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, math.inf, 3.0],
    ]
    rows = [
        (1, valid, 1),
        (1, valid, 1),
        (2, valid, 1),
        (3, [1e300, 2e300, 3.1e300], 1),
        (None, valid, 1),
    ]
    isolated = [
        (valid, 2),
        (valid, None),
        (valid, None),
        ([*valid, 0.0], 1),
        *((vector, 1) for vector in invalid * 2),
    ]
    vectors_df = spark.createDataFrame(
        rows + [(i, *row) for i, row in enumerate(isolated, 4)], VECTOR_SCHEMA
    )
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [(i, 0, i, True) for i, _ in enumerate(isolated, 4)]
    assert_rows_equal(
        group_similar_vectors(with_clashing_columns(vectors_df)), expected
    )
    assert group_similar_vectors(vectors_df.limit(0)).count() == 0


def test_embedding_groups_query_matches_brute_force(spark, small_dir):
    rows = stored_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    unit_vectors = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), label)
        for vec_id, vector, label in rows
    }
    edges = find_matching_pairs(
        unit_vectors, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.98
    )
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (i, degrees[i], root, i == root)
        for i, root in find_connected_components(unit_vectors, edges).items()
    ]
    assert_rows_equal(queries.embedding_groups(spark, small_dir), expected)
