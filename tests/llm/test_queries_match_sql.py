"""Tests comparing exact corpus queries with their reference SQL on generated and edge-case data."""

import math
import random

import pytest

from homestand.llm import queries, queries_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

QUERIES_WITH_REFERENCE_SQL = {
    "suffix_array_dedup": (queries.suffix_array_dedup, queries_sql.SUFFIX_ARRAY_DEDUP),
    "substring_dedup": (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    "benchmark_contamination": (
        queries.benchmark_contamination,
        queries_sql.BENCHMARK_CONTAMINATION,
    ),
    "near_duplicate_groups": (
        queries.near_duplicate_groups,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    ),
    "embedding_groups": (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS),
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write synthetic input tables with exact duplicates, near-duplicate chains, nulls and duplicate IDs."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("awkward")
    passage = generate_prose(rng, 6)
    words = generate_prose(rng, 20).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        f"{generate_prose(rng, 3)}\t{passage} Solo!",
        "la " * 150,
    ]
    texts += [" ".join(words[start : start + 100]) for start in (16, 0, 8, 60)]
    docs_df = documents(
        spark, [*texts, passage, "x", passage], [*range(len(texts)), 16, 0, None]
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (2, "solo"),
        (None, "la la"),
        (4, None),
        (5, "?!"),
    ]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )

    valid = [
        [math.cos(angle), math.sin(angle), 0.0] for angle in (0.3, 0.0, 0.15, 0.15, 1.0)
    ]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    labelled = [
        (vector, label)
        for label in (1, 2, None)
        for vector in [*valid, *invalid, *invalid, [1.0, 0.0]]
    ]
    vectors = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    embeddings_df = spark.createDataFrame(
        [*vectors, vectors[0]], "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    (query, reference_sql), data_dir = QUERIES_WITH_REFERENCE_SQL[
        name
    ], request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)
