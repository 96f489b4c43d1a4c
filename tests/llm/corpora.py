"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id",
    "spans",
    "words",
    "score",
    "kept",
    "data",
    "start",
    "count",
    "toxic",
    "profile",
    "seed",
    "row",
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "é", "\x00", "😀   İ ß", "﻿mark ▁ mark")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    return spark.createDataFrame(
        pa.table(columns | {"text": pa.array(texts, pa.string())})
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words from a synthetic vocabulary of about 11,000."""
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zé")
    return [
        "".join(rng.choices(syllables, k=rng.choice((2, 2, 3, 3, 4))))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate sentences of random synthetic words."""
    return " ".join(
        " ".join(generate_words(rng, rng.randint(6, 16))).capitalize() + "."
        for _ in range(n_sentences)
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_matching_pairs(values: dict, predicate) -> list[tuple[int, int]]:
    """Return all pairs of keys whose values satisfy ``predicate``, using brute force."""
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if predicate(values[left], values[right])
    ]
