"""Near-duplicate detection: LSH banding of SetSketch registers, likelihood filtering and exact shingle verification.

Text is split into words on ASCII whitespace, with A to Z lower-cased. A document shorter than the shingle size has a
single shingle of all its words. A text that is null or has no words has no shingles and never matches. Rows with a
null id are ignored, rows with the same id are treated as one document, and other columns do not affect matching.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from homestand.llm.arrays import (
    to_binary_array,
    columns_to_numpy,
    split_batches_by_bytes,
)
from homestand.llm.components import connected_components, union_trees, with_component
from homestand.llm.set_sketch import JointEstimate, sketch_sets
from homestand.llm.shingles import ShingleSets, shingle_hashes
from homestand.llm.staging import Stage, scratch, stored
from homestand.llm.tables import deduplicate_by_id, utf8_bytes
from homestand.llm.texts import Texts
from homestand.llm.tiles import BLOCK_ROWS, Pairs, compare_in_tiles
from homestand.operators.joins import lookup_join

_EDGE_SCHEMA = "left long, right long"
# A long text occupies multiple row slots in a block, which bounds the tile size in bytes.
_SHINGLES_PER_PLACE = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The default bands miss 5 in a million pairs at a similarity of 0.8."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 6

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Exact duplicates are collapsed first. Each member of an LSH bucket is then compared with the bucket's leader (its
    smallest id), which connects a large near-duplicate cluster in linear time. Bucket members still in different
    components are compared in tiles, which covers every candidate pair that could change a component without
    materialising those pairs as rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), utf8_bytes(col("text")).alias("text")
    )
    with scratch(docs) as stage:
        sketches = stage(
            sketch_documents(docs, similarity).withColumnRenamed("doc_id", "id")
        )
        non_empty = sketches.where(col("n_shingles") > 0)
        exact_duplicates = _with_bucket_leader(
            non_empty.select("id", col("digest").alias("bucket")), stage
        )
        exact_duplicates = exact_duplicates.where(col("id") != col("leader")).select(
            "id", col("leader").alias("component")
        )

        members = stage(
            _with_bucket_leader(
                _band_buckets(
                    non_empty.join(exact_duplicates, "id", "left_anti"), similarity
                ),
                stage,
            )
        )
        candidates = non_empty.drop("digest").join(
            members.select("id").distinct(), "id"
        )
        candidates = stage(texts.join(candidates.hint("shuffle_hash"), "id"))
        leader_pairs = members.select(
            col("leader").alias("left"), col("id").alias("right")
        )
        likely_pairs = _filter_candidate_pairs(
            leader_pairs.where(col("left") != col("right")).distinct(),
            candidates,
            similarity,
        )
        leader_components = connected_components(
            stage(_verify_pairs(likely_pairs, candidates, similarity)), stage
        )
        cross_edges = _find_cross_component_edges(
            with_component(members, "id", leader_components, "component"),
            candidates,
            similarity,
            block_rows,
            stage,
        )

        grouped = sketches.select(
            col("id").alias("doc_id"), "n_shingles", col("id").alias("component_id")
        )
        for component_map in (
            exact_duplicates,
            leader_components,
            connected_components(cross_edges, stage),
        ):
            grouped = with_component(
                grouped, "component_id", component_map, "component_id"
            )
        is_canonical = col("doc_id") == col("component_id")
        return stored(
            grouped.select(
                "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        group_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids.hint("shuffle_hash"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``digest`` of its text, ``n_shingles`` and its 16-bit ``registers``.

    At this stage, shingles are identified by their 64-bit hashes.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            hashes, sizes = shingle_hashes(
                Texts.of(batch["text"]), similarity.shingle_words
            )
            registers = sketch_sets(hashes, sizes, similarity.registers)
            packed = to_binary_array(
                np.full(len(batch), 2 * similarity.registers), registers
            )
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield with_sizes.append_column("registers", packed)

    text = utf8_bytes(col("text"))
    prepared = docs.select(
        col("doc_id").cast("long"),
        unhex(sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    return prepared.mapInArrow(
        sketch_batches, "doc_id long, digest binary, n_shingles long, registers binary"
    )


def _band_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_bytes = 2 * similarity.band_registers
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    return banded.select("id", xxhash64("band", band_values).alias("bucket"))


def _with_bucket_leader(df: DataFrame, stage: Stage) -> DataFrame:
    """Drop single-row buckets and add the smallest ``id`` in each ``bucket`` as ``leader``."""
    buckets = df.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    return df.join(
        stage(buckets.where(col("size") > 1).drop("size")).hint("shuffle_hash"),
        "bucket",
    )


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    for side in ("right", "left"):
        side_df = candidates.select(
            col("id").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in columns),
        )
        pairs = pairs.join(side_df, side)
    return pairs


def _decode_registers(column: pa.Array) -> np.ndarray:
    return Texts.of(column).data.view(np.uint16).reshape(len(column), -1)


def _filter_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose sketches indicate that they may meet the similarity threshold."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = columns_to_numpy(batch, "left_n_shingles", "right_n_shingles")
            estimate = JointEstimate(
                _decode_registers(batch["left_registers"]),
                _decode_registers(batch["right_registers"]),
                *sizes,
            )
            yield batch.select(["left", "right"]).filter(
                estimate.may_reach(similarity.threshold)
            )

    return _join_pair_columns(pairs, candidates, "n_shingles", "registers").mapInArrow(
        filter_batches, _EDGE_SCHEMA
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "right_text"):
            texts = pa.concat_arrays(
                [batch["left_text"], batch["right_text"]]
            ).dictionary_encode()
            shingle_sets = ShingleSets(
                Texts.of(texts.dictionary), similarity.shingle_words
            )
            is_match = shingle_sets.reach(
                *texts.indices.to_numpy().reshape(2, -1), similarity.threshold
            )
            yield batch.select(["left", "right"]).filter(is_match)

    return _join_pair_columns(pairs, candidates, "text").mapInArrow(
        verify_batches, _EDGE_SCHEMA
    )


def _find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    stage: Stage,
) -> DataFrame:
    """Return edges connecting components that share a bucket and contain a similar pair.

    Sketches select the members with a likely match in another component. These are regrouped by their bucket's
    largest component, which is the same in most bands, so a text is shuffled once rather than once per band.
    """
    component_counts = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = component_counts.agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
    )
    mixed_buckets = bucket_stats.where(col("size") > col("largest.count")).select(
        "bucket",
        col("largest.component").alias("majority"),
        col("largest.count").alias("n_settled"),
        (col("size") - col("largest.count")).alias("n_open"),
    )
    flagged = members.join(stage(mixed_buckets), "bucket").withColumn(
        "settled", col("component") == col("majority")
    )
    with_sketches = flagged.join(candidates.drop("text"), "id")
    select_members = partial(_select_candidate_members, similarity)
    selected = compare_in_tiles(
        with_sketches,
        select_members,
        "majority long, id long, component long, n_shingles long",
        block_rows,
    )
    selected = stage(selected.withColumnRenamed("majority", "bucket").distinct())

    in_largest = col("component") == col("bucket")
    slots = ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
    bucket_sizes = selected.groupBy("bucket").agg(
        F.sum(slots * in_largest.cast("int")).alias("n_settled"),
        F.sum(slots * (~in_largest).cast("int")).alias("n_open"),
    )
    with_sizes = lookup_join(
        selected.select("bucket", "id", "component", in_largest.alias("settled")),
        bucket_sizes,
        ["bucket"],
    )
    with_text = with_sizes.join(candidates.select("id", "text"), "id")
    return stage(
        compare_in_tiles(
            with_text,
            partial(_spanning_forest_edges, similarity),
            _EDGE_SCHEMA,
            block_rows,
            "text",
        )
    )


def _select_candidate_members(
    similarity: SimilarityConfig, batch: pa.RecordBatch, pairs: Pairs
) -> Iterator[pa.RecordBatch]:
    """Yield the members with a likely match in another component.

    Skips pairs that include the bucket's leader (already compared) or whose members are both already selected.
    """
    ids, leaders, components, sizes = columns_to_numpy(
        batch, "id", "leader", "component", "n_shingles"
    )
    registers = _decode_registers(batch["registers"])
    non_leader = ids != leaders
    selected = np.zeros(len(batch), bool)
    for left, right in pairs:
        cross_component = components[left] != components[right]
        needs_check = (
            cross_component
            & non_leader[left]
            & non_leader[right]
            & ~(selected[left] & selected[right])
        )
        left = left[needs_check]
        right = right[needs_check]
        estimate = JointEstimate(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        may_match = estimate.may_reach(similarity.threshold)
        selected[left[may_match]] = selected[right[may_match]] = True
    yield batch.select(["majority", "id", "component", "n_shingles"]).filter(selected)


def _spanning_forest_edges(
    similarity: SimilarityConfig, batch: pa.RecordBatch, pairs: Pairs
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest, skipping pairs whose components are already connected."""
    components, node_ids = np.unique(batch["component"].to_numpy(), return_inverse=True)
    shingle_sets = ShingleSets(Texts.of(batch["text"]), similarity.shingle_words)
    roots = np.arange(len(components))
    for left, right in pairs:
        cross_component = roots[node_ids[left]] != roots[node_ids[right]]
        left = left[cross_component]
        right = right[cross_component]
        is_match = shingle_sets.reach(left, right, similarity.threshold)
        union_trees(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    yield pa.record_batch({"left": components[roots], "right": components}).filter(
        components[roots] != components
    )
