"""SentencePiece encoding and decoding, with multiple distinct segmentations sampled per text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from homestand.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    to_list_array,
    mix64,
    parent_indices,
    ranges,
    split_batches_by_bytes,
)
from homestand.llm.piece_lattice import Lattice, sample_without_replacement
from homestand.llm.piece_vocabulary import PieceVocabulary, join_piece_bytes
from homestand.llm.tables import utf8_bytes
from homestand.llm.texts import Texts

SAMPLES = 2
ALPHA = 0.5

_SAMPLE_FIELDS = "sample int, piece_ids array<int>, log_prob double, log_inclusion double, restores_text boolean"


def sample_segmentations(
    docs_df: DataFrame,
    vocabulary: PieceVocabulary,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 42,
) -> DataFrame:
    """Sample ``samples`` segmentations of each full text without replacement. Requires no shuffle.

    Returns one row per sample: ``doc_id``, ``sample`` (zero-based draw order), ``piece_ids``, ``log_prob``,
    ``log_inclusion`` and ``restores_text`` (whether the IDs decode to the exact original bytes). Weighting each sample
    by its probability divided by its inclusion probability gives unbiased estimates over all segmentations. A higher
    ``alpha`` concentrates sampling on the more likely segmentations.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so task retries and duplicate rows give identical
    results. Rows with a null ID are also encoded. A text with fewer than ``samples`` segmentations yields all of them,
    and a null or empty text yields one empty segmentation. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("At least one segmentation must be sampled.")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 2 * SLICE_BYTES):
            yield _sample_slice(batch, vocabulary, samples, alpha)

    prefixed_text = utf8_bytes(when(col("text") != "", concat(lit(" "), "text")))
    prepared_df = docs_df.select(
        "doc_id",
        xxhash64(lit(seed), "doc_id").alias("seed"),
        prefixed_text.alias("text"),
    )
    return prepared_df.mapInArrow(
        encode,
        StructType([docs_df.schema["doc_id"], *StructType.fromDDL(_SAMPLE_FIELDS)]),
    )


def decode_pieces(piece_ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode piece IDs to text. Control pieces are omitted, and invalid UTF-8 becomes replacement characters.

    Returns null if the array is null or contains a null. An out-of-vocabulary ID raises an error.
    """
    surfaces = vocabulary.surfaces

    def decode(column: pa.Array) -> pa.Array:
        return join_piece_bytes(surfaces, column)

    return make_valid_utf8(arrow_udf(decode, "binary")(piece_ids).cast("string"))


def _sample_slice(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, samples: int, alpha: float
) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    seeds = batch["seed"].to_numpy().view(np.uint64)
    lattice = Lattice.of(texts, vocabulary, alpha)
    draws = [
        lattice.draw(texts.offsets, mix64(seeds * GOLDEN_GAMMA + np.uint64(i)))
        for i in range(samples)
    ]
    rows = zip(texts.offsets.tolist(), texts.offsets[1:].tolist(), seeds.tolist())
    samples_by_text = [
        sample_without_replacement(lattice, draws, start, end, seed)
        for start, end, seed in rows
    ]

    counts = np.array([len(text_samples) for text_samples in samples_by_text])
    paths, log_probs, log_inclusions = zip(
        *(sample for text_samples in samples_by_text for sample in text_samples)
    )
    piece_ids = to_list_array(
        np.array([len(path) for path in paths]), lattice.pieces[np.concatenate(paths)]
    )
    original_texts = pc.binary_replace_slice(batch["text"], 0, 1, b"").take(
        parent_indices(counts)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(parent_indices(counts)),
            "sample": ranges(np.zeros_like(counts), counts).astype(np.int32),
            "piece_ids": piece_ids,
            "log_prob": pa.array(log_probs, pa.float64()),
            "log_inclusion": pa.array(log_inclusions, pa.float64()),
            "restores_text": pc.equal(
                join_piece_bytes(vocabulary.surfaces, piece_ids), original_texts
            ),
        }
    )
