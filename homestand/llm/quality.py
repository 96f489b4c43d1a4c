"""A quality classifier trained on trusted documents and unlabelled web text, without negative labels.

Each full text is reduced to a profile: its bin for each of a few quality signals. There are only ``NUM_PROFILES``
distinct profiles, so Spark counts all documents by profile and the risk is minimised on that bounded histogram. No
sampling is used, and a score depends only on the text.

Every row is scored, including duplicates and rows with a null id, and null text is treated as empty. Duplicate texts
count once in training. Without trusted documents the model cannot be trained, and every score is 0.5.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp, floor, lit, xxhash64

from homestand.llm.arrays import (
    mark_run_starts,
    parent_indices,
    split_batches_by_bytes,
    window_hashes,
)
from homestand.llm.positive_unlabelled import estimate_prior, minimise_risk
from homestand.llm.spans import let
from homestand.llm.staging import stored
from homestand.llm.tables import utf8_bytes
from homestand.llm.texts import Texts

THRESHOLD = 0.3

# Bin edges for each quality signal.
SIGNALS = {
    "symbol_share": (0.005, 0.02, 0.05, 0.1, 0.2),
    "capital_share": (0.05, 0.1, 0.2, 0.4, 0.7),
    "digit_share": (0.02, 0.1, 0.3),
    "stutter_share": (0.02, 0.05, 0.15, 0.4, 0.7),
    "repeated_trigram_share": (0.02, 0.1, 0.25, 0.5, 0.75),
    "words": (8, 32, 128, 1024),
    "word_length": (3, 4.5, 7, 10),
    "stops_per_word": (0.01, 0.04, 0.3),
}
_LEVELS = tuple(len(edges) + 1 for edges in SIGNALS.values())
NUM_PROFILES = math.prod(_LEVELS)

_LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _UNCOUNTED = range(7)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the class prior used, and each signal bin's contribution to the log-odds of good quality."""

    prior: float | None
    bias: float
    effects: Sequence[Sequence[float]]

    def score(self, profile: Column) -> Column:
        """Convert a :func:`text_profile` to a score from 0 to 1."""

        def compute_logit(profile_id: Column) -> Column:
            logit = lit(self.bias)
            for signal_index, effects in enumerate(self.effects):
                bin_index = (
                    floor(profile_id / math.prod(_LEVELS[signal_index + 1 :]))
                    % _LEVELS[signal_index]
                )
                logit += lit(list(effects))[bin_index]
            return logit

        return 1 / (1 + exp(-let(profile, compute_logit)))


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Fit the classifier and return ``doc_id`` and ``score`` for every row, reading each text once.

    ``trusted`` lists the ``doc_id`` of known good documents. ``prior`` is the fraction of good documents in ``docs``,
    and is estimated if not provided.
    """
    profiled = stored(profile_documents(docs))
    model = fit_quality_model(profiled, trusted, prior)
    return profiled.select("doc_id", model.score(col("profile")).alias("score"))


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all their columns. No text is shuffled."""
    model = fit_quality_model(profile_documents(docs), trusted)
    return docs.where(model.score(text_profile(col("text"))) >= threshold)


def profile_documents(docs: DataFrame) -> DataFrame:
    """Return every row's ``doc_id``, its ``profile`` and a text ``fingerprint`` for deduplication."""
    text = col("text")
    return docs.select(
        "doc_id",
        text_profile(text).alias("profile"),
        xxhash64(utf8_bytes(text)).alias("fingerprint"),
    )


def fit_quality_model(
    profiled: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit on the output of :func:`profile_documents`, using trusted texts as positives and all texts as unlabelled."""
    labels = trusted.select("doc_id", lit(True).alias("trusted"))
    distinct_texts = (
        profiled.join(labels, "doc_id", "left")
        .groupBy("fingerprint", "profile")
        .agg(F.max("trusted").alias("good"))
    )
    histogram = (
        distinct_texts.groupBy("profile")
        .agg(count("good"), count("*"))
        .toArrow()
        .sort_by("profile")
    )
    profiles, positive_counts, unlabelled_counts = (
        column.to_numpy() for column in histogram.columns
    )
    if not positive_counts.any():
        return QualityModel(prior, 0.0, ())

    # Use cumulative (thermometer) encoding so that a bin unseen in training scores like its neighbour.
    encoded_bins = [
        bins[:, None] >= np.arange(1, n)
        for bins, n in zip(np.unravel_index(profiles, _LEVELS), _LEVELS)
    ]
    features = np.hstack([np.ones((len(profiles), 1)), *encoded_bins])
    prior = (
        estimate_prior(features, positive_counts, unlabelled_counts)
        if prior is None
        else prior
    )
    weights = minimise_risk(features, positive_counts, unlabelled_counts, prior)
    weights_by_signal = np.split(weights[1:], np.cumsum([n - 1 for n in _LEVELS[:-1]]))
    return QualityModel(
        prior,
        float(weights[0]),
        [[0.0, *np.cumsum(deltas).tolist()] for deltas in weights_by_signal],
    )


def text_profile(text: Column) -> Column:
    """Return a profile id below ``NUM_PROFILES`` that encodes the text's bin for every signal."""

    def compute_profile(column: pa.Array) -> pa.Array:
        profile_ids = [np.zeros(0, np.int64)]
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": column})], "text"
        ):
            values = _compute_signals(Texts.of(batch["text"]))
            profile_ids.append(
                np.ravel_multi_index(
                    [np.digitize(values[name], SIGNALS[name]) for name in SIGNALS],
                    _LEVELS,
                )
            )
        return pa.array(np.concatenate(profile_ids), pa.int32())

    return arrow_udf(compute_profile, "int")(utf8_bytes(text))


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class. A non-ASCII character counts as one letter."""
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[ord("a") : ord("z") + 1] = classes[0xC0:] = _LETTER
    classes[ord("A") : ord("Z") + 1] = _CAPITAL
    classes[ord("0") : ord("9") + 1] = _DIGIT
    classes[list(b".?")] = _STOP
    classes[list(b",;:'\"()-")] = _PUNCTUATION
    classes[list(b" \t\n\v\f\r")] = classes[0x80:0xC0] = _UNCOUNTED
    return classes


def _compute_signals(texts: Texts) -> dict[str, np.ndarray]:
    num_texts = len(texts.offsets) - 1
    num_classes = _UNCOUNTED + 1
    flat_indices = (
        np.repeat(np.arange(num_texts) * num_classes, np.diff(texts.offsets))
        + _build_byte_classes()[texts.data]
    )
    class_counts = (
        np.bincount(flat_indices, minlength=num_texts * num_classes)
        .reshape(num_texts, num_classes)
        .T
    )
    char_counts = np.maximum(class_counts[:_UNCOUNTED].sum(axis=0), 1)

    words = texts.words()
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    text_indices = parent_indices(word_counts)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    # Pack the text index into the high bits so that a single sort groups duplicate trigrams within each text.
    trigrams = (text_indices[2:] << 40) | (window_hashes(hashes, 3) >> 24).view(
        np.int64
    )
    trigrams = np.sort(trigrams[text_indices[2:] == text_indices[:-2]])
    return {
        "symbol_share": class_counts[_SYMBOL] / char_counts,
        "capital_share": class_counts[_CAPITAL]
        / np.maximum(class_counts[_CAPITAL] + class_counts[_LETTER], 1),
        "digit_share": class_counts[_DIGIT] / char_counts,
        "stutter_share": np.bincount(
            text_indices[~mark_run_starts(hashes, text_indices)], minlength=num_texts
        )
        * inv_word_counts,
        "repeated_trigram_share": np.bincount(
            trigrams[~mark_run_starts(trigrams)] >> 40, minlength=num_texts
        )
        * inv_word_counts,
        "words": word_counts,
        "word_length": char_counts * inv_word_counts,
        "stops_per_word": class_counts[_STOP] * inv_word_counts,
    }
