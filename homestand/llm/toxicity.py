"""Toxicity scoring with a lexicon learned from labels, fuzzy matching and context weighting.

Each row is scored independently on its full text, including duplicate rows and rows with a null ID. Null text is
treated as empty. Labels that are null, have a null ID or match no document are ignored, and conflicting labels resolve
to toxic. Without labels, only caller-supplied terms are matched and the default calibration applies. Other columns
are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    decode,
    desc,
    encode,
    exp,
    lit,
    log1p,
    make_valid_utf8,
)

from homestand.llm.arrays import (
    SLICE_BYTES,
    mark_run_starts,
    columns_to_numpy,
    parent_indices,
    split_batches_by_bytes,
    window_hashes,
)
from homestand.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from homestand.llm.positive_unlabelled import sigmoid
from homestand.llm.staging import bounded_sample, scratch
from homestand.llm.texts import Texts
from homestand.llm.toxic_terms import (
    HITS_TYPE,
    Spellings,
    TermFinder,
    edit_budget,
    normalise_term,
)

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 200_000

# Logistic regression parameters: the intercept and the coefficients of log(1 + evidence) and log(1 + n_words).
DEFAULT_CALIBRATION = (-3.0, 5.0, 0.0)

# Priors: the expected number of toxic terms, and the probability that a text containing one is toxic.
_EXPECTED_TERMS = 100
_TERM_PRECISION = 0.95
# Keep low-confidence terms at a low weight, because several in one text still provide evidence.
_MIN_LOG_ODDS = -3.0
# Term weights at edit distances 0, 1 and 2, before discounting for matches in clean documents.
_SPELLING_WEIGHTS = (1.0, 0.9, 0.7)
# Minimum number of clean documents a fuzzy match must appear in to be allowlisted.
_BENIGN_DOCUMENT_THRESHOLD = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic terms, their weights at edit distances 0 to 2, an allowlist of similar words, and score calibration."""

    terms: Sequence[str]
    weights: Sequence[Sequence[float]]
    innocent: Sequence[str] = ()
    calibration: Sequence[float] = DEFAULT_CALIBRATION

    @classmethod
    def of_terms(
        cls, terms: Sequence[str], innocent: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a word list, without labels."""
        normalised = [normalise_term(term) for term in terms]
        return cls(
            normalised,
            [_SPELLING_WEIGHTS] * len(normalised),
            [normalise_term(word) for word in innocent],
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score documents, returning ``doc_id``, ``n_words``, ``hits``, ``evidence`` (hit weight sum) and ``score``."""
        broadcast = docs_df.sparkSession.sparkContext.broadcast(
            {"lexicon": (self.terms, self.weights, self.innocent)}
        )

        def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Workers cache broadcast values, so storing the finder there reuses its automaton states across tasks.
            if "finder" not in broadcast.value:
                broadcast.value["finder"] = TermFinder(*broadcast.value["lexicon"])
            for batch in split_batches_by_bytes(batches, "text"):
                n_words, hits = broadcast.value["finder"].find(batch["text"])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_words": n_words, "hits": hits}
                )

        hits_df = _prepare_documents(docs_df).mapInArrow(
            find_hits, f"doc_id long, n_words long, hits {HITS_TYPE}"
        )
        evidence_df = hits_df.withColumn(
            "evidence", aggregate("hits.weight", lit(0.0), lambda acc, x: acc + x)
        )
        log_odds = sum(
            coefficient * feature
            for coefficient, feature in zip(self.calibration, _calibration_features())
        )
        return evidence_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    known_terms: Sequence[str] = (),
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Learn terms, spelling weights and calibration from ``labels_df``, which has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_labelled_rows`` labelled documents are sampled by ID hash, which bounds the data that is broadcast
    and collected. In addition to ``known_terms``, the model contains up to ``max_terms`` terms in descending order of
    confidence, and up to ``max_terms`` allowlisted words.
    """
    valid_labels_df = labels_df.where(
        col("doc_id").isNotNull() & col("toxic").isNotNull()
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    with scratch(docs_df) as stage:
        sampled_labels_df = F.broadcast(
            stage(bounded_sample(doc_labels_df, "doc_id", max_labelled_rows))
        )
        labelled_df = stage(
            _prepare_documents(docs_df).join(sampled_labels_df, "doc_id")
        )
        # Drop near-duplicates so that rare words in a heavily duplicated toxic text are not learned as terms.
        representatives_df = (
            _near_duplicate_signatures(labelled_df)
            .groupBy("family", "toxic")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        deduplicated_df = labelled_df.join(
            F.broadcast(stage(representatives_df.select("doc_id").distinct())), "doc_id"
        )
        vocabulary_df = stage(_document_counts(deduplicated_df))
        term_probs = _select_candidate_terms(vocabulary_df, max_terms) | {
            normalise_term(term): 1.0 for term in known_terms
        }
        model = _fit_spelling_weights(
            term_probs,
            stage(_find_fuzzy_matches(vocabulary_df, list(term_probs))),
            max_terms,
        )

        evidence_df = (
            model.score(deduplicated_df)
            .groupBy("doc_id")
            .agg(*(F.max(n).alias(n) for n in ("evidence", "n_words")))
        )
        examples = (
            evidence_df.join(sampled_labels_df, "doc_id")
            .select("doc_id", "toxic", *_calibration_features())
            .toArrow()
        )
    _, labels, *features = (
        column.to_numpy() for column in examples.sort_by("doc_id").columns
    )
    return replace(model, calibration=_calibrate(np.column_stack(features), labels))


def _prepare_documents(docs_df: DataFrame) -> DataFrame:
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs_df.select(col("doc_id").cast("long"), text.alias("text"))


def _calibration_features() -> list[Column]:
    return [lit(1.0), log1p("evidence"), log1p("n_words")]


def _near_duplicate_signatures(labelled_df: DataFrame) -> DataFrame:
    """Compute a signature from each text's min and max word trigram hashes. Near-duplicates usually share it."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = Texts.of(batch["text"]).words()
            trigram_hashes = window_hashes(words.hashes(), 3).view(np.int64)
            signatures = batch["doc_id"].to_numpy().copy()
            for row in np.flatnonzero(np.diff(words.offsets) >= 3):
                doc_hashes = trigram_hashes[
                    words.offsets[row] : words.offsets[row + 1] - 2
                ]
                signatures[row] = doc_hashes.min() ^ doc_hashes.max()
            yield batch.select(["doc_id", "toxic"]).append_column(
                "family", pa.array(signatures)
            )

    return labelled_df.mapInArrow(
        compute_signatures, "doc_id long, toxic boolean, family long"
    )


def _document_counts(labelled_df: DataFrame) -> DataFrame:
    """Compute each word's document frequency in the ``toxic`` and ``clean`` classes."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 4 * SLICE_BYTES):
            tokens = Spellings.of(batch["text"])
            words = tokens.words().dictionary_encode()
            doc_word_keys = np.sort(
                parent_indices(np.diff(tokens.first_words())) << 32
                | words.indices.to_numpy()
            )
            doc_word_keys = doc_word_keys[mark_run_starts(doc_word_keys)]
            bins = (
                2 * (doc_word_keys & 0xFFFFFFFF)
                + columns_to_numpy(batch, "toxic")[0][doc_word_keys >> 32]
            )
            counts = np.bincount(bins, minlength=2 * len(words.dictionary))
            yield pa.record_batch(
                {"word": words.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
            )

    partial_counts_df = labelled_df.mapInArrow(
        count_documents, "word binary, toxic long, clean long"
    )
    totals_df = partial_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    return totals_df.withColumn("word", decode("word", "UTF-16LE"))


def _select_candidate_terms(
    vocabulary_df: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the top candidate words, mapped to their posterior probability of being a toxic term."""
    vocabulary_size, n_toxic, n_clean = vocabulary_df.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean or n_toxic / (n_toxic + n_clean) >= _TERM_PRECISION:
        return {}
    base_rate = n_toxic / (n_toxic + n_clean)
    log_odds = (
        math.log(min(_EXPECTED_TERMS / vocabulary_size, 0.1))
        + col("toxic") * math.log(_TERM_PRECISION / base_rate)
        + col("clean") * math.log((1 - _TERM_PRECISION) / (1 - base_rate))
    )
    candidates_df = vocabulary_df.select("word", log_odds.alias("log_odds")).where(
        col("log_odds") > _MIN_LOG_ODDS
    )
    top_candidates = (
        candidates_df.orderBy(desc("log_odds"), "word").limit(max_terms).collect()
    )
    return {
        word: float(sigmoid(word_log_odds)) for word, word_log_odds in top_candidates
    }


def _find_fuzzy_matches(vocabulary_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the words that match a term inexactly, with the term index (``term``) and edit distance (``edits``)."""
    max_edits = [edit_budget(term) for term in terms]

    def match_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms, max_edits)
        for batch in batches:
            words = Texts.of(batch["letters"])
            term_ids, edits = lexicon.match(
                words.data.view("<u2"), words.offsets[:-1] // 2, words.offsets[1:] // 2
            )
            matched = batch.append_column("term", pa.array(term_ids)).append_column(
                "edits", pa.array(edits)
            )
            yield matched.drop_columns("letters").filter(
                (term_ids != NO_TERM) & (edits > 0)
            )

    encoded_df = vocabulary_df.withColumn("letters", encode("word", "UTF-16LE"))
    return encoded_df.mapInArrow(
        match_words, "word string, toxic long, clean long, term int, edits int"
    )


def _fit_spelling_weights(
    term_probs: dict[str, float], matches_df: DataFrame, max_allowlist_size: int
) -> ToxicityModel:
    """Allowlist fuzzy matches common in clean documents, and discount the rest by their share of clean occurrences."""
    is_benign = (col("clean") >= _BENIGN_DOCUMENT_THRESHOLD) & (
        col("clean") > col("toxic")
    )
    allowlist = (
        matches_df.where(is_benign)
        .orderBy(desc("clean"), "word")
        .limit(max_allowlist_size)
        .collect()
    )
    weights = np.outer(list(term_probs.values()), _SPELLING_WEIGHTS)
    variant_counts_df = (
        matches_df.where(~is_benign).groupBy("term", "edits").sum("toxic", "clean")
    )
    for term_id, edits, n_toxic, n_clean in variant_counts_df.collect():
        weights[term_id, edits] *= ((n_toxic + 1) / (n_toxic + n_clean + 1)) ** 2
    weights = np.minimum.accumulate(weights, axis=1)
    return ToxicityModel(
        list(term_probs), weights.tolist(), [row["word"] for row in allowlist]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards the default calibration."""
    prior = np.array(DEFAULT_CALIBRATION)
    coefficients = prior
    for _ in range(100):
        scores = sigmoid(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (scores - labels) + coefficients - prior
        )
        coefficients = coefficients - step / max(
            1.0, np.abs(features @ step).max(initial=0.0) / 2
        )
    return coefficients.tolist()
