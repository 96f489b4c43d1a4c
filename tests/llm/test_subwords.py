"""Test segmentation sampling against exhaustive enumeration, and round trips through the SentencePiece library."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from homestand.llm import queries
from homestand.llm.piece_vocabulary import PieceVocabulary, default_model_path
from homestand.llm.subwords import decode_pieces, sample_segmentations
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    stored_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(default_model_path())


def compute_segmentation_probabilities(
    text: str, vocabulary: PieceVocabulary, alpha: float
) -> dict[tuple, float]:
    model = SentencePieceProcessor(model_file=default_model_path())

    def list_segmentations(suffix: str) -> list[tuple]:
        splits = [
            (model.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        valid_splits = [
            (piece, tail) for piece, tail in splits if piece != model.unk_id()
        ]
        return (
            [
                (piece, *tail_ids)
                for piece, tail in valid_splits
                for tail_ids in list_segmentations(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in list_segmentations(model.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_requesting_too_many_samples_returns_each_segmentation_once(spark, vocabulary):
    expected = compute_segmentation_probabilities("the  sun", vocabulary, 0.5)
    sampled_df = sample_segmentations(
        documents(spark, ["the  sun"]), vocabulary, samples=len(expected) + 5
    )
    rows = [
        (tuple(row.piece_ids), math.exp(row.log_prob), row.log_inclusion)
        for row in sampled_df.collect()
    ]
    assert_rows_equal(rows, [(ids, prob, 0.0) for ids, prob in expected.items()])


def test_samples_follow_sampling_without_replacement_and_inclusion_scores_are_unbiased(
    spark, vocabulary
):
    num_trials = 8000
    probs = compute_segmentation_probabilities("in a", vocabulary, 0.1)
    rows = sample_segmentations(
        documents(spark, ["in a"] * num_trials), vocabulary, samples=3, alpha=0.1
    ).collect()
    counts = Counter((row["sample"], tuple(row.piece_ids)) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row.piece_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )
    assert len({(row.doc_id, tuple(row.piece_ids)) for row in rows}) == 3 * num_trials
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert counts[0, ids] / num_trials == pytest.approx(prob, abs=0.02)
        assert counts[1, ids] / num_trials == pytest.approx(second_draw_prob, abs=0.02)
        assert estimates[ids] == pytest.approx(prob, abs=0.02)


def test_edge_case_samples_decode_to_original_text(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "a" * 3000,
        "梦" * 500 + "𓀀\r\n",
        generate_prose(random.Random(1), 30_000),
        "<s> </s>",
    ]
    sampled_df = sample_segmentations(
        with_clashing_columns(documents(spark, texts)), vocabulary, samples=3
    )
    rows = sampled_df.withColumn(
        "decoded", decode_pieces(col("piece_ids"), vocabulary)
    ).collect()
    model = SentencePieceProcessor(model_file=default_model_path())
    assert all(
        row.decoded == (texts[row.doc_id] or "") == model.decode(row.piece_ids)
        for row in rows
        if row.piece_ids
    )
    assert [tuple(row)[1:] for row in rows if row.doc_id < 2] == [
        (0, [], 0.0, 0.0, True, "")
    ] * 2
    assert all(row.restores_text for row in rows)
    assert len({(row.doc_id, tuple(row.piece_ids)) for row in rows}) == len(rows)
    assert {row.doc_id for row in rows} == set(range(len(texts)))


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    text = generate_prose(random.Random(2), 10)

    def sample_ids(df, doc_id: str, seed: int = 42) -> list:
        sampled_df = sample_segmentations(df, vocabulary, seed=seed).where(
            f"doc_id <=> {doc_id}"
        )
        return sorted(row.piece_ids for row in sampled_df.collect())

    docs_df = documents(
        spark, ["other words", text, text, text, text], [1, 7, 8, 8, None]
    ).coalesce(1)
    assert (
        sample_ids(docs_df, "7")
        == sample_ids(documents(spark, [text], [7]), "7")
        != sample_ids(docs_df, "7", seed=1)
    )
    assert (
        sample_ids(docs_df, "7")
        != sample_ids(docs_df, "8")[::2]
        == sample_ids(docs_df, "8")[1::2]
    )
    assert (
        len(sample_ids(docs_df, "null")) == 2
        and sample_ids(docs_df.limit(0), "7") == []
    )


def test_decode_pieces_handles_sentencepiece_ids_and_nulls(spark, vocabulary):
    text = "Grüße,  世界 😀\n"
    ids = SentencePieceProcessor(model_file=default_model_path()).encode(
        text, add_bos=True, add_eos=True
    )
    ids_df = spark.createDataFrame(
        [(ids,), (None,), ([5, None],), ([],)], "ids array<int>"
    )
    assert_rows_equal(
        ids_df.select(decode_pieces(col("ids"), vocabulary)),
        [(text,), (None,), (None,), ("",)],
    )


def test_query_encodes_all_documents_without_truncation(spark, small_dir, vocabulary):
    sampled_df = queries.sampled_segmentations(spark, small_dir)
    decoded_df = sampled_df.select(
        "doc_id", decode_pieces(col("piece_ids"), vocabulary)
    )
    assert_rows_equal(
        decoded_df, stored_rows(small_dir, "documents", "doc_id", "text") * 2
    )
