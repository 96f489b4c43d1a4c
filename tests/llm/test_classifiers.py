"""Tests for the quality and toxicity classifiers: held-out accuracy, internals and edge cases. Insults are synthetic."""

import random
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from homestand.llm import queries
from homestand.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from homestand.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    profile_documents,
    score_quality,
)
from homestand.llm.tables import read_corpus_table
from homestand.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    with_clashing_columns,
)

SCORERS = [
    (queries.quality_scores, "quality", 5, 0),
    (queries.toxicity_scores, "toxic", 3, 1),
]


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = generate_words(rng, 80)
    return rng.choice(
        [
            " ## ".join(words),
            " ".join(words).upper(),
            " ".join(sorted(words[:4] * 20)),
            "7 41 " * 60,
        ]
    )


@pytest.mark.parametrize(("query", "label", "folds", "fold"), SCORERS)
def test_predicts_held_out_labels(spark, large_dir, query, label, folds, fold):
    scores_df = query(spark, large_dir).select(
        "doc_id", "held_out", "score", "predicted"
    )
    rows = scores_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_corpus_table(spark, large_dir, "documents").count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for value in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row[label] == value]
        assert np.mean([row.predicted == value for row in held_out_rows]) > 0.9
        # Corrupted text derived from a toxic document keeps the toxic label even if no insults remain.
        classifiable_rows = [
            row
            for row in held_out_rows
            if (label, value, row.quality) != ("toxic", 1, 0)
        ]
        assert np.mean([row.predicted == value for row in classifiable_rows]) > 0.97


@pytest.mark.parametrize(("query", "label", "folds", "fold"), SCORERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, folder, query, label, folds, fold
):
    is_held_out = crc32(col("doc_id").cast("string")) % folds == fold
    flipped = when(is_held_out, 1 - col(label)).otherwise(col(label))
    read_corpus_table(spark, small_dir, "labels").withColumn(
        label, flipped
    ).write.parquet(f"{folder}/labels.parquet")
    docs_df = read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{folder}/documents.parquet")
    assert_rows_equal(
        *(
            query(spark, data_dir).select("doc_id", "score")
            for data_dir in (folder, small_dir)
        )
    )


@pytest.mark.parametrize("good", [300, 800])
def test_estimates_prior_and_filters_low_quality_without_negative_labels(spark, good):
    rng = random.Random(good)
    texts = [
        (
            generate_prose(rng, rng.randint(3, 20))
            if i < good
            else f"{generate_corrupted_text(rng)} {i}"
        )
        for i in range(1000)
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    trusted_df = docs_df.where(f"doc_id < {good} and doc_id % 3 = 0")
    assert fit_quality_model(
        profile_documents(docs_df), trusted_df
    ).prior == pytest.approx(good / 1000, abs=0.06)
    assert_rows_equal(
        filter_by_quality(docs_df, trusted_df), docs_df.where(f"doc_id < {good}")
    )


def test_quality_scoring_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 20_000),
        "twice",
        "twice",
        "nameless",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 60, 60, None])
    )
    scores = score_quality(
        docs_df, docs_df.where("doc_id = 50 or doc_id is null")
    ).collect()
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]
    assert {
        score for _, score in score_quality(docs_df, docs_df.limit(0)).collect()
    } == {0.5}
    assert score_quality(docs_df.limit(0), docs_df).count() == 0


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


@given(
    *[st.lists(st.text("abé", min_size=1, max_size=11), min_size=1, max_size=12)] * 2
)
@settings(deadline=None, max_examples=150)
def test_fuzzy_lexicon_finds_nearest_term_within_max_edit_distance(terms, words):
    words = (
        words
        + [term[1:] + "x" for term in terms]
        + [term[1::-1] + term[2:] for term in terms]
    )
    ends = np.cumsum([len(word) for word in words])
    codes = np.array([ord(char) for word in words for char in word])
    matches, edits = FuzzyLexicon(terms, [len(term) // 4 for term in terms]).match(
        codes, np.append(0, ends[:-1]), ends
    )
    for word, term_index, distance in zip(words, matches, edits):
        candidates = [
            (edit_distance(word, t), i)
            for i, t in enumerate(terms)
            if edit_distance(word, t) <= len(t) // 4
        ]
        assert (distance, term_index) == min(candidates, default=(0, NO_TERM))


def test_detects_misspelled_insults_and_downweights_quotations(spark):
    abusive = [
        "You numbskull!",
        "you nmubskul",
        "What a D1MW1T, a real dim*it.",
        "Such a dimwitt and a numskull.",
    ]
    benign = [
        'The witness repeated "you numbskull, you dimwit" to the court.',
        "She said the words dimwit and numbskull are rude.",
        "„Du dimwit“, stand dort, « numbskull » aussi.",
        "You dimmit the lights, you dimmit them twice.",
        "You oak, you oak.",
    ]
    model = ToxicityModel.of_terms(["Numbskull", "dimwit", "oaf"], innocent=["dimmit"])
    rows = sorted(model.score(documents(spark, abusive + benign)).collect())
    assert [row.score >= THRESHOLD for row in rows] == [True] * len(abusive) + [
        False
    ] * len(benign)
    assert [tuple(hit)[:5] for hit in rows[1].hits] == [
        ("numbskull", 4, 12, 2, "addressed")
    ]
    assert [{hit.context for hit in row.hits} for row in rows[4:7]] == [
        {"quoted"},
        {"reported"},
        {"quoted"},
    ]


def test_low_weight_misspellings_accumulate_evidence(spark):
    model = ToxicityModel(
        ["snarfle", "grubworten"], [(0.3, 0.27, 0.21), (1.0, 0.225, 0.175)]
    )
    # Synthetic insults; the misspellings are intentional.
    (row,) = model.score(
        documents(spark, ["snarfel snarfl snarfles grubwortem grubwrten grbwortn"])
    ).collect()
    assert [hit.edits for hit in row.hits] == [1, 1, 1, 1, 1, 2]
    assert (
        row.evidence == pytest.approx(3 * 0.27 + 2 * 0.225 + 0.175)
        and row.score >= THRESHOLD
    )


def test_learns_benign_near_matches_of_low_weight_terms(spark):
    # Synthetic words: an insult, its intentional misspelling and a benign word with a similar spelling.
    rng = random.Random(7)
    injected_words = {0: "snarfle", 1: "snaffle", 2: "snaffle", 4: "snaffle"}
    texts = [f"{generate_prose(rng, 3)} {injected_words.get(i, '')}" for i in range(60)]
    labels_df = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert (
        model.weights[model.terms.index("snarfle")][0] < 0.3
        and "snaffle" in model.innocent
    )
    (row,) = model.score(documents(spark, ["snarfel snaffle"])).collect()
    assert [tuple(hit)[:4] for hit in row.hits] == [("snarfle", 0, 7, 1)]


def test_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    rng = random.Random(5)
    terms = ["grubwort", "snarfle", "plonkit"]
    texts = [
        f"{generate_prose(rng, 3)} {' '.join(rng.sample(terms, 2)) * (i % 8 == 0)} {generate_prose(rng, 3)}"
        for i in range(400)
    ]
    texts += [f"{texts[0]} heirloom"] * 60
    labels = [(i, int(i % 8 == 0 or i >= 400)) for i in range(460)] + [
        (1, None),
        (None, 1),
        (999, 1),
        (0, 0),
    ]
    model = fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(model.terms[:3]) == set(terms) and "heirloom" not in model.terms


def test_toxicity_scoring_handles_edge_cases_without_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 20_000) + " you dimwit",
        "@",
        "@",
        "nameless",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 60, 60, None])
    )
    empty_labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    rows = (
        fit_toxicity_model(docs_df, empty_labels_df, known_terms=["dimwit"])
        .score(docs_df)
        .collect()
    )
    assert len(rows) == len(texts) and [
        row.doc_id for row in rows if row.score >= THRESHOLD
    ] == [50]
    assert (
        fit_toxicity_model(docs_df.limit(0), empty_labels_df)
        .score(docs_df)
        .where("score >= 0.1")
        .count()
        == 0
    )
