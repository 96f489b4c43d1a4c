"""Tests for byte- and word-level substring deduplication against brute force, and for the underlying algorithms."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homestand.llm import queries
from homestand.llm.arrays import mix64
from homestand.llm.byte_repeats import SuffixArraySearch, remove_repeated_bytes
from homestand.llm.recompression import recompress
from homestand.llm.suffix_array import permuted_lcp, suffix_array
from homestand.llm.word_repeats import RecompressionSearch, remove_repeated_words
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    stored_rows,
    with_clashing_columns,
)

REPETITIVE = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=5),
        st.integers(1, 60),
    )
)


def remove_spans(tokens, removed_indices: set[int]) -> tuple[list[dict], list]:
    spans = [
        list(run)
        for is_removed, run in groupby(range(len(tokens)), removed_indices.__contains__)
        if is_removed
    ]
    retained = [token for i, token in enumerate(tokens) if i not in removed_indices]
    return [{"start": run[0], "end": run[-1] + 1} for run in spans], retained


def bytes_by_brute_force(texts: dict, width: int) -> list[tuple]:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[i : i + width]
        for text in encoded_texts.values()
        for i in range(len(text) - width + 1)
    )
    rows = []
    for doc_id, text in encoded_texts.items():
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        spans, retained = remove_spans(
            text, set(np.flatnonzero(duplicate_mask).tolist())
        )
        rows.append((doc_id, len(text), spans, bytes(retained)))
    return rows


def words_by_brute_force(texts: dict, width: int) -> list[tuple]:
    seen_ngrams, rows = set(), []
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        removed_indices = set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in seen_ngrams:
                removed_indices.update(range(i, i + width))
            seen_ngrams.add(tuple(words[i : i + width]))
        spans, retained = remove_spans(words, removed_indices)
        rows.append((doc_id, len(words), spans, b" ".join(retained).decode()))
    return rows


def make_overlapping_corpus() -> dict:
    rng = random.Random(1)
    passage = generate_prose(rng, 5)
    page = generate_prose(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        page,
        page,
        page.replace(" ", "\n", 40),
        page[:700],
        page[650:],
        passage * 3,
        "a" * 900,
    ]
    texts += [
        f"{generate_prose(rng, 2)} {passage} {generate_prose(rng, 2)}"
        for _ in range(25)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(6)]
    texts += [
        " ".join(
            word for word in generate_words(rng, 6) for _ in range(rng.randint(1, 45))
        )
        for _ in range(5)
    ]
    # Split a passage across two documents to check that matches do not cross document boundaries.
    texts += [
        passage[:150],
        passage[150:],
        "é" * 101,
        "ab " * 21,
        "one two three " * 30,
    ]
    return {rng.randrange(-(10**12), 10**12): text for text in texts}


@given(REPETITIVE)
@settings(deadline=None, max_examples=150)
def test_suffix_array_and_lcp_match_naive_sort(parts):
    text = b"".join(bytes(pattern) * count for pattern, count in parts)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert (
        permuted_lcp(np.frombuffer(text, np.uint8), order)[order].tolist()
        == expected_lcp
    )


def test_suffix_array_sorts_large_shard():
    text = (generate_prose(random.Random(2), 1500) + "z" * 5000).encode()
    order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(order) == list(range(len(text)))
    assert all(
        text[a : a + 6000] < text[b : b + 6000] for a, b in zip(order, order[1:])
    )


@pytest.mark.parametrize(
    "search", [RecompressionSearch(20), RecompressionSearch(3), SuffixArraySearch(20)]
)
@given(parts=REPETITIVE, seed=st.integers(0, 1000))
@settings(deadline=None, max_examples=120)
def test_identical_windows_share_anchor_key_at_distinct_positions(search, parts, seed):
    values = [
        x
        for pattern, count in parts
        for x in pattern * (count if count > 50 else count % 4)
    ] * 2 + [7] * 20
    tokens = np.array(values, np.uint8)
    if isinstance(search, RecompressionSearch):
        tokens = mix64(tokens.astype(np.uint64) + np.uint64(256 * seed))
    anchors_by_window = {}
    for start, (key, position) in enumerate(zip(*search.anchors(tokens), strict=True)):
        prev_anchors = anchors_by_window.setdefault(
            tuple(values[start : start + search.window]), []
        )
        assert all(
            key == prev_key and position != prev_position
            for prev_key, prev_position in prev_anchors[-1:]
        )
        prev_anchors.append((key, position))


def test_recompression_shortens_sequence_and_assigns_context_independent_symbols():
    passage = np.arange(1000, 1400)

    def get_top_level_symbols(padding: int) -> set[int]:
        tokens = mix64(
            np.concatenate([np.arange(padding), passage, np.arange(padding)]).astype(
                np.uint64
            )
        )
        *_, top_level = recompress(tokens, rounds=6)
        return set(
            top_level.names[
                (top_level.lows >= padding)
                & (top_level.highs <= padding + len(passage))
            ].tolist()
        )

    assert (
        get_top_level_symbols(0)
        == get_top_level_symbols(37)
        == get_top_level_symbols(90)
    )
    assert 40 < len(get_top_level_symbols(0)) < 100


@pytest.mark.parametrize(
    ("width", "max_shard_bytes"), [(200, 10**6), (200, 1500), (9, 400)]
)
def test_removes_repeated_bytes_regardless_of_shard_size(spark, width, max_shard_bytes):
    texts = make_overlapping_corpus()
    docs_df = with_clashing_columns(documents(spark, list(texts.values()), list(texts)))
    assert_rows_equal(
        remove_repeated_bytes(docs_df, width, max_shard_bytes),
        bytes_by_brute_force(texts, width),
    )


@pytest.mark.parametrize(
    ("width", "max_shard_bytes"), [(20, 10**6), (20, 1500), (2, 100)]
)
def test_removes_later_ngram_occurrences_regardless_of_shard_size(
    spark, width, max_shard_bytes
):
    texts = make_overlapping_corpus()
    docs_df = with_clashing_columns(documents(spark, list(texts.values()), list(texts)))
    assert_rows_equal(
        remove_repeated_words(docs_df, width, max_shard_bytes),
        words_by_brute_force(texts, width),
    )


@pytest.mark.parametrize(
    ("remove", "brute_force", "width"),
    [
        (remove_repeated_bytes, bytes_by_brute_force, 200),
        (remove_repeated_words, words_by_brute_force, 20),
    ],
)
def test_handles_long_texts_duplicate_rows_null_ids_and_empty_input(
    spark, remove, brute_force, width
):
    long_text = generate_prose(random.Random(3), 7000)
    short_text = generate_prose(random.Random(4), 9)
    texts = {1: long_text + " la" * 20_000, 2: long_text[200_000:], 3: short_text}
    docs_df = documents(
        spark, [*texts.values(), short_text, None, short_text], [1, 2, 3, 3, 3, None]
    )
    assert_rows_equal(remove(docs_df), brute_force(texts, width))
    assert remove(documents(spark, [])).count() == 0


def test_dedup_query_counts_and_hashes_match_brute_force(spark, small_dir):
    texts = dict(stored_rows(small_dir, "documents", "doc_id", "text"))

    def sum_span_lengths(spans: list[dict]) -> int:
        return sum(span["end"] - span["start"] for span in spans)

    expected_byte_rows = [
        (
            doc_id,
            size,
            sum_span_lengths(spans),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in bytes_by_brute_force(texts, 200)
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, small_dir), expected_byte_rows)
    expected_word_rows = [
        (
            doc_id,
            size,
            sum_span_lengths(spans),
            hashlib.sha256(retained.encode()).hexdigest(),
        )
        for doc_id, size, spans, retained in words_by_brute_force(texts, 20)
    ]
    assert_rows_equal(queries.substring_dedup(spark, small_dir), expected_word_rows)
