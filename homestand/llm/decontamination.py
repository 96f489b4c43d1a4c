"""Benchmark decontamination: find and remove text from benchmark items in training documents.

Implemented entirely with the DataFrame API. Words are runs of ASCII letters, digits and non-ASCII characters, with
A to Z lowercased. Null text has no words. Documents with a null id are dropped, and the rest are deduplicated by id
(see :func:`homestand.llm.tables.deduplicate_by_id`). Duplicate items count once. Items with a null id still produce
matches but are omitted from ``item_ids``. Other columns do not affect matching.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substr,
    translate,
    when,
    xxhash64,
)

from homestand.frames import with_column_once
from homestand.llm.sieve import with_admission
from homestand.llm.spans import between, let, merge_spans, span
from homestand.llm.staging import stored
from homestand.llm.tables import deduplicate_by_id

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Overhead per array element in Spark's row format.
_ELEMENT_BYTES = 16
# Each window's first word is hashed into a bucket, capping the broadcast at this many rows per window length.
_PREFIX_SLOTS = 1 << 17


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, merged contaminated word ``spans`` and matching ``item_ids``.

    A window is ``window_words`` consecutive words of a benchmark item, or an entire shorter item. Windows are
    broadcast and joined by hash to the candidates at each document position, then matches are verified on the words.
    Only matches and one row per document are shuffled. If the windows exceed ``max_broadcast_bytes``, a Bloom filter
    of that size is broadcast instead, and only candidates that pass it are shuffled for the join. The result is the
    same either way. An empty benchmark produces no matches.
    """
    windows = stored(_benchmark_windows(benchmark, window_words))
    candidates = _candidate_windows(
        deduplicate_by_id(docs.select("doc_id", "text")), windows, window_words
    )
    if _estimate_size_bytes(windows) <= max_broadcast_bytes:
        windows = broadcast(windows)
    else:
        candidates = _prefilter_candidates(candidates, windows, max_broadcast_bytes)

    start, is_match = col("start"), col("hit")
    return (
        candidates.join(windows, "window_hash", "left")
        .withColumn("hit", col("window") == col("probe"))
        .where(is_match | col("opens_document"))
        .groupBy("doc_id", "n_words")
        .agg(
            collect_list(when(is_match, span(start, start + size("probe")))).alias(
                "spans"
            ),
            collect_set(when(is_match, col("item_ids"))).alias("item_ids"),
        )
        .withColumn("spans", merge_spans(col("spans")))
        .withColumn("item_ids", sort_array(array_distinct(flatten("item_ids"))))
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated documents, or remove only the matched words and their trailing separators.

    The result has the same columns as ``docs``, and clean documents are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(
            f"Either 'documents' or 'spans' can be removed, not {remove!r}."
        )
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, benchmark, window_words)
    matches = stored(contamination.where(size("spans") > 0).select("doc_id", "spans"))
    join_condition = docs["doc_id"] == matches["doc_id"]
    if remove == "documents":
        return docs.join(matches, join_condition, "left_anti")
    text = when(matches["spans"].isNull(), docs["text"]).otherwise(
        _remove_word_spans(docs["text"], matches["spans"])
    )
    return (
        docs.join(matches, join_condition, "left")
        .withColumn("text", text)
        .drop(matches["doc_id"], matches["spans"])
    )


def _tokenize(text: Column) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()
    )
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize(col("text")).alias("words")).where(
        size("words") > 0
    )
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.withColumn("first", explode(window_starts))
        .groupBy(F.slice("words", col("first"), window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("window_hash", xxhash64("window"))
    )


def _candidate_windows(
    docs: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Generate a candidate at each position for every benchmark window length in the same first-word hash bucket.

    ``probe`` is null if the bucket has no benchmark windows or the document has no words.
    """

    def hash_to_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), lit(_PREFIX_SLOTS)).alias("opening")

    prefixes = stored(
        windows.select(
            hash_to_bucket(col("window")[0]), size("window").alias("length")
        ).distinct()
    )
    tokenized = with_column_once(docs, "words", _tokenize(col("text")))
    positions = tokenized.select(
        "doc_id", "words", posexplode_outer("words").alias("start", "word")
    ).select(
        "doc_id",
        "start",
        size("words").cast("long").alias("n_words"),
        hash_to_bucket(col("word")),
        F.slice("words", col("start") + 1, window_words).alias("ahead"),
    )
    candidates = positions.join(broadcast(prefixes), "opening", "left").select(
        "doc_id",
        "start",
        "n_words",
        (coalesce("start", lit(0)) == 0).alias("opens_document"),
        F.slice("ahead", 1, col("length")).alias("probe"),
    )
    return candidates.withColumn("window_hash", xxhash64("probe"))


def _prefilter_candidates(
    candidates: DataFrame, windows: DataFrame, max_bytes: int
) -> DataFrame:
    """Prune candidates with a Bloom filter. Keep each document's first, rekeyed to avoid skew if it cannot match."""
    may_match = col("admitted") & col("probe").isNotNull()
    filtered = with_admission(candidates, windows, "window_hash", max_bytes).where(
        may_match | col("opens_document")
    )
    return filtered.withColumn(
        "window_hash", when(may_match, col("window_hash")).otherwise(xxhash64("doc_id"))
    )


def _estimate_size_bytes(windows: DataFrame) -> int:
    elements = concat("window", col("item_ids").cast("array<string>"))
    row_bytes = octet_length(array_join(elements, "")) + _ELEMENT_BYTES * (
        size(elements) + 4
    )
    return windows.agg(F.sum(row_bytes)).first()[0] or 0


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove word spans by splitting before each word and rejoining the remaining segments.

    A space is prepended so that segment 0 always holds whatever precedes the first word.
    """
    segments = split(
        concat(lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )

    def join_kept_parts(parts: Column) -> Column:
        kept_parts = flatten(
            between(
                spans,
                size(parts) - 1,
                lambda start, count: F.slice(parts, start + 2, count),
            )
        )
        return concat(substr(parts[0], lit(2)), array_join(kept_parts, ""))

    return let(segments, join_kept_parts)
