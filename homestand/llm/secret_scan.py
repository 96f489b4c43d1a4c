"""Secret scanning using regex patterns and sliding-window Shannon entropy.

All logic uses row-level column expressions, so a scan needs no shuffle. Every input row produces a result, including
duplicates and rows with a null ID. Null or empty text has no secrets. Positions are zero-based code point offsets.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    get,
    least,
    lit,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from homestand.llm.spans import between, let, merge_spans, running_totals


@dataclass(frozen=True)
class Pattern:
    """Regex rule: flags capture ``group`` if it has at least ``min_length`` characters. The group must end the match."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flags a run of ``alphabet`` if any substring of length ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidates(self) -> Pattern:
        """Pattern matching runs of at least ``window`` characters, including any trailing padding."""
        char_set = "".join(f"\\x{{{ord(char):x}}}" for char in self.alphabet)
        return Pattern(
            self.kind, f"(?<![{char_set}])[{char_set}]{{{self.window},}}+={{0,2}}"
        )


# Credential assignments, AWS access key IDs, and long lowercase hex strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Pattern("access", "AKIA[A-Z0-9]{14,}"),
    Pattern("hex", "[0-9a-f]{16,}"),
)

# Random 20-character strings average 3.4 bits per character in hex and 4.0 in base64.
# The thresholds are two standard deviations below these means.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.75,
    ),
)

# High-entropy false positives: UUIDs; placeholders and sequential characters; camelCase identifiers; and words and
# numbers, alone or delimited as in paths, slugs and constants.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme|redacted|abcdefgh|01234567)",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+|By|Id|In|Of|On|Or|To)++[0-9]{0,4}=*$",
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++[0-9]{0,4}+|[A-Z]++[0-9]{0,4}+|[0-9]++)(?:[+/_=-]++|$))++$",
)

REDACTION = "[SECRET]"


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. ``allow_list`` contains regexes and suppresses entropy findings only.

    With ``whole_matches``, each span covers the full regex match, such as the key name preceding a secret.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row. See :func:`secret_spans`."""
    return docs.select(
        "doc_id", explode(array(secret_spans(col("text"), rules))).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = REDACTION
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``marker``. Everything else, including null text, is unchanged."""
    text = col("text")

    def extract_clean_segments(spans: Column, utf32: Column) -> Column:
        """Return the text between spans. Fixed-width UTF-32 allows random access without scanning from the start."""
        segments = between(
            spans,
            F.length(text),
            lambda start, count: substring(utf32, 4 * start + 1, 4 * count),
        )
        # Prepend a space before decoding each segment, otherwise a leading byte order mark would be dropped.
        padded = transform(
            segments, lambda segment: decode(concat(lit(b"\0\0\0 "), segment), "UTF-32")
        )
        return transform(padded, lambda segment: substr(segment, lit(2)))

    def redact_spans(spans: Column) -> Column:
        clean_segments = let(
            encode(text, "UTF-32"), lambda utf32: extract_clean_segments(spans, utf32)
        )
        return when(size(spans) > 0, array_join(clean_segments, marker)).otherwise(text)

    return docs.withColumn(
        "text", let(merge_spans(secret_spans(text, rules)), redact_spans)
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return a text's secrets as (``kind``, ``start``, ``end``) structs, sorted by start and then by rule order.

    Matches of the same kind are leftmost and non-overlapping. Entropy findings inside the preceding span are dropped.
    """
    text = coalesce(text, lit(""))
    allow_regex = "|".join(f"(?:{regex})" for regex in rules.allow_list) or "(?!)"

    def make_entropy_filter(char_class: CharacterClass) -> Callable[[Column], Column]:
        return lambda run: ~run.rlike(allow_regex) & (
            peak_entropy(run, char_class) >= char_class.min_bits
        )

    detectors = [(pattern, lambda _: lit(True)) for pattern in rules.patterns]
    detectors += [
        (char_class.candidates, make_entropy_filter(char_class))
        for char_class in rules.classes
    ]
    findings = concat(
        *(
            _match_spans(text, rank, *detector, rules.whole_matches)
            for rank, detector in enumerate(detectors)
        )
    )

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["rank"] < len(rules.patterns))
                | (i == 0)
                | (get(spans, i - 1)["end"] < span["end"])
            )

        return F.filter(spans, should_keep)

    secrets = let(sort_array(findings), drop_redundant_spans)
    return transform(
        secrets,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return a run's maximum sliding-window entropy in bits per character, or null if it is shorter than the window.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. The sum is maintained
    incrementally: each step updates only the counts and terms of the entering and leaving characters.
    """
    width = char_class.window
    terms = [count * math.log2(max(count, 1)) for count in range(width + 1)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            entering = codes[i]
            leaving = coalesce(get(codes, i - width), lit(-1))
            counts = acc["counts"]
            decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0.0)
            total = acc["total"] + when(
                entering != leaving, deltas[counts[entering]] - decrement
            ).otherwise(0.0)
            incremented = _increment_at(counts, entering, 1)
            new_counts = let(
                incremented,
                lambda arr: when(leaving < 0, arr).otherwise(
                    _increment_at(arr, leaving, -1)
                ),
            )
            return make_state(
                new_counts, total, least(acc["lowest"], when(i >= width - 1, total))
            )

        initial = make_state(
            array_repeat(lit(0), len(char_class.alphabet)),
            lit(0.0),
            lit(None).cast("double"),
        )
        return aggregate(transform(codes, lambda _, i: i), initial, step)["lowest"]

    alphabet_indices = transform(
        split(run, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    return (
        math.log2(width)
        - let(array_remove(alphabet_indices, -1), find_min_total) / width
    )


def _increment_at(counts: Column, index: Column, delta: int) -> Column:
    tail = F.slice(counts, index + 2, size(counts))
    return concat(F.slice(counts, 1, index), array(counts[index] + delta), tail)


def _match_spans(
    text: Column,
    rank: int,
    pattern: Pattern,
    predicate: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Return the spans of accepted matches. End offsets are the cumulative lengths of the gaps and matches."""
    regex = lit(pattern.regex)

    def length_if_accepted(value: Column) -> Column:
        return when(
            (F.length(value) >= pattern.min_length) & predicate(value), F.length(value)
        )

    def make_span(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": lit(rank),
            "end": end,
            "kind": lit(pattern.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_spans(lengths: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(lengths))
        matches = regexp_extract_all(text, regex, 0)
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = when(
            array_max(lengths).isNotNull(),
            F.slice(running_totals(strides), 2, size(lengths)),
        )
        if whole_matches:
            lengths = zip_with(
                lengths,
                matches,
                lambda length, match: when(length.isNotNull(), F.length(match)),
            )
        spans = zip_with(lengths, coalesce(ends, array().cast("array<int>")), make_span)
        return F.filter(spans, lambda span: span["start"].isNotNull())

    return let(
        transform(regexp_extract_all(text, regex, pattern.group), length_if_accepted),
        locate_spans,
    )
