"""Test secret scanning against Python regexes and a brute-force entropy calculation. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from homestand.llm import queries
from homestand.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretRules,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    stored_rows,
    with_clashing_columns,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
# A random string for these tests, not a real credential.
RANDOM_KEY = "q8Zr3VbN7xLw0TfK2mYd9HsJ"


def find_pattern_matches(text: str | None, whole: bool = False) -> list[tuple]:
    matches = [
        (match.start(0 if whole else group), rank, kind, match.end(group))
        for rank, (kind, (regex, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts_for_secrets(spark, texts, rules=SecretRules()) -> list[list[tuple]]:
    rows = find_secrets(with_clashing_columns(documents(spark, texts)), rules).collect()
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_pattern_matches_are_leftmost_with_code_point_offsets(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "😀",
        "AKIA",
        "ABCDEFG",
    ]
    parts += ["0123abcd", "deadbeef", "-", "\n", "secret="]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=120)) for _ in range(60)),
        "token=token: abcdefghijklmnop",
    ]
    texts.append(" é ".join(f"token={rng.getrandbits(72):x}" for _ in range(3000)))
    for text, findings in zip(texts, scan_texts_for_secrets(spark, texts), strict=True):
        assert [
            secret for secret in findings if secret[0] in SECRET_PATTERNS
        ] == find_pattern_matches(text)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(2), characters.window
    alphabets = [characters.alphabet[: rng.randint(1, 66)] for _ in range(50)]
    runs = [
        "".join(rng.choices(alphabet, k=rng.randint(width, 90)))
        for alphabet in alphabets
    ]

    def entropy(window: str) -> float:
        return -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )

    expected = [
        (run, max(entropy(run[i : i + width]) for i in range(len(run) - width + 1)))
        for run in runs
    ]
    actual_df = documents(spark, [*runs, "abc"]).select(
        "text", peak_entropy(col("text"), characters)
    )
    assert_rows_equal(actual_df, [*expected, ("abc", None)])


def test_entropy_detects_secrets_missed_by_patterns_even_with_low_entropy_padding(
    spark,
):
    findings = scan_texts_for_secrets(
        spark,
        [
            f"é {RANDOM_KEY}== ok",
            "x" * 200 + RANDOM_KEY + "x" * 200,
            "9F3A7C1E5B0D8246AF9C3E71",
        ],
    )
    assert findings == [
        [("entropy_base64", 2, 28)],
        [("entropy_base64", 0, 424)],
        [("entropy_hex", 0, 24)],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_texts = [
        "id 3f2b8c1d-9e4a-4c7b-a650-d17e2f9b0c48",
        "see org/quick-brown-fox/jumps_over/2019/lazy-dog",
        "findQuickBrownFoxByJumpWidth",
        "Zwölf Boxkampfveranstaltungsdirektoren",
        "EXAMPLEq8Zr3VbN7xLw0TfK2m",
        generate_prose(random.Random(3), 50),
    ]
    assert not any(scan_texts_for_secrets(spark, benign_texts))
    assert all(
        scan_texts_for_secrets(spark, benign_texts[:3], SecretRules(allow_list=()))
    )
    findings = scan_texts_for_secrets(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], SecretRules(allow_list=["^q8Z"])
    )
    assert findings == [[], [("assign", 6, 30)]]


def test_redaction_merges_overlapping_secrets_and_preserves_other_data(spark):
    texts = [
        f"😀 token='{'ab12' * 5}' and﻿ {RANDOM_KEY}﻿.",
        f"AKIA{'Q7' * 8}",
        f"AKIA{'Q7' * 8}",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        "😀 token='[SECRET]' and﻿ [SECRET]﻿.",
        "[SECRET]",
        "[SECRET]",
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) + 2)]
    redacted_df = redact_secrets(with_clashing_columns(documents(spark, texts, ids)))
    assert_rows_equal(
        redacted_df, with_clashing_columns(documents(spark, expected, ids))
    )
    assert redact_secrets(documents(spark, [])).count() == 0


def test_secret_report_hashes_pattern_matches_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    expected = []
    for doc_id, text in stored_rows(medium_dir, "documents", "doc_id", "text"):
        matches = find_pattern_matches(text, whole=True)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, match)) for match in matches).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(match[0] == kind for match in matches)
                    for kind in SECRET_PATTERNS
                ),
                digest,
            )
        )
    report_df = queries.secret_report(spark, medium_dir)
    assert_rows_equal(report_df.drop("spans"), expected)
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_report_span_includes_assignment_name_but_min_length_applies_to_value(
    spark, folder
):
    # These credentials are fake.
    documents(spark, [f"😀 Token = '{'ab12' * 4}' password=elevenchars"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    spans = "assign:2:27,hex:11:27"
    assert_rows_equal(
        queries.secret_report(spark, folder),
        [(0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)],
    )
