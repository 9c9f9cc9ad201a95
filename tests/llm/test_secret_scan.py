"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from playmart.llm.queries import secret_findings
from playmart.llm.secret_scan import redact_secrets, with_secrets
from tests.compare import assert_rows
from tests.llm.corpora import documents, edge_case_rows, read_corpus_rows, write_corpus

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
TUTORIAL = "k3y9Fr0mD0cs"
LEAKED = "z8Qw3Lp0Xv7b"
BARE = "tk_9fK2mQ7xW4pL8zR1vB6n"
COMMON = "id_4hT6yU8jM2nB5vC9xZ3q"


def reference_findings(text):
    findings = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in findings)
    counts = [
        sum(pattern_index == target_index for _, pattern_index, _ in findings)
        for target_index in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture
def owned(spark):
    """Build documents where all owners share a tutorial key and a bare ID, and one owner repeats a leaked key and a token."""
    rows = [
        (n, f"token = {TUTORIAL} {COMMON}", "en", f"owner{n % 4}", 0) for n in range(40)
    ]
    rows += [
        (n, f"🙂 secret: '{LEAKED}' then {BARE}.", "en", "owner0", 0)
        for n in range(40, 70)
    ]
    rows += [
        (70, "password=your_password_1a2b3c", "en", None, 0),
        (71, "a_long_identifier_version_2", "en", "x", 0),
    ]
    return documents(spark, [*rows, rows[40], *edge_case_rows()])


def test_base_findings_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "🙂",
        "AKIA",
        "Z9" * 3,
        "0f" * 8,
        "x.y",
    ]
    rows = [(-n, "".join(rng.choices(fragments, k=40))) for n in range(1, 400)]
    rows += [
        (-500, "token=token: abcdefgh"),
        (-501, "token=1234567 token=12345678"),
        (-502, ("é" + "a1" * 16) * 3000),
    ]
    rows += [
        *edge_case_rows(),
        rows[0],
        (None, rows[1][1]),
        *read_corpus_rows(sample_dir, "documents", "doc_id", "text"),
    ]
    findings_df = secret_findings(spark, write_corpus(tmp_path, documents=rows))
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
    base_findings = [
        (*row[:5], re.sub(r"owned:\d+:\d+,?", "", row.spans).rstrip(","))
        for row in findings_df.collect()
    ]
    assert_rows(
        base_findings, [(doc_id, *reference_findings(text)) for doc_id, text in rows]
    )


def test_owner_count_distinguishes_examples_from_live_credentials(owned, as_if_large):
    scanned_df = with_secrets(owned)
    assert scanned_df.columns == owned.columns
    rows = scanned_df.collect()
    secrets = {row.doc_id: list(map(tuple, row.secrets)) for row in rows}
    assert len(rows) == owned.count()
    assert secrets[0] == [("assign", 0, 20, "example", 4, 40)]
    live_fields = ("live", 1, 30)
    assert secrets[40] == [
        ("assign", 2, 23, *live_fields),
        ("owned", 11, 23, *live_fields),
        ("owned", 30, 53, *live_fields),
    ]
    assert secrets[70] == [("assign", 0, 29, "uncertain", 1, 1)]
    assert secrets[71] == secrets[9000] == secrets[None] == []


@pytest.mark.parametrize("keep_examples", [False, True])
def test_redaction_masks_only_detected_secrets(owned, keep_examples):
    expected_texts = {n: "🙂 <SECRET>' then <SECRET>." for n in range(40, 70)} | {
        70: "<SECRET>"
    }
    expected_texts |= (
        {} if keep_examples else {n: f"<SECRET> {COMMON}" for n in range(40)}
    )
    expected_updates = {
        n: {"text": text, "n_chars": len(text)} for n, text in expected_texts.items()
    }
    redacted_df = redact_secrets(
        owned, keep_examples=keep_examples, length_column="n_chars"
    )
    assert redacted_df.dtypes == owned.dtypes
    assert_rows(
        redacted_df,
        [
            (row.asDict() | expected_updates.get(row.doc_id, {})).values()
            for row in owned.collect()
        ],
    )


def test_live_verdict_requires_three_letter_digit_transitions_and_seven_distinct_chars(
    spark,
):
    expected_verdicts = {
        "a1b2cdee": "live",
        "ab12cdef": "uncertain",
        "a1b2cddd": "uncertain",
        "0a1b2c3d" * 200_000: "live",
    }
    scanned_df = with_secrets(
        documents(
            spark, [(n, f"token={value}") for n, value in enumerate(expected_verdicts)]
        )
    )
    assert_rows(
        scanned_df.select("doc_id", F.col("secrets")[0]["verdict"]),
        list(enumerate(expected_verdicts.values())),
    )


def test_credential_after_invalid_utf8_is_fully_redacted(spark):
    # Synthetic corruption: both bytes are UTF-8 lead bytes with no continuation bytes.
    corrupt_bytes = b"\xf0 one \xe2 two " + b"0f" * 16 + b" end"
    raw_df = spark.createDataFrame(
        [(1, "a", corrupt_bytes)], "doc_id long, source string, text binary"
    )
    redacted_df = redact_secrets(
        raw_df.withColumn("text", F.col("text").cast("string"))
    )
    assert redacted_df.first().text == "\ufffd one \ufffd two <SECRET> end"
