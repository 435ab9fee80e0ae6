"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from spokewise.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    secret_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    collect_by_doc_id,
    documents,
    read_stored_rows,
    with_conflicting_columns,
    write_data_dir,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
RANDOM_KEY = "q7Zp2Lw9Xc4Vb1Nm8Kd3Rt6Yh5Gf0Js"


def digest(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *[sum(span[2] == kind for span in spans) for kind in RULES],
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_known_patterns_match_brute_force(spark, data_dir, tmp_path):
    texts = [row[1] for row in read_stored_rows(data_dir)] + EDGE_CASE_TEXTS
    texts += [
        "😀😀 PassWord' : 'abcdefgh é API_KEY=1234567 apikey=12345678",
        "token:secret: abcdefghi and ſecret=abcdefghi",
        "AKIA"
        + "Z" * 11
        + " xAKIAAKIA"
        + "Z" * 8
        + " "
        + "a" * 31
        + " token="
        + "0f" * 16,
        ("𝒳 " + "ab" * 16 + "\n") * 20_000,
    ]
    result = secret_spans(spark, write_data_dir(tmp_path, enumerate(texts)))
    assert collect_by_doc_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256"
    ) == dict(enumerate(map(digest, texts)))
    assert_runs_in_the_jvm(result)


@pytest.mark.parametrize(
    "alphabet", CHARACTER_CLASSES, ids=lambda alphabet: alphabet.name
)
def test_sliding_window_entropy_matches_brute_force(spark, alphabet):
    def compute_entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    window_size = alphabet.window
    alphabet_sizes = [1, 2, 5, len(alphabet.characters)] * 10
    texts = [
        "".join(
            rng.choices(
                alphabet.characters[-size:], k=rng.randrange(window_size - 2, 90)
            )
        )
        for size in alphabet_sizes
    ]
    entropy_df = documents(spark, enumerate(texts)).withColumn(
        "bits", peak_entropy(col("text"), alphabet)
    )
    expected = [
        max(
            (
                compute_entropy(text[i : i + window_size])
                for i in range(len(text) - window_size + 1)
            ),
            default=None,
        )
        for text in texts
    ]
    assert collect_by_doc_id(entropy_df, "bits") == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_detects_random_keys_with_low_entropy_padding(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet.characters, k=40))
        for alphabet in CHARACTER_CLASSES
        for _ in range(100)
    ]
    findings_df = find_secrets(
        documents(spark, enumerate(f"é {'A' * 200}{key} x" for key in keys))
    )
    spans = collect_by_doc_id(findings_df.filter("kind = 'entropy'"), "start", "end")
    assert len(spans) >= 297 and set(spans.values()) == {(2, 242)}


def test_allowlist_suppresses_only_entropy_findings(spark):
    texts = [
        "TheQuickBrownFoxJumpsOverTheLazyDog /usr/lib/jvm/2024/zxcv-qwerty_Backup",
        f"3f2b8c1e-9a47-4d06-b5e3-71c0de8a92f4 sha256-{RANDOM_KEY} EXAMPLE{RANDOM_KEY}",
        f"token={RANDOM_KEY}",
    ]
    docs_df = documents(spark, enumerate(texts))
    assert sorted(
        (row.doc_id, row.kind) for row in find_secrets(docs_df).collect()
    ) == [(2, "assign"), (2, "entropy")]
    custom_findings_df = find_secrets(docs_df.filter("doc_id = 2"), allow=["^q7Z"])
    assert [row.kind for row in custom_findings_df.collect()] == ["assign"]
    assert find_secrets(docs_df.filter("doc_id = 0"), allow=[]).count() == 2


def test_spans_are_sorted_by_start_offset(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path, [(1, f"{RANDOM_KEY} passwd=hunter2hunter2"), (2, None)]
    )
    assert collect_by_doc_id(secret_spans(spark, input_dir), "spans") == {
        1: "entropy:0:31,assign:32:53",
        2: "",
    }


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "secret=abcdefgh"),
        (1, "secret=abcdefgh"),
        (None, " secret=abcdefgh"),
        (None, "  secret=abcdefgh"),
    ]
    findings_df = find_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).orderBy("start")
    assert [row[:4] for row in findings_df.collect()] == [
        (1, "assign", 0, 15),
        (None, "assign", 1, 16),
        (None, "assign", 2, 17),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0
