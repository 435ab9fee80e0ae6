"""Tests for text quality statistics and per-host boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from spokewise.llm.quality import (
    STATISTICS,
    QualityRules,
    apply_quality_rules,
    quality_verdicts,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    collect_by_doc_id,
    documents,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)


def compute_quality_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def verdicts(rows):
    def normalize_line(line):
        return (
            regex.sub(
                r"\p{Nd}", "0", regex.sub(r"[^\p{L}\p{M}\p{Nd}]", "", line.lower())
            )
            or line
        )

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, _, host in rows:
        for line in filter(words_of, text.split("\n")):
            texts_by_host_line[host, normalize_line(line)].add(text)
            texts_by_host[host].add(text)
    for doc_id, text, _, host in rows:
        threshold = min(max(0.005 * len(texts_by_host[host]), 3), 1000)
        n_removed = sum(
            len(words_of(line))
            for line in text.split("\n")
            if len(texts_by_host_line[host, normalize_line(line)]) > threshold
        )
        n_words, *_, n_repeated = stats = compute_quality_stats(text)
        failed = n_words < 20 or 100 * n_repeated > 30 * n_words
        n_remaining = n_words - n_removed
        yield doc_id, (
            *stats,
            failed,
            n_removed,
            not failed and n_remaining >= 20 and 100 * n_remaining >= 30 * n_words,
        )


def test_stored_documents_match_brute_force(spark, data_dir):
    result = quality_verdicts(spark, data_dir)
    assert collect_by_doc_id(
        result, *STATISTICS, "base_failed", "n_removed_words", "kept"
    ) == dict(verdicts(read_stored_rows(data_dir)))
    assert_runs_in_the_jvm(result)


def test_statistics_for_edge_case_and_very_long_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\n#$ <b>",
        generate_random_text(rng, 150_000, 5),
    ]
    texts += [generate_random_text(rng, rng.randrange(60), 2) for _ in range(40)]
    result = collect_by_doc_id(
        apply_quality_rules(documents(spark, enumerate(texts))), *STATISTICS, "text"
    )
    assert result == {
        doc_id: (*compute_quality_stats(text), text)
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("broadcasts", [True, False])
def test_removes_host_boilerplate_and_rejects_documents_with_too_little_content(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(2)
    bodies = [generate_random_text(rng, 30) for _ in range(6)]
    boilerplate = generate_random_text(rng, 90)
    rows = [(i, f"Page {i}, HOME!\n\n{bodies[i]}", "en", "shop") for i in range(3)]
    rows += [
        (3, f"{bodies[3]}\npage 7 home", "en", "shop"),
        (4, f"Page 4, HOME!\n{bodies[4]}", "en", "blog"),
    ]
    rows += [
        (10 + i, f"{boilerplate}\n{generate_random_text(rng, length)}", "en", None)
        for i, length in enumerate([5, 38, 39, 200])
    ]
    result = collect_by_doc_id(
        apply_quality_rules(documents(spark, rows)), "text", "n_removed_lines", "kept"
    )
    assert [result[doc_id] for doc_id in (0, 3, 4)] == [
        (f"\n{bodies[0]}", 1, True),
        (bodies[3], 1, True),
        (rows[4][1], 0, True),
    ]
    assert [result[doc_id][1:] for doc_id in range(10, 14)] == [
        (1, False),
        (1, False),
        (1, True),
        (1, True),
    ]


def test_boilerplate_threshold_scales_with_host_size(spark):
    rng = random.Random(3)
    host_sizes = {"small": 10, "middle": 50, "large": 200}
    rows = [
        (
            size * 1000 + i,
            generate_random_text(rng, 25)
            + "\nin five" * (i < 5)
            + "\nin nine" * (i < 9),
            "en",
            host,
        )
        for host, size in host_sizes.items()
        for i in range(size)
    ]
    rules = QualityRules(line_share=0.1, line_floor=2, line_ceiling=8)
    result = collect_by_doc_id(
        apply_quality_rules(documents(spark, rows), rules=rules), "n_removed_lines"
    )
    assert [result[size * 1000] for size in host_sizes.values()] == [2, 1, 1]


def test_preserves_duplicates_null_ids_and_extra_columns(spark):
    text = generate_random_text(random.Random(4), 40)
    rows = [(doc_id, text) for doc_id in [1, 1, None, None, *range(2, 20)]]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [(row.text, row.kept) for row in result] == [(text, True)] * len(rows)
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
