"""Quality filtering: remove boilerplate lines repeated within a host and reject documents with little other content.

Uses only built-in DataFrame functions. Lines are counted by hash; the texts are shuffled at most once,
to join them with the results, and not at all if the caller does not select the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    crc32,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.llm.columns import (
    WORD_PATTERN,
    join_results,
    bind_once,
    read_documents,
    row_key,
    text_or_empty,
)
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage

_REPEAT_WINDOW = 8
_HASH_PRIME = 2_147_483_629
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate if it occurs in more than ``line_share`` of its host's documents. That threshold is
    clamped between ``line_floor`` and ``line_ceiling`` documents. A document needs ``min_words`` words both
    before and after boilerplate removal, and must retain ``min_kept_percent`` of its words. At most
    ``max_repeat_percent`` of its words may be covered by 8-grams that repeat within the document.
    """

    line_share: float = 0.005
    line_floor: int = 3
    line_ceiling: int = 1000
    min_words: int = 20
    min_kept_percent: int = 30
    max_repeat_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add text statistics and quality flags.

    The added columns are those of :func:`text_statistics`, computed on the input; ``n_removed_lines`` and
    ``n_removed_words``; ``base_failed`` (too short or repetitive); ``depleted`` (too little text left after
    boilerplate removal); and ``kept`` (neither flag is set). They replace input columns of the same names.

    Lines are normalised for comparison: lowercased, stripped to letters and digits, and with every digit
    mapped to 0. A line with no letters or digits is compared verbatim, and blank lines are preserved.
    Documents with identical text are counted once, so copies and duplicate rows do not inflate line
    frequencies, and all get the same result. A null host is treated as a regular host value. A null text
    stays null and, like an empty one, is rejected. Ids may be null.
    """
    key = row_key("text", host)
    temp_column = "_" * max(map(len, docs.columns)) + "measured"

    def build_output_columns(removed: Column) -> dict[str, Column]:
        statistics = {name: col(temp_column)["counts"][name] for name in STATISTICS}
        n_words = statistics["n_words"]
        n_removed_words = coalesce(removed["n_words"], lit(0))
        n_remaining = n_words - n_removed_words
        repetitive = (
            100 * statistics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | repetitive
        depleted = removed.isNotNull() & (
            (n_remaining < rules.min_words)
            | (100 * n_remaining < rules.min_kept_percent * n_words)
        )
        return {
            "text": when(removed.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), removed["line_nos"])
            ),
            **statistics,
            "n_removed_lines": coalesce(array_size(removed["line_nos"]), lit(0)).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    # Wrap in a generator so this is evaluated once, at this point in the plan, regardless of downstream filters.
    keyed_stats = explode(
        array(
            struct(key.alias("key"), text_statistics(text_or_empty()).alias("counts"))
        )
    )
    boilerplate = _find_boilerplate(
        docs.select(key.alias("key"), xxhash64(host).alias("host"), "text"), rules
    )
    return join_results(
        docs.withColumn(temp_column, keyed_stats),
        col(temp_column).key,
        boilerplate,
        build_output_columns,
    ).drop(temp_column)


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``line_nos`` and total ``n_words`` of lines above the host's threshold, per affected document."""
    line = col("line")
    exploded = docs.select(
        "key", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line_columns = {
        "line": _line_hash(line),
        "n_words": size(array_remove(_split_on_whitespace(line), "")),
    }
    lines = cut_lineage(
        exploded.filter(line.rlike(WORD_PATTERN)).withColumns(line_columns)
    )

    n_docs = count_distinct("key.content")
    threshold = least(
        greatest(n_docs * rules.line_share, lit(rules.line_floor)),
        lit(rules.line_ceiling),
    )
    thresholds = cut_lineage(lines.groupBy("host").agg(threshold.alias("limit")))
    line_counts = lines.groupBy("host", "line").agg(n_docs.alias("n_docs"))
    candidates = line_counts.filter(
        col("n_docs") > min(rules.line_floor, rules.line_ceiling)
    )
    frequent = skew_safe_left_join(
        candidates, thresholds, ["host"], spread_by=["line"]
    ).filter(col("n_docs") > col("limit"))

    flagged = skew_safe_left_join(
        lines, cut_lineage(frequent.drop("limit")), ["host", "line"], spread_by=["key"]
    )
    removed = collect_set(struct("line_no", "n_words"))
    by_document = flagged.dropna(subset="n_docs").groupBy("key")
    return by_document.agg(
        removed["line_no"].alias("line_nos"),
        _array_sum(removed["n_words"]).alias("n_words"),
    )


def _line_hash(line: Column) -> Column:
    normalised = regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{M}\p{Nd}]+", ""), r"\p{Nd}", "0"
    )
    return bind_once(
        normalised, lambda text: xxhash64(when(text != "", text).otherwise(line))
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return transform(remaining_indices, lambda i: get(lines, i))

    return array_join(bind_once(split(text, "\n"), filter_lines), "\n")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    The fields are ``n_words``; ``word_chars`` (code points in those words); ``n_symbols`` (occurrences of
    ``#*$%&|<>``); ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and ``n_repeat_words``
    (words covered by 8-grams that occur more than once).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(parts: Column, words: Column) -> Column:
        counts = (
            size(words),
            length(text) - (size(parts) - 1),
            regexp_count(text, lit("[#*$%&|<>]")),
            bind_once(lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *[
                count.cast("long").alias(name)
                for name, count in zip(STATISTICS, counts, strict=True)
            ]
        )

    return bind_once(
        _split_on_whitespace(text),
        lambda parts: bind_once(
            array_remove(parts, ""), partial(compute_statistics, parts)
        ),
    )


def _split_on_whitespace(text: Column) -> Column:
    """Split on each whitespace character, keeping empty strings. This is faster than matching words with a regex."""
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. ``key`` must be the values' primary sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated eight-word windows.

    The first half of a repeated window also repeats, so only windows whose first-half hash recurs are compared
    as text. Most texts have too few repeated halves to form even one window and skip the sort.
    """
    half_size = _REPEAT_WINDOW // 2
    n_words = size(words)

    def hash_half_windows(word_hashes: Column) -> Column:
        def combine_hashes(start: Column) -> Column:
            return reduce(
                add,
                [
                    shiftleft(get(word_hashes, start + i), 9 * i)
                    for i in range(half_size)
                ],
            )

        return transform(sequence(lit(0), n_words - half_size), combine_hashes)

    def build_window(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(2 * half_size)),
            )
        )

    def count_repeats(half_hashes: Column) -> Column:
        packed = transform(
            half_hashes, lambda value, start: shiftleft(value % _HASH_PRIME, 32) + start
        )
        candidates = _keep_duplicates_by_key(
            packed, lambda value: shiftright(value, 32)
        )
        starts = transform(
            candidates, lambda value: value.bitwiseAND(0xFFFFFFFF).cast("int")
        )
        windows = transform(
            F.filter(starts, lambda start: start <= n_words - _REPEAT_WINDOW),
            build_window,
        )
        exact_count = bind_once(
            sort_array(
                _keep_duplicates_by_key(windows, lambda value: value["text"])["start"]
            ),
            count_covered_words,
        )
        return when(_count_duplicates(half_hashes) > half_size, exact_count).otherwise(
            0
        )

    word_hashes = transform(words, lambda word: crc32(word.cast("binary")))
    return when(
        n_words > _REPEAT_WINDOW,
        bind_once(bind_once(word_hashes, hash_half_windows), count_repeats),
    ).otherwise(0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, removed boilerplate counts and quality flags."""
    results = apply_quality_rules(read_documents(spark, data_dir))
    return results.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )
