"""Detect credentials in text using regex patterns for known formats and entropy for unknown ones.

Uses only built-in DataFrame functions. Texts are scanned in their input partitions; only matches are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    overlay,
    position,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from spokewise.llm.columns import (
    join_results,
    bind_once,
    matches,
    read_documents,
    row_key,
    text_or_empty,
)

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8

# Known secret formats: an assignment to a credential keyword, a cloud access key id, a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
SECRET_KINDS = (*SECRET_PATTERNS, "entropy")

# Common false positives of the entropy check: words, numbers and paths with no letter adjacent to a
# digit; UUIDs; integrity hashes; placeholders; and sequential characters.
ALLOW_LIST = (
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefgh|01234567",
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``characters`` if any sliding ``window`` has at least ``bits`` of entropy."""

    name: str
    characters: str
    window: int
    bits: float

    def __post_init__(self):
        if not 0 < self.window < 128:
            raise ValueError("a window has 1 to 127 characters")

    @property
    def pattern(self) -> str:
        return f"{_build_char_class_regex(self.characters)}{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=24, bits=3.1),
    CharacterClass(
        "base36", string.ascii_uppercase + string.digits, window=20, bits=3.4
    ),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", window=24, bits=3.9
    ),
)


def _build_char_class_regex(characters: str) -> str:
    """Build a regex character class that matches the given characters, using code point ranges."""
    codes = set(map(ord, characters))
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return (
        "["
        + "".join(rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends))
        + "]"
    )


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run of the class's characters.

    A window of ``w`` characters with counts ``c`` has entropy ``log2(w) - sum(c * log2(c)) / w``. Each step
    changes two counts, so the sum is updated incrementally. Returns null if the run is shorter than the window.
    """
    width = char_class.window
    terms = [count * math.log2(max(count, 1)) for count in range(width + 1)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            entering = get(symbols, index)
            leaving = get(symbols, index - width)
            total = acc["total"]
            counts = acc["counts"]
            is_full = index >= width
            total -= when(is_full, deltas[_get_count(counts, leaving) - 1]).otherwise(0)
            counts = when(is_full, _update_count(counts, leaving, -1)).otherwise(counts)
            total += deltas[_get_count(counts, entering)]
            counts = _update_count(counts, entering, 1)
            return build_state(
                counts, total, when(index >= width - 1, least(acc["least"], total))
            )

        initial_state = build_state(
            lit(bytes(len(char_class.characters))), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            transform(symbols, lambda _, index: index), initial_state, slide_window
        )["least"]

    symbols = transform(
        matches(run, "."),
        lambda character: position(character, lit(char_class.characters)),
    )
    return math.log2(width) - bind_once(symbols, compute_min_total) / width


def _get_count(counts: Column, symbol: Column) -> Column:
    """Read a symbol's count. Counts use one byte each because Spark updates binary values much faster than arrays."""
    return F.ascii(substr(counts, symbol, lit(1)).cast("string"))


def _update_count(counts: Column, symbol: Column, delta: int) -> Column:
    return overlay(
        counts, char(_get_count(counts, symbol) + delta).cast("binary"), symbol
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, code point range ``[start, end)``, ``alphabet``, ``entropy``.

    Each of the :data:`SECRET_PATTERNS` is matched independently, left to right and without overlaps. An
    assignment match spans both the name and the value, which must have at least eight characters. Candidates
    for the ``entropy`` kind are maximal runs of characters from any class. A candidate is reported if it matches
    no pattern in ``allow`` and contains a window that reaches its class's threshold; ``alphabet`` is the first
    such class. Findings of different kinds may overlap.

    Null and empty texts produce no findings, duplicate rows are reported once, and ``doc_id`` may be null. Other
    columns are ignored. The secret values are not included in the result.
    """
    null_score = lit(None).cast("struct<alphabet: string, entropy: double>")

    def scan_known_pattern(kind: str) -> Column:
        def validate_match(match: Column) -> Column:
            long_enough = (
                length(regexp_extract(match, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
            )
            return struct(
                (long_enough if kind == "assign" else lit(True)).alias("found"),
                null_score.alias("peak"),
            )

        return _scan(kind, SECRET_PATTERNS[kind], validate_match)

    def check_entropy(candidate: Column) -> Column:
        is_allowed = (
            candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow))
            if allow
            else lit(False)
        )
        peak = when(
            ~is_allowed,
            coalesce(
                *[_score_candidate(candidate, char_class) for char_class in classes]
            ),
        )
        return bind_once(
            peak,
            lambda score: struct(score.isNotNull().alias("found"), score.alias("peak")),
        )

    scans = [scan_known_pattern(kind) for kind in SECRET_PATTERNS]
    if classes:
        characters = "".join(c.characters for c in classes)
        min_window = min(c.window for c in classes)
        scans.append(
            _scan(
                "entropy",
                f"(?<!{_build_char_class_regex(characters)}){_build_char_class_regex(characters)}{{{min_window},}}",
                check_entropy,
            )
        )

    scanned = docs.select(row_key("text").alias("key"), inline(concat(*scans)))
    deduped = scanned.repartition("key").dropDuplicates(["key", "kind", "match_no"])
    spans = deduped.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("match_no")),
    )
    start = col("end") - col("length")
    return spans.filter("verdict.found").select(
        "key.doc_id", "kind", start.alias("start"), "end", "verdict.peak.*"
    )


def _scan(
    kind: str, pattern: str, evaluate_match: Callable[[Column], Column]
) -> Column:
    """Return a pattern's matches in order. ``advance`` is the distance from the previous match's end to this one's."""

    def build_entries(match_list: Column, gaps: Column) -> Column:
        return transform(
            match_list,
            lambda match, index: struct(
                lit(kind).alias("kind"),
                index.alias("match_no"),
                length(match).alias("length"),
                (length(get(gaps, index)) + length(match)).alias("advance"),
                evaluate_match(match).alias("verdict"),
            ),
        )

    def locate_matches(match_list: Column) -> Column:
        gaps = when(size(match_list) > 0, split(text_or_empty(), pattern))
        return bind_once(gaps, lambda parts: build_entries(match_list, parts))

    return bind_once(matches(text_or_empty(), pattern), locate_matches)


def _score_candidate(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the class name and the peak entropy of its runs in a candidate, or null if below the threshold."""
    peak = array_max(
        transform(
            matches(candidate, char_class.pattern),
            lambda run: peak_entropy(run, char_class),
        )
    )
    class_name = lit(char_class.name).alias("alphabet")
    return bind_once(
        peak,
        lambda bits: when(
            bits >= char_class.bits, struct(class_name, bits.alias("entropy"))
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by kind, a digest of the known-pattern spans, and all spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir)
    rank = array_position(lit(list(SECRET_KINDS)), col("kind"))
    span = struct(
        "start",
        rank.alias("rank"),
        "kind",
        concat_ws(":", "kind", "start", "end").alias("label"),
    )
    spans_by_doc = (
        find_secrets(docs)
        .groupBy(col("doc_id").alias("key"))
        .agg(sort_array(collect_list(span)).alias("spans"))
    )

    def build_columns(result: Column) -> dict[str, Column]:
        def get_labels(*kinds: str) -> Column:
            return F.filter(
                coalesce(result["spans"], array()),
                lambda span: span["kind"].isin(*kinds),
            )["label"]

        return {
            **{
                f"n_{kind}": size(get_labels(kind)).cast("long")
                for kind in SECRET_PATTERNS
            },
            "base_sha256": sha2(array_join(get_labels(*SECRET_PATTERNS), ","), 256),
            "spans": array_join(get_labels(*SECRET_KINDS), ","),
            "n_entropy": size(get_labels("entropy")).cast("long"),
        }

    return join_results(
        docs.select("doc_id"), col("doc_id"), spans_by_doc, build_columns
    )
