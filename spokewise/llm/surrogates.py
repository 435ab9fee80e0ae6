"""Pseudonymise PII with keyed, format-preserving surrogates that are consistent across a corpus.

A surrogate keeps its entity's type and format: digits map to digits, vowels and consonants map to others of
the same script, and case and punctuation are preserved. Card numbers keep their network digit and Luhn checksum,
phone numbers and IBANs their country, email addresses their top-level domain, and names their gender. IBANs
get valid check digits, and IPv6 addresses keep their first group and their zeros. The mapping is one-to-one:
every mention of an entity gets the same surrogate regardless of formatting, and distinct entities never collide.

Uses only built-in DataFrame functions. Surrogates are assigned to the distinct entities, and the texts are
shuffled at most once, for the join with their replacements.
"""

from __future__ import annotations

import hmac
import logging
from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spokewise.llm import entities
from spokewise.llm.columns import (
    join_results,
    bind_once,
    matches,
    read_documents,
    row_key,
)
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage

KEY_SETTING = "spark.spokewise.surrogateSecret"
_INSECURE_DEFAULT_KEY = "not a secret"
_FORMAT_PRESERVING_PASSES = 4
_CANDIDATES_PER_RETRY = 8

# Replacement alphabets for lowercase text, by pattern: digits, then each script's vowels and other letters.
_ALPHABETS = {
    r"\d": "0123456789",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αειοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    "[aeiouyà-åè-ïò-öù-ü]": "aeiou",
    r"\p{L}": "bcdfghklmnprstvw",
}

_HEX_ALPHABETS = {"[1-9]": "123456789", "[a-f]": "abcdef"}

_log = logging.getLogger(__name__)


def get_secret_key(spark: SparkSession) -> str:
    """Return the key configured in :data:`KEY_SETTING`, falling back to an insecure default meant only for testing."""
    if not (key := spark.conf.get(KEY_SETTING, None)):
        _log.warning(
            "%s is not set: anyone can test guesses against these surrogates",
            KEY_SETTING,
        )
    return key or _INSECURE_DEFAULT_KEY


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the number of replaced mentions as ``n_replaced``.

    Email and IP addresses, IBANs, and phone, card and social security numbers are detected by pattern. A name is
    detected by a title or a common given name, and its parts are then replaced throughout that document.
    The result is deterministic for a given key and corpus.

    Texts with no mentions, including null and empty ones, are unchanged. Duplicate rows and rows with a
    null id are processed normally. Empty input gives empty output, and other columns pass through,
    except that an existing ``n_replaced`` is overwritten.
    """
    mentions = cut_lineage(_extract_mentions(docs))
    surrogates = assign_surrogates(
        mentions.filter(col("kind") != "given_name").select("kind", "entity"), key
    )
    replacements = skew_safe_left_join(
        mentions, surrogates, ["kind", "entity"], spread_by=["key"]
    ).withColumn("written", _written(key))
    replacements_by_doc = replacements.groupBy("key", "has_names").agg(
        sort_array(collect_list(struct("mention_no", "written")))["written"].alias(
            "written"
        ),
        F.count("kind").alias("n_replaced"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        gaps = _scan(split, result["has_names"])
        rewritten = array_join(
            zip_with(gaps, result["written"], lambda a, b: concat_ws("", a, b)), ""
        )
        return {
            "text": when(result.isNull(), col("text")).otherwise(rewritten),
            "n_replaced": coalesce(result["n_replaced"], lit(0)),
        }

    return join_results(docs, row_key("text"), replacements_by_doc, build_columns)


def _scan(regex_func, has_names: Column) -> Column:
    """Match or split the text on the PII pattern and, if it contains names, on every capitalised word too."""
    with_words = regex_func(
        col("text"), f"{entities.PII_PATTERN}|{entities.CAPITALISED_WORD_PATTERN}"
    )
    return when(has_names, with_words).otherwise(
        regex_func(col("text"), entities.PII_PATTERN)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each document's matches in order. ``kind`` is null for capitalised words not in any of its names."""

    def find_mentions(names: Column) -> Column:
        parts = array_except(
            matches(array_join(names, " "), entities.CAPITALISED_WORD_PATTERN),
            lit(list(entities.TITLES)),
        )
        result = struct(
            parts.alias("name_parts"), _scan(matches, size(parts) > 0).alias("mentions")
        )
        return F.filter(array(result), lambda entry: size(entry["mentions"]) > 0)

    doc_mentions = docs.select(
        row_key("text").alias("key"),
        inline(
            bind_once(matches(col("text"), entities.FULL_NAME_PATTERN), find_mentions)
        ),
    )
    doc_mentions = cut_lineage(doc_mentions.dropDuplicates(["key"]))
    exploded = doc_mentions.select(
        "key",
        (size("name_parts") > 0).alias("has_names"),
        posexplode("mentions").alias("mention_no", "mention"),
    )
    name_parts = doc_mentions.select(
        "key", explode("name_parts").alias("mention"), lit(True).alias("in_name")
    )

    kind = entities.classify_mention(col("mention"))
    is_pii = col("in_name") | ~col("mention").rlike(r"^[^@\d]+$")
    classified = exploded.join(name_parts, ["key", "mention"], "left").withColumn(
        "kind", when(is_pii, kind)
    )
    return classified.withColumn(
        "entity", entities.normalise_entity(col("kind"), col("mention"))
    ).drop("in_name")


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``(kind, entity)`` a ``surrogate`` unique among the entities and surrogates of its kind.

    Each pass generates candidates for pending entities, drops those already in use, and resolves collisions in
    favour of the smallest entity. If a format is nearly exhausted, later passes lengthen it to ensure termination.
    """
    pending = cut_lineage(mentions.distinct())
    reserved = pending.toDF("kind", "surrogate")
    assigned = []
    for pass_no in count():
        attempts = pending.withColumn(
            "offer", explode(lit(list(range(_CANDIDATES_PER_RETRY if pass_no else 1))))
        )
        seed = _keyed_hash(key, concat_ws(":", "kind", lit(pass_no), "offer", "entity"))
        padding = max(pass_no - _FORMAT_PRESERVING_PASSES + 1, 0)
        candidates = cut_lineage(
            attempts.withColumn(
                "surrogate", bind_once(seed, lambda s: _generate_candidate(s, padding))
            )
        )
        is_gendered = (col("kind") == "surname") & col("surrogate").rlike(
            entities.GENDERED_ENDING
        )
        available = candidates.filter(~is_gendered).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        selected = available.groupBy("kind", "entity").agg(
            min_by("surrogate", "offer").alias("surrogate")
        )
        assigned.append(
            cut_lineage(
                selected.groupBy("kind", "surrogate").agg(
                    F.min("entity").alias("entity")
                )
            )
        )
        reserved = reserved.union(assigned[-1].drop("entity"))
        pending = cut_lineage(
            pending.join(assigned[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _keyed_hash(key: str, message: Column) -> Column:
    inner, outer = (
        lit(hmac.digest(key.encode(), label, "sha256").hex())
        for label in (b"inner", b"outer")
    )
    return sha2(concat(outer, sha2(concat(inner, message), 256)), 256)


def _generate_candidate(seed: Column, padding: int) -> Column:
    """Generate a candidate surrogate for the row's entity from a seed, lengthened by ``padding`` steps."""
    kind, entity = col("kind"), col("entity")
    tld = regexp_extract(entity, r"\.[^.]+$", 0)
    template = (
        when(
            kind == "email",
            concat(lit("na" * padding), left(entity, length(entity) - length(tld))),
        )
        .when(kind == "surname", concat(entity, repeat(right(entity, lit(2)), padding)))
        .when(kind == "card", concat(substr(entity, lit(3)), lit("0" * padding)))
        .when(kind == "iban", substr(entity, lit(5)))
        .otherwise(concat(entity, lit("0" * padding)))
    )

    def finalise_candidate(randomised: Column) -> Column:
        card = concat(left(entity, lit(1)), randomised)
        check_digit = pmod(
            _luhn_sum(entity) - _luhn_sum(concat(card, lit("0"))), lit(10)
        )
        return (
            when(kind == "email", concat(randomised, tld))
            .when(kind == "card", concat(card, check_digit))
            .when(kind == "iban", _build_iban(left(entity, lit(2)), upper(randomised)))
            .otherwise(randomised)
        )

    return (
        when(kind == "ip", _generate_ip_address(entity, seed, padding))
        .when(kind == "ipv6", _generate_ipv6_address(entity, seed, padding))
        .otherwise(bind_once(_randomise_characters(template, seed), finalise_candidate))
    )


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _randomise_characters(
    template: Column, seed: Column, alphabets: Mapping[str, str] = _ALPHABETS
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        alphabet = coalesce(
            *[
                when(character.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ],
            character,
        )
        return bind_once(
            alphabet,
            lambda chars: substr(
                chars, _random_index(seed, index, length(chars)) + 1, lit(1)
            ),
        )

    return array_join(transform(matches(template, "."), replace_character), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return aggregate(
        transform(matches(reverse(digits), r"\d"), weight_digit),
        lit(0),
        lambda total, term: total + term,
    )


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN whose check digits make account + country + check digits equal 1 modulo 97, reading A as 10."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    check_digits = 98 - aggregate(
        matches(concat(account, country, lit("00")), "."), lit(0), update_remainder
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_ipv6_address(entity: Column, seed: Column, fallback_level: int) -> Column:
    """Generate an expanded IPv6 address that keeps the entity's first group and, unless falling back, its zeros."""
    if fallback_level:
        return concat_ws(
            ":", left(entity, lit(4)), matches(left(seed, lit(28)), "....")
        )
    return concat(
        left(entity, lit(4)),
        _randomise_characters(substr(entity, lit(5)), seed, _HEX_ALPHABETS),
    )


def _generate_ip_address(entity: Column, seed: Column, fallback_level: int) -> Column:
    """Generate an IPv4 address with the entity's octet lengths. On exhaustion, fall back to any IPv4, then IPv6."""
    if fallback_level > 2:
        return concat_ws(":", lit("2001:db8"), matches(left(seed, lit(24)), "...."))

    def generate_octet(original: Column, index: Column) -> Column:
        width = lit(0) if fallback_level else length(original)
        return (
            lit([0, 0, 10, 100])[width]
            + _random_index(seed, index, lit([256, 10, 90, 156])[width])
        ).cast("string")

    return array_join(transform(split(entity, r"\."), generate_octet), ".")


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the names of each script and gender, with no fixed points or collisions."""
    name_map = {}
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        name_map.update(zip(cycle, cycle[1:] + cycle[:1]))
    return name_map


def _match_ipv6_compression(
    mention: Column, entity: Column, surrogate: Column
) -> Column:
    """Apply the mention's zero compression to an IPv6 surrogate, or leave it expanded if the zero positions differ."""
    mention_groups = entities.expand_ipv6_groups(mention)
    groups = zip_with(
        mention_groups, split(surrogate, ":"), lambda old, new: right(new, length(old))
    )
    same_zeros = regexp_replace(entity, "[^0]", "x") == regexp_replace(
        surrogate, "[^0]", "x"
    )
    return when(
        same_zeros, regexp_replace(array_join(groups, ":"), "::+", "::")
    ).otherwise(surrogate)


def _written(key: str) -> Column:
    """Format the row's surrogate to match the case and punctuation of its mention."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    def substitute_chars(pattern: str, characters: Column) -> Column:
        parts = zip_with(
            split(mention, pattern),
            matches(characters, "."),
            lambda a, b: concat_ws("", a, b),
        )
        return array_join(parts, "")

    cased_surrogate = array_join(
        zip_with(matches(mention, "."), matches(surrogate, "."), match_case), ""
    )
    digits = entities.extract_digits(mention)
    number = substitute_chars(
        r"\d", concat(left(digits, length(digits) - length("entity")), surrogate)
    )
    name_map = str_to_map(
        lit(
            ",".join(
                f"{old}:{new}" for old, new in _build_given_name_mapping(key).items()
            )
        )
    )
    return (
        when(kind.isNull(), mention)
        .when(kind == "given_name", name_map[mention])
        .when(
            kind == "surname",
            concat(
                cased_surrogate, regexp_extract(mention, entities.GENDERED_ENDING, 0)
            ),
        )
        .when(kind == "email", cased_surrogate)
        .when(kind == "ip", surrogate)
        .when(
            kind == "ipv6",
            match_case(
                mention, _match_ipv6_compression(mention, col("entity"), surrogate)
            ),
        )
        .when(kind == "iban", substitute_chars(r"\S", surrogate))
        .otherwise(number)
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its number of replacements."""
    pseudonymised = replace_personal_data(
        read_documents(spark, data_dir), get_secret_key(spark)
    )
    return pseudonymised.select("doc_id", "text", "n_replaced")
