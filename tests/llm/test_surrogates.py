"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from ipaddress import IPv6Address

import pytest
import regex

from spokewise.llm.entities import GIVEN_NAMES
from spokewise.llm.surrogates import (
    assign_surrogates,
    pseudonymised_texts,
    replace_personal_data,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    collect_by_doc_id,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)

CASES = {
    "email": "Write to Kim.Lee42@mail.example.org or kim.lee42@MAIL.example.org.",
    "phone": "+1 (202) 555-0143 / 202-555-0143 / +49 30 901820",
    "card": "4111 1111 1111 1111 is 4111111111111111, not 4111111111111112",
    "iban": "DE89 3704 0044 0532 0130 00, DE89370400440532013000, GB82 WEST 1234 5698 7654 32",
    "ipv6": "2001:db8::8a2e:370:7334 2001:0DB8:0000:0000:0000:8A2E:0370:7334 fe80::1c",
    "crowded": " ".join(f"fd00::{i}" for i in range(1, 10)),
    "lookalikes": "face::add at 12:30:45, 2024:05:17, MAC 2a:00:5e:00:53:af, DE89 3704, ab12:2001:1:2:3:4:5:6:7",
    "other": "from 192.0.2.14, id 078-05-1120",
    "names": "Maria Lopez met John O'Brien. Later Ms. Lopez thanked John. Lopez left.",
    "family": "Иван Петров и Анна Петрова; Νίκος Παπαδόπουλος, Ελένη Παπαδοπούλου",
    "elsewhere": "Dr. Lopez: 202.555.0143",
    "clean": "Lopez wrote version 1.2.3.4.5 on 2024-05-17; pi is 3.1415926535897932 @ home. The End",
    "long": "mail a@example.com now\n" * 20_000,
}


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [*CASES.values(), *EDGE_CASE_TEXTS]
    result = collect_by_doc_id(
        replace_personal_data(documents(spark, enumerate(texts)), "a key"), "text"
    )
    return {
        name: result[doc_id] for doc_id, name in enumerate([*CASES, *EDGE_CASE_TEXTS])
    }


def get_character_pattern(text):
    return regex.sub(
        r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", re.sub(r"\d", "9", text))
    )


def luhn_checksum(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
    )


def test_surrogates_preserve_format(rewritten):
    for name in ("email", "phone", "card", "iban", "ipv6", "other", "long"):
        assert (
            get_character_pattern(rewritten[name]) == get_character_pattern(CASES[name])
            and rewritten[name] != CASES[name]
        )
    ip_address = re.search(r"[\d.]{7,}", rewritten["other"])[0]
    assert ip_address != "192.0.2.14" and max(map(int, ip_address.split("."))) < 256
    assert "078-05-1120" not in rewritten["other"]


def test_entity_maps_to_same_surrogate_across_formats(rewritten):
    first, second = re.fullmatch(
        r"Write to (\S+\.org) or (\S+\.org)\.", rewritten["email"]
    ).groups()
    assert first.lower() == second.lower() != "kim.lee42@mail.example.org"
    international, national, foreign = (
        re.sub(r"\D", "", phone) for phone in rewritten["phone"].split("/")
    )
    assert (
        international == "1" + national
        and national == re.sub(r"\D", "", rewritten["elsewhere"])
        and foreign.startswith("49")
    )


def test_card_surrogates_preserve_network_and_luhn_checksum(rewritten):
    spaced, compact, invalid = re.findall(r"\d+", rewritten["card"].replace(" ", ""))
    assert (
        spaced == compact != invalid
        and compact[0] == invalid[0] == "4"
        and (luhn_checksum(compact), luhn_checksum(invalid)) == (0, 1)
    )


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(rewritten):
    spaced, compact, gb_iban = rewritten["iban"].replace(" ", "").split(",")
    assert (
        spaced == compact
        and compact not in CASES["iban"]
        and (compact[:2], gb_iban[:2]) == ("DE", "GB")
    )
    for iban in (compact, gb_iban):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_compressed_and_expanded_ipv6_map_to_same_surrogate(rewritten):
    compressed, expanded, link_local = surrogates = list(
        map(IPv6Address, rewritten["ipv6"].split())
    )
    assert compressed == expanded and link_local.is_link_local
    assert set(surrogates).isdisjoint(map(IPv6Address, CASES["ipv6"].split()))


def test_ipv6_surrogates_stay_unique_when_compressed_format_is_exhausted(rewritten):
    assert (
        len(set(map(IPv6Address, f"{CASES['crowded']} {rewritten['crowded']}".split())))
        == 18
    )


def test_code_timestamps_and_fingerprints_are_not_detected_as_addresses(rewritten):
    assert rewritten["lookalikes"] == CASES["lookalikes"]


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    names_pattern = (
        r"(\w+) (\w+) met (\w+) (\w'\w+)\. Later Ms\. \2 thanked \3\. \2 left\."
    )
    female_name, surname, male_name, other_surname = re.fullmatch(
        names_pattern, rewritten["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split()
        and male_name in GIVEN_NAMES["Latin", "male"].split()
    )
    assert {female_name, surname, male_name, other_surname}.isdisjoint(
        ["Maria", "Lopez", "John", "O'Brien"]
    )
    assert rewritten["elsewhere"].startswith(f"Dr. {surname}:")

    family_pattern = (
        r"(\w+) (\p{Cyrillic}+)ов и (\w+) \2ова; (\w+) \p{Greek}+ος, (\w+) \p{Greek}+ου"
    )
    cyrillic_male_name, stem, *other_names = regex.fullmatch(
        family_pattern, rewritten["family"]
    ).groups()
    pools = [
        ("Cyrillic", "male"),
        ("Cyrillic", "female"),
        ("Greek", "male"),
        ("Greek", "female"),
    ]
    assert stem != "Петр" and all(
        name in GIVEN_NAMES[pool].split()
        for name, pool in zip([cyrillic_male_name, *other_names], pools)
    )


def test_clean_and_edge_case_texts_are_unchanged(rewritten):
    assert (
        rewritten["clean"] == CASES["clean"]
        and [rewritten[text] for text in EDGE_CASE_TEXTS] == EDGE_CASE_TEXTS
    )


def test_surrogates_stay_unique_when_format_is_exhausted(spark):
    entities = [("phone", f"{i:02}") for i in range(80)] + [
        ("ip", ".".join(f"{i:04}")) for i in range(6000)
    ]
    assignments = assign_surrogates(
        spark.createDataFrame(entities * 2, "kind string, entity string"), "a key"
    ).collect()
    surrogates = {(row.kind, row.surrogate) for row in assignments}
    assert sorted((row.kind, row.entity) for row in assignments) == sorted(entities)
    assert len(surrogates) == len(entities) and surrogates.isdisjoint(entities)


def test_replaces_only_pii_in_stored_documents(spark, data_dir):
    pii_pattern = re.compile(
        r"[^\s@]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    result = pseudonymised_texts(spark, data_dir)
    actual = collect_by_doc_id(result, "text", "n_replaced")
    for doc_id, text, *_ in read_stored_rows(data_dir):
        new_text, n_replaced = actual[doc_id]
        assert pii_pattern.split(new_text) == pii_pattern.split(
            text
        ) and n_replaced == len(pii_pattern.findall(text))
        assert not set(pii_pattern.findall(new_text)) & set(pii_pattern.findall(text))
    assert_runs_in_the_jvm(result)


def test_handles_different_key_duplicate_rows_null_ids_and_extra_columns(
    spark, rewritten, no_broadcasts
):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(doc_id, CASES["names"], None, None) for doc_id in (1, 1, None)]
        )
    )
    result = replace_personal_data(docs_df, "another key").collect()
    (text,) = {row.text for row in result}
    assert len(result) == 3 and text not in (CASES["names"], rewritten["names"])
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "a key").count() == 0
