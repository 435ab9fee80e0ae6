"""Regex patterns for detecting PII in text, and helpers to classify and normalise entity mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    greatest,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    right,
    split,
    transform,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Fatima Hannah "
    "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary María Olivia Priya Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David Diego François Hans Jacques James Javier "
    "John Joseph José Juan Jürgen Klaus Lukas Michael Miguel Mohammed Paul Peter Pierre Richard Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that precede a name.
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Miss",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
)

# Gender-specific suffixes of Slavic and Greek surnames.
GENDERED_ENDING = r"(?<=\p{L}{2})(?:ова?|ева?|ина?|ский|ская|ος|ου|ης|sk[ia]|ová)$"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_PART = r"\p{Ll}\p{Lu}\d"
_EMAIL = rf"(?<![{_EMAIL_PART}._%+-])[{_EMAIL_PART}._%+-]++@[{_EMAIL_PART}.-]{{1,253}}\.[\p{{Ll}}\p{{Lu}}]{{2,24}}"
NUMERIC_PATTERNS = {
    "card": r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}",
}

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
}
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)

# Match only global, unique local and link-local IPv6 addresses to avoid false positives on code like ``face::add``.
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_IPV6_PREFIX = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
_IPV6 = rf"(?<!\p{{XDigit}}{{2}}:){_IPV6_PREFIX}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})(?!::?\p{{XDigit}})"

ALPHANUMERIC_PATTERNS = {"iban": _IBAN, "ipv6": _IPV6}
ENTITY_KINDS = (
    "email",
    *ALPHANUMERIC_PATTERNS,
    *NUMERIC_PATTERNS,
    "given_name",
    "surname",
)

# Contact and account details. A code or number must not be part of a longer one.
PII_PATTERN = (
    rf"{_EMAIL}|(?=[A-Z][A-Z]\d|[23fF]...:)(?<!\w)(?:{'|'.join(ALPHANUMERIC_PATTERNS.values())})(?!\w)"
    rf"|(?=[\d+(])(?<!\w)(?<!\d\.)(?:{'|'.join(NUMERIC_PATTERNS.values())})(?!\w|\.\d)"
)

CAPITALISED_WORD_PATTERN = r"\p{Lu}(?<!\p{L}.)(?:['’]\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}++(?:-\p{Lu}\p{Ll}++)?(?!\p{L})"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# A title or known given names, then the rest of the name. The lookahead skips the long alternations for most words.
FULL_NAME_PATTERN = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:{'|'.join(TITLES)})\.? (?:{CAPITALISED_WORD_PATTERN} )?|(?:(?:{'|'.join(_ALL_GIVEN_NAMES)}) ){{1,3}}){CAPITALISED_WORD_PATTERN}"
)


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of a :data:`PII_PATTERN` match or a name component."""
    kind = when(mention.contains("@"), "email")
    for name, pattern in (ALPHANUMERIC_PATTERNS | NUMERIC_PATTERNS).items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.when(mention.isin(_ALL_GIVEN_NAMES), "given_name").otherwise("surname")


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def expand_ipv6_groups(address: Column) -> Column:
    """Split an IPv6 address into eight groups, with empty strings for those omitted by ``::``."""
    num_colons = greatest(9 - regexp_count(address, lit(":")), lit(2))
    return split(replace(address, lit("::"), repeat(lit(":"), num_colons)), ":")


def normalise_entity(kind: Column, mention: Column) -> Column:
    """Canonicalise a mention by normalising case, separators, IPv6 compression, dialling code or gendered suffix."""
    national_number = right(
        extract_digits(regexp_replace(mention, r"^\+\d(?:\d{0,2}(?=\D))?", "")), lit(10)
    )
    expanded_ipv6 = array_join(
        transform(
            expand_ipv6_groups(lower(mention)), lambda group: lpad(group, 4, "0")
        ),
        ":",
    )
    return (
        when(kind == "email", lower(mention))
        .when(kind == "iban", replace(mention, lit(" ")))
        .when(kind == "ipv6", expanded_ipv6)
        .when(kind == "surname", lower(regexp_replace(mention, GENDERED_ENDING, "")))
        .when(kind == "phone", national_number)
        .when(kind.isin("card", "ssn"), extract_digits(mention))
        .otherwise(mention)
    )
