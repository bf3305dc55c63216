"""Detect PII and secrets in text using regular expressions and a list of given names.

A *mention* is a matched span of text. Its *value* is its normalised form, so
`+1 (212) 555-0100` and `212-555-0100` are mentions of the same *entity*.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from isoclime.llm.names import (
    FEMALE_NAMES,
    FEMALE_TITLES,
    MALE_NAMES,
    MALE_TITLES,
    TITLES,
)
from isoclime.llm.text import let

SECRET = "secret"
EMAIL = "email"
IP = "ip"
CARD = "card"
SSN = "ssn"
PHONE = "phone"
IBAN, IPV6, MAC = "iban", "ipv6", "mac"
FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
SURNAME = "surname"
NUMBER_KINDS = (CARD, SSN, PHONE)

# Cased letters only: caseless scripts often have no spaces, so including them would hide adjacent mentions.
_ALNUM = r"\p{Ll}\p{Lu}0-9"
_START = f"(?<![{_ALNUM}])"
_END = f"(?![{_ALNUM}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"{_HEX}{{1,4}}"
# Global, private and link-local IPv6 prefixes. Required for compressed addresses, or `Face::add` would match.
_UNICAST = f"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)"

# European country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Non-sensitive text that precedes a secret: a config key name or a vendor prefix.
_SECRET_KEY_NAME = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
_SECRET_ASSIGNMENT = (
    rf"""{_SECRET_KEY_NAME}(?:= {{0,3}}["']?|: {{0,3}}(?:["']|(?=[^\s"']{{0,64}}\d)))"""
)
_VENDOR_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|xox[abps]-|sk-|[sr]k_live_)"
SECRET_PREFIX = f"^(?:{_SECRET_ASSIGNMENT})?{_VENDOR_PREFIX}?"

# When patterns overlap, the earlier one takes precedence.
PATTERNS = {
    SECRET: rf"""{_SECRET_ASSIGNMENT}[^\s"']{{3,}}[{_ALNUM}]|{_VENDOR_PREFIX}[A-Za-z0-9_-]{{15,}}[A-Za-z0-9]""",
    EMAIL: rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}",
    IP: rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    IPV6: rf"(?:{_HEXTET}:){{7}}{_HEXTET}|{_UNICAST}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
    MAC: rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
    IBAN: rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    CARD: r"(?=\d)(?<!\d\.)\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
    SSN: r"\d{3}-\d{2}-\d{4}",
    PHONE: r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14})",
}

_NAME = rf"(?:\p{{Lu}}['’]|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}(?:-\p{{Lu}}\p{{Ll}}{{1,30}})?{_END}"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = f"(?:{'|'.join(FEMALE_NAMES + MALE_NAMES)}){_END}"
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}}){_START}(?:(?:{_TITLE}){{1,3}}{_NAME}|{_GIVEN_NAME})(?: (?!{_TITLE}){_NAME}){{0,2}}"


def extract_person_names(text: Column) -> Column:
    """Return the distinct person names in `text` as a comma-separated string.

    A person name is a known given name, or a title and a name, followed by up to two capitalised words.
    """
    return F.array_join(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0)), ","
    )


def mention_pattern(person_names: Column) -> Column:
    """Build a regex for all mentions in a text. Each part of its `person_names` matches on its own, anywhere."""
    parts = F.regexp_extract_all(
        F.regexp_replace(person_names, _START + _TITLE, ""), F.lit("[^ ,]+"), 0
    )
    # Sort descending so that a hyphenated name is tried before its prefix.
    names = F.array_join(F.sort_array(F.array_distinct(parts), asc=False), "|")
    name_pattern = F.when(
        person_names != "", F.concat(F.lit(r"|(?=\p{Lu})(?:"), names, F.lit(")"))
    )
    return F.concat_ws(
        "",
        F.lit(f"{_START}(?:{'|'.join(PATTERNS.values())}"),
        name_pattern,
        F.lit(f"){_END}"),
    )


def extract_entities(text: Column, person_names: Column) -> Column:
    """Return the (kind, value) of each mention in `text` in order, given the text's `person_names`."""

    def extract_given_names(titles: list[str]) -> Column:
        return F.regexp_extract_all(
            person_names,
            F.lit(rf"(?:^|,)(?:{'|'.join(titles)})\.? (?:{_TITLE})*([^ ,]+) "),
            1,
        )

    def classify(names_by_gender: Column) -> Column:
        mentions = F.regexp_extract_all(text, mention_pattern(person_names), 0)
        return F.transform(
            mentions,
            lambda mention: let(
                _classify_mention(mention, names_by_gender),
                partial(_build_entity, mention),
            ),
        )

    return let(
        F.struct(
            extract_given_names(FEMALE_TITLES).alias("women"),
            extract_given_names(MALE_TITLES).alias("men"),
        ),
        classify,
    )


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def extract_national_digits(number: Column) -> Column:
    """Return the digits of a number, excluding any country code."""
    return extract_digits(
        F.regexp_replace(number, r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)", "")
    )


def _classify_mention(mention: Column, names_by_gender: Column) -> Column:
    """Return the mention's kind. `names_by_gender` holds given names whose gender was inferred from a title."""
    return F.coalesce(
        *(
            F.when(mention.rlike(rf"^(?:{pattern})\z"), kind)
            for kind, pattern in PATTERNS.items()
        ),
        F.when(mention.isin(FEMALE_NAMES), FEMALE_NAME)
        .when(mention.isin(MALE_NAMES), MALE_NAME)
        .when(F.array_contains(names_by_gender["women"], mention), FEMALE_NAME)
        .when(F.array_contains(names_by_gender["men"], mention), MALE_NAME)
        .otherwise(SURNAME),
    )


def _build_entity(mention: Column, kind: Column) -> Column:
    value = (
        F.when(kind.isin(*NUMBER_KINDS), extract_national_digits(mention))
        .when(kind.isin(EMAIL, IPV6), F.lower(mention))
        .when(kind == MAC, F.lower(F.translate(mention, ":-", "")))
        .when(kind == IBAN, F.replace(mention, F.lit(" ")))
        .when(kind == SECRET, F.regexp_replace(mention, SECRET_PREFIX, ""))
        .otherwise(mention)
    )
    return F.struct(kind.alias("kind"), value.alias("value"))
