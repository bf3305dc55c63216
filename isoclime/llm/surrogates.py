"""Column expressions that generate a surrogate for an entity and format it to match each mention."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from isoclime.llm import entities
from isoclime.llm.names import SCRIPTS, Script
from isoclime.llm.text import let, total

# After this many consecutive collisions, assume the format's value space is exhausted and widen it by one position.
ATTEMPTS_PER_WIDTH = 8
_SHA256_BLOCK = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message` (RFC 2104)."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK else key
    ).ljust(_SHA256_BLOCK, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def propose_surrogate(kind: Column, value: Column, key: bytes, attempt: int) -> Column:
    """Generate a surrogate of the same kind and format, which can only be derived from `value` with `key`."""
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    padded = F.concat(F.lit("0" * extra_width), value)

    def generate_by_kind(seed: Column) -> Column:
        return (
            F.when(
                kind == entities.SECRET,
                _randomise_characters(
                    padded, seed, hexadecimal=value.rlike("^[0-9a-fA-F-]+$")
                ),
            )
            .when(kind == entities.EMAIL, _generate_email(padded, seed))
            .when(
                kind == entities.IP,
                _generate_ipv4_address(value, seed, any_width=extra_width > 0),
            )
            .when(
                kind.isin(entities.IPV6, entities.MAC),
                _generate_hex_address(value, seed),
            )
            .when(kind == entities.CARD, _generate_card_number(value, seed))
            .when(kind == entities.IBAN, _generate_iban(value, seed))
            .when(
                kind.isin(entities.PHONE, entities.SSN), _generate_number(padded, seed)
            )
            .otherwise(
                _dispatch_by_script(
                    value,
                    lambda script: _generate_name(
                        kind, value, seed, script, extra_width
                    ),
                )
            )
        )

    return let(
        hmac_sha256(key, F.concat_ws(":", kind, F.lit(attempt), value)),
        generate_by_kind,
    )


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's punctuation, country code, config key prefix or letter case."""
    digits = entities.extract_digits(mention)
    number = F.concat(
        F.left(
            digits,
            F.length(digits) - F.length(entities.extract_national_digits(mention)),
        ),
        surrogate,
    )
    case_matched = F.array_join(
        F.zip_with(F.split(surrogate, ""), F.split(mention, ""), _match_case), ""
    )
    delimited = interleave(
        F.split(mention, "[0-9A-Za-z]"), F.split(F.replace(surrogate, F.lit(":")), "")
    )
    delimited = let(
        delimited,
        lambda formatted: F.when(mention.rlike("[A-Z]"), F.upper(formatted)).otherwise(
            formatted
        ),
    )
    return (
        F.when(
            kind.isin(*entities.NUMBER_KINDS),
            interleave(F.split(mention, r"\d"), F.split(number, "")),
        )
        .when(
            kind == entities.SECRET,
            F.concat(F.regexp_extract(mention, entities.SECRET_PREFIX, 0), surrogate),
        )
        .when(kind == entities.EMAIL, case_matched)
        .when(kind.isin(entities.IBAN, entities.IPV6, entities.MAC), delimited)
        .otherwise(surrogate)
    )


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating separators and values into one string, starting with a separator."""
    return F.array_join(
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
        "",
    )


def _draw(seed: Column, position: Column | int, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(n_choices)).cast("int")


def _seeded_choice(
    seed: Column, position: Column | int, choices: Sequence[str]
) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[_draw(seed, position, len(choices))]


def _dispatch_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    return F.coalesce(
        *(F.when(text.rlike(script.pattern), build_expr(script)) for script in SCRIPTS)
    )


def _match_case(letter: Column, model: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(letter)).otherwise(letter)


def _randomise_characters(
    value: Column, seed: Column, hexadecimal: Column | bool = False
) -> Column:
    """Randomise each digit and letter, preserving script and case. Other characters are unchanged."""

    def randomise_char(char: Column, position: Column, is_hex: Column) -> Column:
        letter = _dispatch_by_script(
            char,
            lambda script: _seeded_choice(
                seed, position, script.consonants + script.vowels
            ),
        )
        letter = F.when(
            is_hex & ~char.isin("-", ":"), _seeded_choice(seed, position, "abcdef")
        ).otherwise(letter)
        replacement = F.when(
            char.rlike(r"\d"), _seeded_choice(seed, position, "0123456789")
        ).otherwise(_match_case(letter, char))
        return F.coalesce(replacement, char)

    def randomise_string(is_hex: Column) -> Column:
        chars = F.transform(
            F.split(value, ""),
            lambda char, position: randomise_char(char, position, is_hex),
        )
        return F.array_join(chars, "")

    return let(F.lit(hexadecimal), randomise_string)


def _generate_number(value: Column, seed: Column) -> Column:
    """Generate a phone or social security number starting with 2-8, since not every leading digit is valid."""
    return F.concat(
        _seeded_choice(seed, -1, "2345678"),
        _randomise_characters(F.substr(value, F.lit(2)), seed),
    )


def _generate_email(value: Column, seed: Column) -> Column:
    tld_regex = r"\.[^.]*$"
    return F.concat(
        _randomise_characters(F.regexp_replace(value, tld_regex, ""), seed),
        F.regexp_extract(value, tld_regex, 0),
    )


def _generate_ipv4_address(value: Column, seed: Column, any_width: bool) -> Column:
    def randomise_octet(octet: Column, position: Column) -> Column:
        low, high = (
            F.lit(bounds)[F.length(octet) - 1]
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return (
            _draw(seed, position, 256)
            if any_width
            else low + _draw(seed, position, high - low)
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), randomise_octet), ".")


def _generate_hex_address(value: Column, seed: Column) -> Column:
    """Generate an IPv6 or MAC address, preserving the first byte, which marks it as global, local or multicast."""
    return F.concat(
        F.left(value, F.lit(2)),
        _randomise_characters(F.substr(value, F.lit(3)), seed, hexadecimal=True),
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits (ISO 7064, modulo 97)."""
    country_code = F.left(value, F.lit(2))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def add_check_digits(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country_code, F.lit("00")), ""),
            F.lit(0),
            update_remainder,
        )
        return F.format_string("%s%02d%s", country_code, 98 - remainder, account)

    return let(_randomise_characters(F.substr(value, F.lit(5)), seed), add_check_digits)


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number that keeps the first (network) digit and passes the Luhn check if the original does."""

    def add_check_digit(payload: Column) -> Column:
        checksum_diff = _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0")))
        return F.concat(payload, F.pmod(checksum_diff, F.lit(10)).cast("string"))

    middle_digits = F.substr(value, F.lit(2), F.length(value) - 2)
    return let(
        F.concat(F.left(value, F.lit(1)), _randomise_characters(middle_digits, seed)),
        add_check_digit,
    )


def _luhn_sum(number: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(
        F.transform(F.split(F.reverse(number), "").cast("array<int>"), apply_weight)
    )


def _generate_name(
    kind: Column, value: Column, seed: Column, script: Script, extra_syllables: int
) -> Column:
    """Pick a listed given name of the same gender, or build a name from syllables and a gender-matched suffix."""
    letter_sets = [script.consonants, script.vowels] * (2 + extra_syllables)
    stem = F.initcap(
        F.concat(
            *(
                _seeded_choice(seed, position, choices)
                for position, choices in enumerate(letter_sets)
            )
        )
    )

    def generate_given_name(names: Sequence[str], suffix: str) -> Column:
        return (
            F.concat(stem, F.lit(suffix))
            if extra_syllables
            else _seeded_choice(seed, 0, names)
        )

    gendered_suffix = F.nullif(
        F.regexp_extract(value, f"({'|'.join(script.gendered_endings)})$", 1), F.lit("")
    )
    suffix = F.coalesce(
        F.concat(_seeded_choice(seed, -1, script.consonants), gendered_suffix),
        F.lit(script.surname_ending),
    )
    return (
        F.when(
            kind == entities.FEMALE_NAME,
            generate_given_name(script.female_names, script.female_ending),
        )
        .when(
            kind == entities.MALE_NAME,
            generate_given_name(script.male_names, script.male_ending),
        )
        .otherwise(F.concat(stem, suffix))
    )
