"""Format-preserving pseudonymization of personally identifiable information (PII) in text.

Each detected and validated value is mapped to a valid value of the same format by a keyed
permutation. For example, a card number remains a card number with a valid check digit. Equal values
get the same pseudonym in all documents, distinct values never collide, and the mapping is
reversible with the secret key. No lookup table or shuffle is required.
"""

import hashlib
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.feistel import (
    HEX_PRESERVING_CLASSES,
    RoundFunction,
    permute_characters,
    permute_grid,
    permute_range,
)
from barloom.llm.frames import (
    nest_input_columns,
    div,
    evaluate_once,
    unnest_input_columns,
)

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Supported date formats: (regex, replacement in year-month-day order, Spark datetime pattern).
_DATE_LAYOUTS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3", "yyyy-MM-dd"),
    (r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3", "yyyy/MM/dd"),
    (r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "dd.MM.yyyy"),
    (r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2", "MM/dd/yyyy"),
    (rf"(\d\d) ({_MONTHS}) (\d{{4}})", "$3-$2-$1", "dd MMM yyyy"),
    (rf"({_MONTHS}) (\d\d), (\d{{4}})", "$3-$1-$2", "MMM dd, yyyy"),
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_COUNTRY_CODE = r"^(?:\+(?:[17]|\d{1,3}(?=\D)|\d\d)|1(?=\D))"
_TOP_LEVEL_DOMAIN = r"\.[^.]+$"
_SECRET_LABEL = r"""(?i:(?=[kpst])(?:key|password|secret|token))["']? ?[=:] ?["']?"""

# Do not match a number that is part of a word or of a longer sequence of numbers.
_NUMBER_START = r"(?=[+(\dA-Z])(?<![\p{L}\p{N}_])(?<!\d[.-])"
_NUMBER_END = r"(?![\p{L}\p{N}_]|[.-]\d)"


class PiiType(NamedTuple):
    """The detection pattern, permutation function and validator for one type of PII."""

    pattern: str
    permute: Callable[[Column, RoundFunction, bool], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)
    is_number: bool = True


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add an ``n_<type>`` count for each of ``PII_TYPES``.

    Texts of any length keep their length and all non-PII characters. Matches that fail validation
    are left unchanged, as are null and empty texts, whose counts are 0. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, except that the counts overwrite columns of the same name.

    The query plan contains a digest of the key. Protect plans and event logs like the key itself.
    """
    return _rewrite_pii(docs, key, inverse=False)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_pii(docs, key, inverse=True)


def _rewrite_pii(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    word_pattern = "|".join(
        pii_type.pattern for pii_type in PII_TYPES.values() if not pii_type.is_number
    )
    number_pattern = "|".join(
        pii_type.pattern for pii_type in PII_TYPES.values() if pii_type.is_number
    )
    pii_pattern = f"{word_pattern}|{_NUMBER_START}(?:{number_pattern}){_NUMBER_END}"
    text, replacements = F.col("text"), F.col("found")

    def build_replacement(value: Column) -> Column:
        candidates = []
        for name, pii_type in PII_TYPES.items():
            permuted = pii_type.permute(
                value, _keyed_round_function(key, name), inverse
            )
            result = F.struct(F.lit(name).alias("kind"), permuted.alias("new"))
            is_match = value.rlike(f"^(?:{pii_type.pattern})$")
            candidates.append(
                F.when(is_match, F.when(pii_type.is_valid(value), result))
            )
        return F.coalesce(
            *candidates, F.struct(F.lit("").alias("kind"), value.alias("new"))
        )

    def count_matches(name: str) -> Column:
        return F.zeroifnull(
            F.array_size(F.filter(replacements, lambda x: x.kind == name))
        )

    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    )
    nested_df = nest_input_columns(
        docs, text=text, found=F.transform(matches, build_replacement)
    )
    rewritten = _interleave(F.split(text, pii_pattern), replacements["new"])
    return unnest_input_columns(
        nested_df,
        text=F.when(F.array_size(replacements) > 0, rewritten).otherwise(text),
        **{f"n_{name}": count_matches(name) for name in PII_TYPES},
    )


def _keyed_round_function(key: str, type_name: str) -> RoundFunction:
    """Build a SHA-256 Feistel round function with a separate derived key for each PII type."""
    derived_key = F.lit(hashlib.sha256(f"{type_name}:{key}".encode()).hexdigest())

    def round_function(round_no: Column, half: Column) -> Column:
        digest = F.sha2(
            F.concat_ws(":", derived_key, round_no.cast("string"), half.cast("string")),
            256,
        )
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    return round_function


def _permute_email(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute an email address, preserving the top-level domain."""
    body = permute_characters(
        F.regexp_replace(value, _TOP_LEVEL_DOMAIN, ""), scramble, inverse
    )
    return F.concat(body, F.regexp_extract(value, _TOP_LEVEL_DOMAIN, 0))


def _permute_secret(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute a secret, preserving its label. Hexadecimal secrets remain hexadecimal."""
    label_pattern = f"^{_SECRET_LABEL}"
    secret = F.regexp_replace(value, label_pattern, "")
    permuted = permute_characters(secret, scramble, inverse, HEX_PRESERVING_CLASSES)
    return F.concat(F.regexp_extract(value, label_pattern, 0), permuted)


def _permute_card(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute a card number, preserving the leading network digit and updating the check digit."""
    middle = permute_characters(
        F.regexp_replace(value, r"^.|\D|.$", ""), scramble, inverse
    )

    def append_check_digit(digits: Column) -> Column:
        check_digit = F.pmod(-_luhn_sum(F.concat(digits, F.lit("0"))), 10)
        return F.concat(digits, check_digit.cast("string"))

    return _restore_separators(
        value,
        evaluate_once(F.concat(F.substring(value, 1, 1), middle), append_check_digit),
    )


def _luhn_sum(number: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(F.split(F.reverse(_compact(number)), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _permute_iban(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    country = F.substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    account = permute_characters(F.substr(_compact(value), F.lit(5)), scramble, inverse)
    return _restore_separators(value, evaluate_once(account, build_iban))


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        code = F.ascii(character)
        letter = acc * 100 + code - ord("A") + 10
        digit = acc * 10 + code - ord("0")
        return F.when(character >= "A", letter).otherwise(digit) % 97

    rotated = F.regexp_replace(_compact(iban), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _permute_phone(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute only the national number, so it maps the same with or without a country code."""
    national = F.regexp_replace(value, _COUNTRY_CODE, "")
    digits = permute_characters(_compact(national), scramble, inverse)
    return F.concat(
        F.regexp_extract(value, _COUNTRY_CODE, 0), _restore_separators(national, digits)
    )


def _permute_ssn(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (
        F.get(F.split(value, "-"), n).try_cast("long") for n in range(3)
    )
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(new_rank: Column) -> Column:
        area_index = div(new_rank, 99 * 9999)
        area = area_index + 1 + (area_index >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", area, div(new_rank, 9999) % 99 + 1, new_rank % 9999 + 1
        )

    return evaluate_once(
        permute_grid(rank, F.lit(898 * 99), F.lit(9999), scramble, inverse), format_ssn
    )


def _permute_ip_address(
    value: Column, scramble: RoundFunction, inverse: bool
) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count (0-9, 10-99 or 100-255)."""

    def parse_octet(octet: Column) -> Column:
        lower_bound = F.get(F.lit([0, 10, 100]), F.length(octet) - 1).alias("least")
        radix = (
            F.get(F.lit([10, 90, 156]), F.length(octet) - 1).cast("long").alias("radix")
        )
        return F.struct(octet.try_cast("long").alias("number"), lower_bound, radix)

    def permute_octets(octets: Column) -> Column:
        zero = F.lit(0).cast("long")
        rank = F.aggregate(
            octets,
            zero,
            lambda acc, octet: acc * octet.radix + octet.number - octet.least,
        )
        first, second, third, fourth = (octets[n].radix for n in range(4))
        place_values = (second * third * fourth, third * fourth, fourth, 1)

        def format_address(new_rank: Column) -> Column:
            parts = [
                div(new_rank, place_values[n]) % octets[n].radix + octets[n].least
                for n in range(4)
            ]
            return F.format_string("%d.%d.%d.%d", *parts)

        return evaluate_once(
            permute_grid(rank, first * second, third * fourth, scramble, inverse),
            format_address,
        )

    return evaluate_once(
        F.transform(F.split(value, r"\."), parse_octet), permute_octets
    )


def _permute_date(value: Column, scramble: RoundFunction, inverse: bool) -> Column:
    """Permute a date by its day offset, so it maps to the same date in every format."""

    def format_date(offset: Column) -> Column:
        day = F.date_add(F.lit(FIRST_DAY), offset.cast("int"))
        formats = [(value.rlike(pattern), fmt) for pattern, _, fmt in _DATE_LAYOUTS]
        return F.coalesce(
            *[F.when(is_match, F.date_format(day, fmt)) for is_match, fmt in formats]
        )

    offset = F.datediff(_parse_date(value), F.lit(FIRST_DAY))
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    return evaluate_once(
        permute_range(offset, num_days, scramble, inverse), format_date
    )


def _parse_date(value: Column) -> Column:
    for pattern, replacement, _ in _DATE_LAYOUTS:
        value = F.regexp_replace(value, pattern, replacement)
    for number, month in enumerate(_MONTHS.split("|"), start=1):
        value = F.replace(value, F.lit(month), F.lit(str(number)))
    return value.try_cast("date")


def _compact(value: Column) -> Column:
    return F.regexp_replace(value, r"\W", "")


def _restore_separators(value: Column, characters: Column) -> Column:
    """Insert the separators of ``value`` into ``characters`` at their original positions."""
    return _interleave(F.split(value, r"\w"), F.split(characters, ""))


def _interleave(separators: Column, tokens: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, tokens, lambda sep, token: F.concat_ws("", sep, token)),
        "",
    )


# If a value matches more than one PII type, the earlier entry takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _permute_email,
        is_number=False,
    ),
    # A long token with both digits and letters that is not the start of an email address.
    "secret": PiiType(
        _SECRET_LABEL
        + r"(?=[\w-]*?\d)(?=[\w-]*?[A-Za-z])[\w-]{16,}+(?![\p{L}\d._%+-]*+@)",
        _permute_secret,
        is_number=False,
    ),
    "card": PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card,
        lambda value: _luhn_sum(value) % 10 == 0,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){2,6}(?: \d{1,3})?)",
        _permute_iban,
        lambda value: _iban_remainder(value) == 1,
    ),
    "ssn": PiiType(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    "ip_address": PiiType(rf"(?:{_OCTET}\.){{3}}{_OCTET}", _permute_ip_address),
    "date": PiiType(
        "|".join(pattern for pattern, _, _ in _DATE_LAYOUTS),
        _permute_date,
        lambda value: _parse_date(value).between(FIRST_DAY, LAST_DAY),
    ),
    "phone": PiiType(
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _permute_phone,
    ),
}
