"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each `substitute` function takes a value that matches its pattern, and a Feistel cipher. It returns
another valid value in the same format, or null if the input is invalid.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    transform,
    try_to_date,
    when,
    zip_with,
)

from rosterlake.llm.expressions import bind
from rosterlake.llm.feistel import FeistelCipher, place


@dataclass(frozen=True)
class PiiFormat:
    """One format of a PII type. Formats with the same `kind` share their pseudonyms."""

    kind: str
    pattern: str
    substitute: Callable[[Column, FeistelCipher], Column]


# The number of days in the years 1900 to 2099 is exactly _DAY_ROWS * _DAY_COLUMNS.
_MIN_DATE = date(1900, 1, 1)
_DAY_ROWS, _DAY_COLUMNS = 17, 4297
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_CREDENTIAL_LABEL = (
    r"""(?:AKIA|(?i:password|passwd|secret|token|api_?key) ?[=:] ?["']?)"""
)
_EMAIL = r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
# Twelve or more characters, with no leading or trailing dot. Email addresses are left to the email
# format, which also covers the domain.
_TOKEN = rf"(?!{_EMAIL})(?=[\w+/.-]{{11}}\.*+[\w+/-])[\w+/-]++(?:\.++[\w+/-]++)*+"
_UNASSIGNED_AREA = 666


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving separators."""
    separators = split(value, "[0-9]")
    return array_join(
        zip_with(separators, digits, lambda sep, digit: concat_ws("", sep, digit)), ""
    )


def _with_decimal_ranges(digits: Column) -> Column:
    return transform(digits, lambda digit: place(digit, 0, 9))


def _with_luhn_digit(payload: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index_from_right % 2 == 0, doubled).otherwise(digit)

    checksum = aggregate(
        transform(reverse(payload), apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return concat(payload, array(pmod(-checksum, lit(10))))


def _pseudonymize_card(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the first digit (the card network)."""
    digits = _extract_numbers(value)
    length = size(digits)
    is_valid = bind(F.slice(digits, 1, length - 1), _with_luhn_digit) == digits
    payload = concat(
        F.slice(digits, 1, 1),
        permute(_with_decimal_ranges(F.slice(digits, 2, length - 2))),
    )
    return when(is_valid, _replace_digits(value, bind(payload, _with_luhn_digit)))


def _pseudonymize_north_american_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize the ten national digits. Dialable area codes and exchanges remain dialable."""

    def attach_range(digit: Column, index: Column) -> Column:
        leading_digit = when(digit < 2, place(digit, 0, 1)).otherwise(
            place(digit, 2, 9)
        )
        return when(index.isin(0, 3), leading_digit).otherwise(place(digit, 0, 9))

    digits = _extract_numbers(value)
    national_digits = permute(transform(F.slice(digits, -10, 10), attach_range))
    return _replace_digits(
        value, concat(F.slice(digits, 1, size(digits) - 10), national_digits)
    )


def _pseudonymize_international_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize the 8 to 15 digits after a plus, preserving the first two (country prefix)."""
    digits = _extract_numbers(value)
    permuted_digits = permute(_with_decimal_ranges(F.slice(digits, 3, size(digits))))
    return _replace_digits(value, concat(F.slice(digits, 1, 2), permuted_digits))


def _pseudonymize_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an SSN if no part is zero and the area is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value, "[0-9]+")[part] for part in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNASSIGNED_AREA) & (group > 0) & (serial > 0)
    )
    area_rank = area - (area > _UNASSIGNED_AREA).cast("int")
    parts = array(place(area_rank, 1, 898), place(group, 1, 99), place(serial, 1, 9999))

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + (permuted[0] >= _UNASSIGNED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", new_area, permuted[1], permuted[2])

    return when(is_valid, bind(permute(parts), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address if no octet exceeds 255, preserving each octet's digit count."""

    def attach_range(octet: Column) -> Column:
        return (
            when(octet < 10, place(octet, 0, 9))
            .when(octet < 100, place(octet, 10, 99))
            .otherwise(place(octet, 100, 255))
        )

    octets = _extract_numbers(value, "[0-9]+")
    permuted_octets = permute(transform(octets, attach_range)).cast("array<string>")
    return when(array_max(octets) <= 255, array_join(permuted_octets, "."))


def _date(layout: str, value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a valid calendar date in the years 1900 to 2099."""
    day_offset = datediff(try_to_date(value, layout), lit(_MIN_DATE))
    coordinates = array(
        place(floor(day_offset / _DAY_COLUMNS), 0, _DAY_ROWS - 1),
        place(day_offset % _DAY_COLUMNS, 0, _DAY_COLUMNS - 1),
    )
    new_offset = bind(
        permute(coordinates), lambda permuted: permuted[0] * _DAY_COLUMNS + permuted[1]
    )
    formatted_date = date_format(date_add(lit(_MIN_DATE), new_offset), layout)
    return when(day_offset.between(0, _DAY_ROWS * _DAY_COLUMNS - 1), formatted_date)


def _pseudonymize_alphanumeric(text: Column, permute: FeistelCipher) -> Column:
    """Map digits to digits and letters to same-case letters, leaving other characters unchanged."""

    def attach_range(char: Column) -> Column:
        code = F.ascii(char)
        char_classes = (
            when(char.between(first, last), place(code, ord(first), ord(last)))
            for first, last in ("09", "az", "AZ")
        )
        return coalesce(*char_classes, place(code, code, code))

    codes = permute(transform(regexp_extract_all(text, lit("."), 0), attach_range))
    return array_join(transform(codes, lambda code: F.char(code)), "")


def _pseudonymize_email(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving its top-level domain."""
    tld = regexp_extract(value, r"\.[A-Za-z]+$", 0)
    return concat(
        _pseudonymize_alphanumeric(
            left(value, F.length(value) - F.length(tld)), permute
        ),
        tld,
    )


def _pseudonymize_credential(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a credential, preserving the label used to detect it."""
    label = regexp_extract(value, f"^{_CREDENTIAL_LABEL}", 0)
    return concat(
        label, _pseudonymize_alphanumeric(substr(value, F.length(label) + 1), permute)
    )


# Formats that start with a digit, a plus sign or a parenthesis.
NUMERIC_FORMATS = (
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone", r"\+[2-9](?:[ .()-]{0,2}\d){7,14}", _pseudonymize_international_phone
    ),
    PiiFormat(
        "ip_address",
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}",
        _pseudonymize_ip_address,
    ),
    PiiFormat("date", r"\d{4}-\d{2}-\d{2}", partial(_date, "yyyy-MM-dd")),
    PiiFormat("date", r"\d{2}\.\d{2}\.\d{4}", partial(_date, "dd.MM.yyyy")),
    PiiFormat("date", r"\d{2}/\d{2}/\d{4}", partial(_date, "MM/dd/yyyy")),
    PiiFormat("date", rf"[1-9]\d? {_MONTH} \d{{4}}", partial(_date, "d MMMM yyyy")),
)
TEXT_FORMATS = (
    PiiFormat("email", _EMAIL, _pseudonymize_email),
    PiiFormat("credential", _CREDENTIAL_LABEL + _TOKEN, _pseudonymize_credential),
    PiiFormat(
        "date", rf"{_MONTH} [1-9]\d?, \d{{4}}(?!\d)", partial(_date, "MMMM d, yyyy")
    ),
)
