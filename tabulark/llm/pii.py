"""Format-preserving pseudonymization of PII, implemented entirely in Spark SQL.

A single regex finds the candidates in a text. Each is validated by the rules for its PII type and
then permuted using a secret, so a valid card number maps to another valid card number and a date to
another date. A value gets the same pseudonym in every document and in every format, without a
lookup table or a shuffle.

This is pseudonymization, not a certified cipher. Anyone with the secret can reverse it, as can
anyone who can read the query plan, which contains the derived key.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tabulark.functions.columns import column
from tabulark.llm.batches import unique_column_name
from tabulark.llm.feistel import (
    FeistelCipher,
    extract_alphanumerics,
    replace_alphanumerics,
    interleave,
    evaluate_once,
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_BY_COUNTRY = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, \d{{4}}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} \d{{4}}",
}
# The years 1900 to 2099 have exactly 17 * 4297 days.
_MIN_DATE = datetime.date(1900, 1, 1)
_ERAS, _DAYS_IN_ERA = 17, 4297

_CLOUD_KEY_PREFIX = "AKIA"
_CREDENTIAL_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""
)
_OCTET = r"(?:0|[1-9]\d{0,2})"
_CALLING_CODE = (
    r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?"
)


class _PiiType(NamedTuple):
    """A PII type with its regex and pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]


def with_pseudonyms(
    documents: DataFrame, secret: str, *, text: str = "text", inverse: bool = False
) -> DataFrame:
    """Pseudonymize the PII in each text, or restore the original values if ``inverse`` is set.

    Supported types are Luhn-valid card numbers, IBANs with valid check digits, issuable US social
    security numbers, phone numbers, IPv4 addresses, valid dates from 1900 to 2099, email addresses,
    and passwords and access keys. Values that fail validation and all other text are unchanged.
    Null texts stay null.

    Each row is processed independently and in full, so duplicate rows remain identical. An existing
    ``pii_kinds`` column is overwritten.

    Returns:
        The documents with the rewritten text and ``pii_kinds`` (the type of each replaced value).
    """
    cipher = FeistelCipher(secret, inverse=inverse)
    # A match must not be part of a longer word or dotted number, but a time may follow a date.
    any_pii = "|".join(pii_type.pattern for pii_type in _PII_TYPES)
    pattern = (
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{any_pii})(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"
    )

    def replace_match(value: Column) -> Column:
        branches = [
            when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                evaluate_once(
                    pii_type.pseudonym(cipher, value),
                    partial(_build_replacement, pii_type.name),
                ),
            )
            for pii_type in _PII_TYPES
        ]
        return coalesce(*branches, _build_replacement(None, value))

    original = column(text)
    matches_col = unique_column_name(documents, "_found")
    # Prefilter: every PII value contains one of these, and this is much faster than the full regex.
    may_contain_pii = original.rlike("[0-9@]") | original.contains(_CLOUD_KEY_PREFIX)
    candidates = when(may_contain_pii, regexp_extract_all(original, lit(pattern), 0))
    rewritten = interleave(split(original, pattern), col(matches_col)["value"])
    return (
        documents.withColumn(
            matches_col, transform(candidates.otherwise(array()), replace_match)
        )
        .withColumns(
            {
                text: when(size(matches_col) > 0, rewritten).otherwise(original),
                "pii_kinds": array_compact(col(matches_col)["kind"]),
            }
        )
        .drop(matches_col)
    )


def _build_replacement(kind: str | None, value: Column) -> Column:
    entry = struct(lit(kind).cast("string").alias("kind"), value.alias("value"))
    return when(value.isNotNull(), entry)


def _pseudonymize_email(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize all but the top-level domain, since a domain can also identify a person."""
    prefix = regexp_replace(value, r"[A-Za-z]+$", "")
    return concat(
        cipher.permute_characters(prefix, "email"), substring_index(value, ".", -1)
    )


def _pseudonymize_credential(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a credential, preserving the name it is assigned to or its cloud key prefix."""
    prefix_pattern = f"^(?:{_CLOUD_KEY_PREFIX}|{_CREDENTIAL_ASSIGNMENT})"
    permuted = cipher.permute_characters(
        regexp_replace(value, prefix_pattern, ""), "credential"
    )
    return concat(regexp_extract(value, prefix_pattern, 0), permuted)


def _pseudonymize_card(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a card, preserving its first (industry) digit and recomputing the checksum."""

    def with_check_digit(body: Column) -> Column:
        check_digit = pmod(-_luhn_sum(concat(body, lit("0"))), 10)
        return replace_alphanumerics(
            value, extract_alphanumerics(concat(body, check_digit.cast("string")))
        )

    def pseudonymize(digits: Column) -> Column:
        account = cipher.permute_characters(
            substring(digits, 2, F.length(digits) - 2), "card"
        )
        body = concat(substring(digits, 1, 1), account)
        return when(_luhn_sum(digits) % 10 == 0, evaluate_once(body, with_check_digit))

    return evaluate_once(regexp_replace(value, r"\D", ""), pseudonymize)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(
        extract_alphanumerics(reverse(digits)).cast("array<int>"), weight_digit
    )
    return aggregate(terms, lit(0), lambda total, term: total + term)


def _pseudonymize_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        rotated = extract_alphanumerics(concat(account, country, lit("00")))
        check_digits = 98 - aggregate(rotated, lit(0), update_mod97)
        return format_string("%s%02d%s", country, check_digits, account)

    permuted = cipher.permute_characters(account, "iban")
    return when(build_iban(account) == value, evaluate_once(permuted, build_iban))


def _pseudonymize_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Map a valid SSN to another: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + when(parts[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    symbols = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    permuted = cipher.permute(symbols, lit([898, 99, 9999]), "ssn")
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, evaluate_once(permuted, format_ssn))


def _pseudonymize_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a phone number, preserving the country calling code."""
    national = cipher.permute_characters(
        regexp_replace(value, _CALLING_CODE, ""), "phone"
    )
    return concat(regexp_extract(value, _CALLING_CODE, 0), national)


def _pseudonymize_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IPv4 address, keeping each octet below 256 with the same digit count."""

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def radix(octet: Column) -> Column:
        return when(octet < 10, 10).when(octet < 100, 90).otherwise(156)

    def pseudonymize(octets: Column) -> Column:
        symbols = transform(octets, lambda octet: octet - lower_bound(octet))
        permuted = cipher.permute(symbols, transform(octets, radix), "ipv4")
        new_octets = zip_with(
            octets, permuted, lambda octet, symbol: lower_bound(octet) + symbol
        )
        return when(
            array_max(octets) < 256, array_join(new_octets.cast("array<string>"), ".")
        )

    return evaluate_once(split(value, r"\.").cast("array<int>"), pseudonymize)


def _pseudonymize_date(cipher: FeistelCipher, value: Column) -> Column:
    """Permute a date's day offset, so it maps to the same date regardless of format."""

    def apply_with_format(
        func: Callable[[Column, str], Column], argument: Column
    ) -> Column:
        branches = [
            when(value.rlike(f"^{pattern}$"), func(argument, date_format))
            for date_format, pattern in _DATE_LAYOUTS.items()
        ]
        return coalesce(*branches)

    def format_date(parts: Column) -> Column:
        new_date = date_add(
            lit(_MIN_DATE), (parts[0] * _DAYS_IN_ERA + parts[1]).cast("int")
        )
        return apply_with_format(F.date_format, new_date)

    def pseudonymize(day_offset: Column) -> Column:
        symbols = array(floor(day_offset / _DAYS_IN_ERA), day_offset % _DAYS_IN_ERA)
        permuted = cipher.permute(symbols, lit([_ERAS, _DAYS_IN_ERA]), "date")
        return when(
            day_offset.between(0, _ERAS * _DAYS_IN_ERA - 1),
            evaluate_once(permuted, format_date),
        )

    return evaluate_once(
        datediff(apply_with_format(try_to_date, value), lit(_MIN_DATE)), pseudonymize
    )


_PII_TYPES = (
    _PiiType(
        "email",
        r"[0-9A-Za-z][\w\p{L}.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    _PiiType(
        "credential",
        rf"{_CLOUD_KEY_PREFIX}[0-9A-Z]{{16}}|{_CREDENTIAL_ASSIGNMENT}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,256}}+",
        _pseudonymize_credential,
    ),
    _PiiType(
        "card",
        r"\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}|\d{16}|[2-6]\d{12,18}",
        _pseudonymize_card,
    ),
    _PiiType("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_BY_COUNTRY})", _pseudonymize_iban),
    _PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiType(
        "phone",
        r"\+1(?:[ .()-]{0,2}\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
        _pseudonymize_phone,
    ),
    _PiiType("ipv4", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ipv4),
    _PiiType("date", "|".join(_DATE_LAYOUTS.values()), _pseudonymize_date),
)
