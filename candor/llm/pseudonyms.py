"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is validated, then mapped to another valid value of the same format by a keyed permutation. Equal
values get equal pseudonyms across documents and runs regardless of punctuation, and distinct values never
collide. No lookup table or shuffle is needed. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.feistel import Feistel

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
# English month names, and the days whose ordinal suffix is not "th".
MONTHS = "january february march april may june july august september october november december".split()
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN)})
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and replaced ``spans`` (``kind``, ``start``, ``end``).

    The kinds are defined in ``PII_FORMATS``. Values that fail validation, such as a card number with a wrong check
    digit or an impossible date, are left unchanged. Offsets are zero-based, end-exclusive code point positions in
    the returned text. Set ``reverse`` to restore the original values. Only dates with a month name or without
    leading zeros can change length; they are restored to the same day, but padding or abbreviation may differ.

    Each row is processed in full and independently: duplicate rows get identical results, null ids are passed
    through, a null or empty text is unchanged and has no spans, and empty input returns no rows. If matches
    overlap, the kind listed first takes precedence. Other columns are ignored.
    """
    cipher = Feistel(key, reverse)

    @F.arrow_udf(f"text string, spans {_SPANS_TYPE}")
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _pseudonymize_text(text, cipher) for text in texts.to_pylist()],
            _RESULT,
        )

    # Every PII format contains a digit or "@". Most texts contain neither, so they stay in the JVM.
    text = F.col("text").cast("string")
    return docs.select(
        "doc_id",
        text,
        pseudonymize_batch(F.when(text.rlike("[0-9@]"), text)).alias("rewritten"),
    ).select(
        "doc_id",
        F.coalesce("rewritten.text", "text").alias("text"),
        F.coalesce("rewritten.spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def _pseudonymize_text(text: str, cipher: Feistel) -> dict:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, pseudonym in sorted(_find_replacements(text, cipher)):
        parts += [text[input_offset:start], pseudonym]
        output_offset += start - input_offset + len(pseudonym)
        spans.append(
            {
                "kind": kind,
                "start": output_offset - len(pseudonym),
                "end": output_offset,
            }
        )
        input_offset = end
    return {"text": "".join(parts) + text[input_offset:], "spans": spans}


def _find_replacements(
    text: str, cipher: Feistel
) -> Iterator[tuple[int, int, str, str]]:
    replaced_mask = bytearray(len(text))
    for kind, pattern, pseudonymize_value in PII_FORMATS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span()
            if not any(replaced_mask[start:end]) and (
                pseudonym := pseudonymize_value(match[0], cipher)
            ):
                replaced_mask[start:end] = b"\1" * (end - start)
                yield start, end, kind, pseudonym


def _extract_alphanumerics(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_punctuation(value: str, symbols: Iterable[str]) -> str:
    symbol_iter = iter(symbols)
    return "".join(
        next(symbol_iter) if character.isalnum() else character for character in value
    )


def _permute_until_valid(
    symbols: str, cipher: Feistel, tweak: str, is_valid: Callable[[str], object] = bool
) -> str:
    """Permute digits and uppercase letters within their alphabets. Cycle walking keeps valid values one-to-one."""
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_uppercase
        for symbol in symbols
    ]
    while True:
        symbols = "".join(cipher.permute_symbols(symbols, alphabets, tweak))
        if is_valid(symbols):
            return symbols


def _pseudonymize_email(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize the local part case-insensitively, preserving the domain."""
    local_part, domain = value.split("@")
    permuted = _restore_punctuation(
        local_part,
        _permute_until_valid(
            _extract_alphanumerics(local_part).upper(),
            cipher,
            f"email {domain.lower()}",
        ),
    )
    return (
        "".join(
            new if old.isupper() else new.lower()
            for old, new in zip(local_part, permuted)
        )
        + "@"
        + domain
    )


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""

    def build_iban(country: str, account: str) -> str:
        remainder = (
            int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
            % 97
        )
        return f"{country}{98 - remainder:02}{account}"

    symbols = _extract_alphanumerics(value)
    country, account = symbols[:2], symbols[4:]
    if symbols != build_iban(country, account):
        return None
    return _restore_punctuation(
        value,
        build_iban(country, _permute_until_valid(account, cipher, f"iban {country}")),
    )


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the leading industry digit and recomputing the Luhn check digit."""

    def append_check_digit(digits: str) -> str:
        weighted = (
            int(digit) * (2 - position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return digits + str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    digits = _extract_alphanumerics(value)
    if digits != append_check_digit(digits[:-1]):
        return None
    return _restore_punctuation(
        value,
        append_check_digit(
            digits[0] + _permute_until_valid(digits[1:-1], cipher, "card")
        ),
    )


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)").match
    digits = _extract_alphanumerics(value)
    return (
        _restore_punctuation(
            value, _permute_until_valid(digits, cipher, "ssn", is_valid_ssn)
        )
        if is_valid_ssn(digits)
        else None
    )


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a phone number, preserving the country code prefix: one digit for zones 1 and 7, else two."""
    digits = _extract_alphanumerics(value)
    prefix_length = 0 if value[0] != "+" else 1 if digits[0] in "17" else 2
    # If the number starts with 2-9, like an area code, so does its pseudonym.
    national_number = _permute_until_valid(
        digits[prefix_length:],
        cipher,
        "phone",
        lambda candidate: (candidate[0] < "2") == (digits[prefix_length] < "2"),
    )
    return _restore_punctuation(value, digits[:prefix_length] + national_number)


def _pseudonymize_ip_address(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    alphabets = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if not all(int(octet) in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(
        map(str, cipher.permute_symbols([*map(int, octets)], alphabets, "ip"))
    )


def _date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a numeric date, parsed as YMD, then as MDY if slash-separated and possible, otherwise as DMY."""
    separator = re.search(r"\D", value)[0]
    parts = value.split(separator)
    if len(parts[0]) == 4:
        field_order = "year", "month", "day"
    elif separator == "/" and int(parts[0]) <= 12:
        field_order = "month", "day", "year"
    else:
        field_order = "day", "month", "year"
    permuted = _permute_date(cipher, **dict(zip(field_order, map(int, parts))))
    width = min(map(len, parts))
    return permuted and separator.join(
        str(getattr(permuted, field)).zfill(width) for field in field_order
    )


def _pseudonymize_text_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a date with a month name, preserving order, punctuation, case, abbreviation and ordinal style."""
    month_name = re.search(_MONTH, value)[0].lower()
    day, year = re.findall(r"\d+", value)
    permuted = _permute_date(
        cipher,
        int(year),
        [month[:3] for month in MONTHS].index(month_name[:3]) + 1,
        int(day),
    )
    if not permuted:
        return None
    replacements = {
        month_name: MONTHS[permuted.month - 1][: None if month_name in MONTHS else 3],
        day: str(permuted.day).zfill(2 if day[0] == "0" else 1),
        year: str(permuted.year),
        **dict.fromkeys(
            ("st", "nd", "rd", "th"), _ORDINAL_SUFFIXES.get(permuted.day, "th")
        ),
    }

    def replace_token(match: re.Match) -> str:
        replacement = replacements.get(match[0].lower(), match[0])
        return (
            replacement.upper()
            if match[0].isupper()
            else replacement.title() if match[0].istitle() else replacement
        )

    return re.sub(r"\d+|[A-Za-z]+", replace_token, value)


def _permute_date(cipher: Feistel, year: int, month: int, day: int) -> date | None:
    """Map a date to its pseudonym regardless of formatting. Return None if the date is invalid."""
    try:
        permuted = date(year, month, day)
    except ValueError:
        return None
    # Days 1-12 only map to days 1-12, so the pseudonym is parsed in the same field order as the original.
    while True:
        day_offset = cipher.permute(
            permuted.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"
        )
        permuted = date.fromordinal(FIRST_DAY + day_offset)
        if (permuted.day > 12) == (day > 12):
            return permuted


class PiiFormat(NamedTuple):
    """A detectable PII format. ``pseudonym_of`` returns None if a match of ``pattern`` fails validation."""

    kind: str
    pattern: str
    pseudonym_of: Callable[[str, Feistel], str | None]


def _with_boundaries(pattern: str) -> str:
    """Wrap the pattern so it does not match inside a longer word or number."""
    return rf"\b(?<!\d[./-])(?:{pattern})\b(?![.-]\d)"


_YEAR = r"(?:19|20)\d\d"
_MONTH = rf"(?i:{'|'.join([*MONTHS, *(month[:3] for month in MONTHS)])})\b"
_DAY = r"\d\d?(?i:st|nd|rd|th)?"

PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,16}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)\b",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "phone", r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}\b", _pseudonymize_phone
    ),
    PiiFormat("phone", r"\+[2-9](?:[ .()-]{0,2}\d){7,14}\b", _pseudonymize_phone),
    PiiFormat(
        "phone",
        r"\([2-9]\d\d\) ?\d{3}[ .-]\d{4}\b|"
        + _with_boundaries(r"[2-9]\d\d([.-])\d{3}\1\d{4}"),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "card",
        _with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip", _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    PiiFormat(
        "date",
        rf"\b(?<!\d[./-])(?:{_YEAR}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2{_YEAR})(?![.-]?\d)",
        _date,
    ),
    PiiFormat(
        "date",
        _with_boundaries(
            rf"(?:{_MONTH}\.? {_DAY}|{_DAY}(?: of |[ -]){_MONTH}\.?)(?:,? |-){_YEAR}"
        ),
        _pseudonymize_text_date,
    ),
)
