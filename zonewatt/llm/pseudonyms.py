"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, then mapped through a keyed permutation of all valid values of its type. A card number
therefore remains a card number with a valid check digit, equal values get equal pseudonyms across documents and
runs, distinct values never collide, and no lookup table has to be built or shared. Anyone with the key can reverse
the mapping, so the key is as sensitive as the data.
"""

import ipaddress
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Columns, with_batch_columns
from zonewatt.llm.feistel import FeistelCipher
from zonewatt.llm.tables import unique_column_name, sanitize_text

_MONTHS = "January February March April May June July August September October November December".split()
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial numbers for a US Social Security number.
_SSN_PARTS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]
_HEX = "0123456789abcdef"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(
    template: str, symbols: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Replace each match of ``pattern`` in ``template`` with the next of ``symbols``, preserving separators."""
    symbol_iter = iter(symbols)
    return re.sub(pattern, lambda _: next(symbol_iter), template)


def _replace_groups(found: re.Match, values: Mapping[str, str]) -> str:
    """Return the matched text with its named groups replaced by ``values``. Unmatched groups are skipped."""
    text, offset = found[0], found.start()
    for name in sorted(
        filter(found.groupdict().get, values), key=found.start, reverse=True
    ):
        text = (
            text[: found.start(name) - offset]
            + values[name]
            + text[found.end(name) - offset :]
        )
    return text


def _get_alphabet(character: str) -> str:
    """Return the valid replacements for ``character``. Punctuation maps only to itself."""
    if not character.isalnum():
        return character
    if character.isascii():
        alphabets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
        return next(alphabet for alphabet in alphabets if character in alphabet)
    start = ord(character) // 64 * 64
    return "".join(filter(str.isalnum, map(chr, range(start, start + 64))))


def _permute_characters(text: str, cipher: FeistelCipher, domain: str) -> str:
    return "".join(
        cipher.permute_symbols(
            text, [_get_alphabet(character) for character in text], domain
        )
    )


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(found: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(found[0])
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = _permute_characters(digits[:-1], cipher, "card")
    return _fill_template(found[0], payload + luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country + '00')) % 97:02d}"


def _pseudonymize_iban(found: re.Match, cipher: FeistelCipher) -> str | None:
    compact = found[0].replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    # A short uppercase word after a space-separated IBAN can be matched as an extra group.
    for length in (
        (len(account), (len(account) - 1) // 4 * 4)
        if " " in found[0]
        else (len(account),)
    ):
        if _iban_check_digits(country, account[:length]) == check_digits:
            permuted = _permute_characters(account[:length], cipher, f"iban/{country}")
            return _fill_template(
                found[0],
                country
                + _iban_check_digits(country, permuted)
                + permuted
                + account[length:],
                r"\S",
            )
    return None


def _pseudonymize_ssn(found: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(found[0])
    parts = [int(digits[:3]), int(digits[3:5]), int(digits[5:])]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return _fill_template(
        found[0],
        "{:03d}{:02d}{:04d}".format(*cipher.permute_symbols(parts, _SSN_PARTS, "ssn")),
    )


def _pseudonymize_ipv4(found: re.Match, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in found[0].split(".")]
    return (
        ".".join(map(str, cipher.permute_symbols(octets, [range(256)] * 4, "ipv4")))
        if max(octets) < 256
        else None
    )


def _pseudonymize_ipv6(found: re.Match, cipher: FeistelCipher) -> str | None:
    try:
        address = ipaddress.IPv6Address(found[0])
    except ValueError:
        return None
    # Shorter matches, such as the slice 1::2, are rarely addresses and never PII.
    if len(found[0].replace(":", "")) < 8:
        return None
    return str(ipaddress.IPv6Address(cipher.permute(int(address), 2**128, "ipv6")))


def _pseudonymize_mac(found: re.Match, cipher: FeistelCipher) -> str:
    permuted = (
        f"{cipher.permute(int(re.sub('[:-]', '', found[0]), 16), 2**48, 'mac'):012x}"
    )
    return _fill_template(
        found[0], permuted.upper() if found[0].isupper() else permuted, r"\w"
    )


def _pseudonymize_phone(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize only the national number, so it maps to the same value with or without a country code."""
    digits = _extract_digits(found["number"])
    if not 7 <= len(digits) <= 13:
        return None
    return _replace_groups(
        found,
        {
            "number": _fill_template(
                found["number"], _permute_characters(digits, cipher, "phone")
            )
        },
    )


def _pseudonymize_date(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date, preserving its format. Equal dates map to the same date regardless of format."""
    has_month_name = found["month"].isalpha()
    month = (
        [name[:3] for name in _MONTHS].index(found["month"][:3].title()) + 1
        if has_month_name
        else int(found["month"])
    )
    try:
        ordinal = date(int(found["year"]), month, int(found["day"])).toordinal()
    except ValueError:
        return None
    new_date = date.fromordinal(*cipher.permute_symbols([ordinal], [_DAYS], "date"))
    is_padded = (
        found["day"].startswith("0")
        if has_month_name
        else len(found["day"] + found["month"]) == 4
    )
    month_name = _MONTHS[new_date.month - 1][
        : None if found["month"].title() in _MONTHS else 3
    ]
    month_name = month_name.upper() if found["month"].isupper() else month_name
    width = 2 if is_padded else 1
    month_text = month_name if has_month_name else f"{new_date.month:0{width}}"
    fields = {
        "year": str(new_date.year),
        "month": month_text,
        "day": f"{new_date.day:0{width}}",
    }
    return _replace_groups(
        found, {**fields, "ordinal": _ORDINAL_SUFFIXES.get(new_date.day, "th")}
    )


def _pseudonymize_email(found: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize the user and host separately, ignoring case. Addresses that share a host still share one."""
    user, host = (found[part].encode().lower().decode() for part in ("user", "host"))
    pseudonym = f"{_permute_characters(user, cipher, 'user')}@{_permute_characters(host, cipher, 'host')}.{found['top']}"
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for new, old in zip(pseudonym, found[0])
    )


def _pseudonymize_secret(found: re.Match, cipher: FeistelCipher) -> str | None:
    value = found["value"]
    if set(value) <= set(_HEX):
        return found["prefix"] + "".join(
            cipher.permute_symbols(value, [_HEX] * len(value), "secret")
        )
    return found["prefix"] + _permute_characters(value, cipher, "secret")


class _PiiFormat(NamedTuple):
    """A PII format. ``replace`` returns the pseudonym for a match of ``pattern``, or None if the value is invalid."""

    kind: str
    replace: Callable[[re.Match, FeistelCipher], str | None]
    pattern: str


_START = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_END = r"(?![0-9A-Za-z])(?!\.[0-9])"
_YEAR = "(?P<year>(?:19|20)[0-9]{2})"
_MONTH = "(?P<month>[0-9]{1,2})"
_DAY = "(?P<day>[0-9]{1,2})"
_MONTH_WORDS = "|".join([*_MONTHS, "Sept", *(name[:3] for name in _MONTHS)])
_MONTH_NAME = f"(?P<month>{_MONTH_WORDS}|{_MONTH_WORDS.upper()})"
_NTH_DAY = f"{_DAY}(?P<ordinal>st|nd|rd|th)?"
# Digit sequences without a distinctive format match only when preceded by an identifying label.
_LABEL_END = r"(?: number| no)?[.:#]{0,2} ?"
_SSN_LABEL = rf"\b(?i:(?:ssn|social security){_LABEL_END})"
_PHONE_LABEL = rf"\b(?i:(?:tel|telephone|phone|mobile|fax){_LABEL_END})"
_SECRET_NAME = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)["']? ?[:=] ?["']?"""
# Ordered by priority: when matches overlap, the earlier format takes precedence.
_PII_FORMATS = [
    _PiiFormat(
        "email",
        _pseudonymize_email,
        r"(?<![\w.%+-])(?P<user>[\w.%+-]{1,256})@(?P<host>[\w.-]{1,253})\.(?P<top>[A-Za-z]{2,})",
    ),
    _PiiFormat(
        "secret",
        _pseudonymize_secret,
        r"\b(?P<prefix>AKIA|gh[opsu]_|[sr]k_live_|xox[abp]-)(?P<value>[0-9A-Za-z-]{16,4096})",
    ),
    _PiiFormat(
        "secret",
        _pseudonymize_secret,
        rf"(?P<prefix>{_SECRET_NAME})(?=[\w+/-]{{0,64}}[0-9])(?P<value>[\w+/-]{{12,4096}})",
    ),
    _PiiFormat(
        "iban",
        _pseudonymize_iban,
        r"\b[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)\b",
    ),
    _PiiFormat(
        "ssn",
        _pseudonymize_ssn,
        rf"{_SSN_LABEL}[0-9]{{3}}( ?)[0-9]{{2}}\1[0-9]{{4}}{_END}",
    ),
    _PiiFormat("card", _pseudonymize_card, rf"{_START}[0-9]{{13,19}}{_END}"),
    _PiiFormat(
        "card",
        _pseudonymize_card,
        rf"{_START}(?<![0-9]-)[0-9]{{4}}([ .-])(?:[0-9]{{4}}\1){{2}}[0-9]{{4}}{_END}",
    ),
    _PiiFormat(
        "card",
        _pseudonymize_card,
        rf"{_START}(?<![0-9]-)[0-9]{{4}}([ -])[0-9]{{6}}\1[0-9]{{4,5}}{_END}",
    ),
    _PiiFormat(
        "ssn", _pseudonymize_ssn, rf"{_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}"
    ),
    _PiiFormat(
        "ip", _pseudonymize_ipv4, rf"{_START}(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}{_END}"
    ),
    _PiiFormat(
        "ip",
        _pseudonymize_ipv6,
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    _PiiFormat(
        "mac",
        _pseudonymize_mac,
        r"\b(?<![0-9][:-])[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\1){4}[0-9A-Fa-f]{2}\b(?![:-]\w)",
    ),
    _PiiFormat(
        "date",
        _pseudonymize_date,
        rf"{_START}{_YEAR}(?P<mark>[-/]){_MONTH}(?P=mark){_DAY}(?![0-9])",
    ),
    _PiiFormat("date", _pseudonymize_date, rf"{_START}{_MONTH}/{_DAY}/{_YEAR}{_END}"),
    _PiiFormat(
        "date",
        _pseudonymize_date,
        rf"{_START}{_DAY}(?P<mark>[-./]){_MONTH}(?P=mark){_YEAR}{_END}",
    ),
    _PiiFormat(
        "date", _pseudonymize_date, rf"\b{_MONTH_NAME}\.? {_NTH_DAY},? {_YEAR}{_END}"
    ),
    _PiiFormat(
        "date",
        _pseudonymize_date,
        rf"{_START}{_NTH_DAY} (?:of )?{_MONTH_NAME}\.?,? {_YEAR}{_END}",
    ),
    _PiiFormat(
        "phone",
        _pseudonymize_phone,
        rf"{_START}(?:\+?1[ .-]?)?"
        rf"(?P<number>(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[.-][0-9]{{4}}){_END}",
    ),
    _PiiFormat(
        "phone",
        _pseudonymize_phone,
        rf"{_START}(?:\+(?:[0-9]{{1,3}}[ .-]|[17]|[0-9]{{2}}))"
        rf"(?P<number>(?:\([0-9]{{1,4}}\) ?)?[0-9](?:[ .-]?[0-9]){{4,11}}){_END}",
    ),
    _PiiFormat(
        "phone",
        _pseudonymize_phone,
        rf"{_START}(?P<number>(?:\([0-9]{{3}}\) ?|[0-9]{{3}} )[0-9]{{3}} [0-9]{{4}}){_END}",
    ),
    _PiiFormat(
        "phone",
        _pseudonymize_phone,
        rf"{_PHONE_LABEL}(?P<number>(?:\([0-9]{{2,5}}\) ?)?[0-9](?:[ ./-]?[0-9]){{4,12}}){_END}",
    ),
]
# Texts that do not match this pattern contain none of the formats and are skipped without conversion to Python.
_PII_PREFILTER_PATTERN = (
    "[0-9@]|AKIA|gh[opsu]_|k_live_|xox[abp]-|:[A-Fa-f]*:|(-[A-Fa-f]{2}){5}"
)


def replace_personal_data(text: str, cipher: FeistelCipher) -> tuple[str, Counter]:
    """Return the pseudonymized text and the replacement count per PII type."""
    replaced_mask = bytearray(len(text))
    edits = []
    counts = Counter()
    for kind, replace, pattern in _PII_FORMATS:
        regex, position = re.compile(pattern), 0
        while found := regex.search(text, position):
            # A valid value may start inside a rejected match.
            position = found.start() + 1
            # A variable-length number can overlap an already replaced span. Re-match up to the start of that span.
            if (overlap_start := replaced_mask.find(1, *found.span())) >= 0:
                found = regex.match(text, found.start(), overlap_start)
            if found and (pseudonym := replace(found, cipher)):
                start, end = found.span()
                replaced_mask[start:end], position = b"\1" * (end - start), end
                edits.append((start, end, pseudonym))
                counts[kind] += 1
    parts, prev_end = [], 0
    for start, end, pseudonym in sorted(edits):
        parts += [text[prev_end:start], pseudonym]
        prev_end = end
    return "".join([*parts, text[prev_end:]]), counts


def pseudonymize(docs: DataFrame, key: bytes | str, restore: bool = False) -> DataFrame:
    """Pseudonymize PII in the full ``text`` column and add ``n_replaced`` and comma-separated ``replaced_kinds``.

    Covers card numbers and IBANs with valid check digits, plausible Social Security numbers, IP and MAC addresses,
    phone numbers, valid dates from 1900 to 2099, email addresses and access tokens. Matches that fail validation are
    left unchanged, as are unformatted digits without a preceding label such as "SSN" or "Tel.". ``restore`` maps
    pseudonyms back to their original values, except for ambiguous ones such as 04/05/1990.

    Null and empty texts are unchanged. Rows are processed independently, without a shuffle. Existing columns with
    the output names are overwritten; all others pass through.
    """
    cipher = FeistelCipher(key, inverse=restore)
    rewritten_col = unique_column_name(docs, "rewritten")

    def pseudonymize_batch(texts: pa.Array) -> Columns:
        new_texts = [None] * len(texts)
        totals = [0] * len(texts)
        kinds = [""] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
        ):
            text, counts = replace_personal_data(texts[row].as_py(), cipher)
            if counts:
                new_texts[row], totals[row], kinds[row] = (
                    text,
                    counts.total(),
                    ",".join(sorted(counts)),
                )
        return {rewritten_col: new_texts, "n_replaced": totals, "replaced_kinds": kinds}

    rewritten_df = with_batch_columns(
        docs,
        sanitize_text(),
        f"{rewritten_col} string, n_replaced long, replaced_kinds string",
        pseudonymize_batch,
    )
    return rewritten_df.withColumn("text", F.coalesce(rewritten_col, "text")).drop(
        rewritten_col
    )
