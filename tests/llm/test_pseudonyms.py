"""Test that pseudonymization is format-preserving, deterministic and reversible. All PII and keys are synthetic."""

import re
from datetime import date, datetime

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from zonewatt.llm.feistel import FeistelCipher
from zonewatt.llm.pseudonyms import (
    luhn_check_digit,
    pseudonymize,
    replace_personal_data,
)

TEST_KEY = "a key made up for the test"
PII_CASES = [
    ("card", "4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
    ("card", "378282246310005", r"\d{15}"),
    ("card", "4111.1111.1111.1111", r"(\d{4}\.){3}\d{4}"),
    ("iban", "GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    ("iban", "BE68 5390 0754 7034 EUR", r"BE\d\d( \d{4}){3} EUR"),
    ("ssn", "123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ("ssn", "SSN: 123456789", r"SSN: \d{9}"),
    (
        "ssn",
        "social security no. 123 45 6789",
        r"social security no\. \d{3} \d\d \d{4}",
    ),
    ("mac", "00:00:5E:00:53:AF", r"([0-9A-F]{2}:){5}[0-9A-F]{2}"),
    ("ip", "192.0.2.17", r"(\d{1,3}\.){3}\d{1,3}"),
    ("ip", "2001:db8::8a2e:370:7334", r"[0-9a-f:]+"),
    ("phone", "+1 (202) 555-0143", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("phone", "+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
    ("phone", "(202) 555 0143", r"\(\d{3}\) \d{3} \d{4}"),
    ("phone", "Tel.: 020 7946 0958", r"Tel\.: \d{3} \d{4} \d{4}"),
    ("date", "the 3rd of March 1990", r"the \d+(st|nd|rd|th) of [A-Z][a-z]+ \d{4}"),
    ("date", "JUNE 21, 1975", r"[A-Z]+ \d+, \d{4}"),
    ("date", "1984-02-29", r"\d{4}-\d\d-\d\d"),
    ("date", "03.11.1999", r"\d\d\.\d\d\.\d{4}"),
    ("date", "March 5, 1984", r"[A-Z][a-z]+ \d+, \d{4}"),
    (
        "email",
        "Ann.Lée+7@mail.example.org",
        r"[A-Z][a-z]{2}\.[A-Z]\w[a-z]\+\d@[a-z]{4}\.[a-z]{7}\.org",
    ),
    ("secret", 'token = "0123456789abcdef0123"', r'token = "[0-9a-f]{20}"'),
]


def hidden(text, key=TEST_KEY, inverse=False):
    return replace_personal_data(text, FeistelCipher(key, inverse))[0]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation_of_any_range(size):
    permuted = [
        FeistelCipher(TEST_KEY).permute(value, size, "test") for value in range(size)
    ]
    restored = [
        FeistelCipher(TEST_KEY, inverse=True).permute(value, size, "test")
        for value in permuted
    ]
    assert sorted(permuted) == restored == list(range(size))


@pytest.mark.parametrize("kind, value, shape", PII_CASES)
def test_pseudonym_is_format_preserving_reversible_and_key_dependent(
    kind, value, shape
):
    text, counts = replace_personal_data(
        f"Write to ({value}).", FeistelCipher(TEST_KEY)
    )
    assert (
        counts == {kind: 1}
        and value not in text
        and re.fullmatch(rf"Write to \({shape}\)\.", text)
    )
    assert hidden(text, inverse=True) == f"Write to ({value})."
    assert hidden(value) != hidden(value, "another made-up key")


def test_pseudonym_is_consistent_across_formats():
    card = hidden("4111111111111111")
    assert (
        hidden("4111-1111-1111-1111").replace("-", "") == card
        and luhn_check_digit(card[:-1]) == card[-1]
    )
    assert re.sub(r"\D", "", hidden("+1 (202) 555-0143")) == "1" + re.sub(
        r"\D", "", hidden("202.555.0143")
    )
    assert (
        date.fromisoformat(hidden("1984-03-25"))
        == datetime.strptime(hidden("03/25/1984"), "%m/%d/%Y").date()
    )
    assert hidden("202 555 0143") == hidden("202-555-0143").replace("-", " ")
    assert hidden("SSN 123456789") == "SSN " + hidden("123-45-6789").replace("-", "")
    assert hidden("Sept. 3, 1990") == hidden("Sep. 3, 1990") != "Sep. 3, 1990"
    assert hidden("ANN@EXAMPLE.ORG") == hidden("ann@example.org").upper()


def test_adjacent_values_are_replaced_independently():
    values = [value for _, value, _ in PII_CASES]
    assert all(
        hidden(f"{left} {right}") == f"{hidden(left)} {hidden(right)}"
        for left in values
        for right in values
    )


def test_values_that_only_resemble_pii_are_unchanged():
    text = "4111111111111112, GB83WEST12345698765432, 666-45-6789, 300.1.1.1, v1.2.3.4.5, 2023-02-29, "
    text += "12:30:45, a[1::2], @ann, order 123456789, hotel 12345678, phone 2 times, 1 234 567 890, May 32nd, 1990"
    assert hidden(text) == text


@pytest.mark.parametrize("others", [EDGE_CASE_DOCS, []], ids=["odd", "none"])
def test_pseudonyms_match_across_documents_and_clean_text_is_unchanged(spark, others):
    pii_rows = [
        (50 + i, f"{generate_text(i, n_words)} 192.0.2.17")
        for i, n_words in enumerate([0, 20_000])
        if others
    ]
    docs = create_documents_df(
        spark, [*others, *pii_rows], clashing=["n_replaced", "rewritten"]
    )
    result_df = pseudonymize(docs, TEST_KEY)
    expected_pii_rows = [
        (doc_id, text.replace("192.0.2.17", hidden("192.0.2.17")), 1, "clash", "ip")
        for doc_id, text in pii_rows
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *((doc_id, text, 0, "clash", "") for doc_id, text in others),
            *expected_pii_rows,
        ]
    )
    assert to_multiset(
        pseudonymize(result_df, TEST_KEY, restore=True).select("doc_id", "text")
    ) == to_multiset([*others, *pii_rows])
