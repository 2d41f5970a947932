"""Test pseudonymization for coverage, validity, consistency and reversibility. All PII is fake."""

import re
from datetime import date, timedelta

import pytest

from barloom.llm.pii import PII_TYPES, pseudonymize, restore
from barloom.session import checkpoint_dataframe
from tests.llm.builders import (
    make_corpus,
    doc,
    edge_case_docs,
    passes_luhn,
    with_conflicting_columns,
)

KEY = "a key made up for the test"
SAMPLES = {
    "email": [
        "jo.doe+7@mail.example.com",
        "JO.DOE+7@MAIL.EXAMPLE.COM",
        "rené@example.org",
    ],
    "secret": [
        'token = "0123456789abcdef0123456789abcdef"',
        "TOKEN: 0123456789ABCDEF0123456789ABCDEF",
        '{"api_key": "made_up-For7heTest0nly"}',
    ],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["123-45-6789", "123-45-6789", "899-99-9999"],
    "ip_address": ["192.0.2.1", "192.0.2.1", "203.0.113.255"],
    "date": [
        "2024-02-29",
        "2024/02/29",
        "29.02.2024",
        "12/31/1999",
        "29 Feb 2024",
        "Feb 29, 2024",
    ],
    "phone": [
        "(202) 555-0143",
        "202.555.0143",
        "+1 (202) 555-0143",
        "+44 20 7946 0958",
    ],
}
NON_PII_TEXT = (
    "4111111111111112 DE00370400440532013000 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29 0001-01-01 "
    "version 4.0. of 1999, a4111111111111111f, 12345678 @home 30 Feb 2024 "
    "key: internationalization, token = a1b2, commit 0123456789abcdef0123"
)
PII_VALUES = [value for values in SAMPLES.values() for value in values]
DATES = [str(date(2099, 12, 31) - timedelta(n)) for n in range(1500)]
IP_ADDRESSES = [".".join(f"{n:04d}") for n in range(1500)]
TEXTS = [
    *PII_VALUES,
    NON_PII_TEXT,
    " ".join(PII_VALUES),
    " ".join(DATES),
    " ".join(IP_ADDRESSES),
    "(192.0.2.1).",
    "token: 4111111111111111",
]
ROWS = [doc(*row) for row in enumerate(TEXTS)] + edge_case_docs()


@pytest.fixture(scope="module")
def hidden(spark):
    return checkpoint_dataframe(
        pseudonymize(with_conflicting_columns(make_corpus(spark, ROWS), "n_card"), KEY)
    )


@pytest.fixture(scope="module")
def result_of(hidden):
    texts_by_id = {doc_id: text for doc_id, text, *_ in ROWS}
    return {texts_by_id[row.doc_id]: row for row in hidden.collect()}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("kind", PII_TYPES)
def test_replaces_values_with_consistent_format_preserving_pseudonyms(result_of, kind):
    for value in SAMPLES[kind]:
        row = result_of[value]
        assert row.text != value and shape(row.text) == shape(value)
        assert [name for name in PII_TYPES for _ in range(row[f"n_{name}"])] == [kind]
    first, second = (
        re.sub(r"\W", "", result_of[value].text.lower()) for value in SAMPLES[kind][:2]
    )
    assert first == second


def test_pseudonyms_are_independent_of_context(result_of):
    assert result_of[" ".join(PII_VALUES)].text == " ".join(
        result_of[value].text for value in PII_VALUES
    )
    assert result_of["(192.0.2.1)."].text == f"({result_of['192.0.2.1'].text})."
    assert (
        result_of["+1 (202) 555-0143"].text == f"+1 {result_of['(202) 555-0143'].text}"
    )


def test_pseudonyms_are_consistent_across_formats_and_label_prefixes(result_of):
    day = date.fromisoformat(result_of["2024-02-29"].text)
    assert result_of["29 Feb 2024"].text == f"{day:%d %b %Y}"
    assert result_of["Feb 29, 2024"].text == f"{day:%b %d, %Y}"
    card = result_of["4111111111111111"].text
    assert result_of["token: 4111111111111111"].text == f"token: {card}"
    assert re.fullmatch('token = "[0-9a-f]{32}"', result_of[SAMPLES["secret"][0]].text)


def test_pseudonyms_are_valid_and_never_collide(result_of):
    assert passes_luhn(result_of["4111111111111111"].text)
    iban = result_of["DE89370400440532013000"].text
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert len(
        set(map(date.fromisoformat, result_of[" ".join(DATES)].text.split()))
    ) == len(DATES)
    assert len(set(result_of[" ".join(IP_ADDRESSES)].text.split())) == len(IP_ADDRESSES)


def test_non_pii_text_and_edge_cases_are_unchanged(hidden, result_of):
    for text in [NON_PII_TEXT, *(row[1] for row in edge_case_docs())]:
        row = result_of[text]
        assert (row.text, row.found) == (text, "mine") and not any(
            row[f"n_{kind}"] for kind in PII_TYPES
        )
    assert hidden.count() == len(ROWS)


def test_restore_recovers_original_texts(hidden):
    restored = {row.doc_id: row.text for row in restore(hidden, KEY).collect()}
    assert restored == dict(row[:2] for row in ROWS)


def test_handles_different_key_empty_key_and_empty_input(spark, result_of):
    text = " ".join(PII_VALUES)
    other_key_df = pseudonymize(make_corpus(spark, [doc(0, text)]), KEY.upper())
    assert other_key_df.first().text not in (text, result_of[text].text)
    assert pseudonymize(make_corpus(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(other_key_df, "")
