"""Tests for personal data pseudonymisation. All names, addresses and numbers are synthetic."""

import ipaddress
import re
import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundlens.llm import queries
from fundlens.llm.names import GIVEN_NAMES
from fundlens.llm.personal_data import Pseudonymiser, replace_personal_data
from fundlens.llm.surrogates import Cipher, iban_residue, luhn_residue
from tests.llm.support import (
    make_documents_df,
    physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_tuples

KEY = b"made-up key"


def extract_surrogates(text, key=KEY):
    rewritten, entities = Pseudonymiser(key).rewrite(text)
    return [(kind, rewritten[start:end]) for kind, start, end in entities]


def values(text):
    return [value for _, value in extract_surrogates(text)]


def shape(text):
    return [
        (unicodedata.category(c), unicodedata.name(c)[:5]) if c.isalnum() else c
        for c in text
    ]


@pytest.mark.parametrize("limit", [1, 2, 10, 97, 1000])
def test_cipher_is_a_permutation(limit):
    assert sorted(Cipher(KEY).number(value, limit) for value in range(limit)) == list(
        range(limit)
    )


@pytest.mark.parametrize("key", [bytes([number]) for number in range(8)])
def test_surrogates_do_not_collide_across_documents(key):
    names = [f"Ms {name}" for name in GIVEN_NAMES["latin", "female"].split()]
    addresses = [f"{a}@{b}.example" for a in "aeiou" for b in "aeiou"]
    rewritten = {
        text: Pseudonymiser(key).rewrite(text)[0] for text in names + addresses
    }
    assert all(text != replacement for text, replacement in rewritten.items())
    assert len(set(rewritten.values())) == len(rewritten)


@pytest.mark.parametrize(
    ("kind", "original"),
    [
        ("email", "Zoé.Test+7@mail2.example.com"),
        ("email", "почта@пример.example"),
        ("phone", "+1 (202) 555-0143"),
        ("phone", "+44 20 7946 0958"),
        ("card", "4111 1111 1111 1111"),
        ("card", "1234567890123456"),
        ("national_id", "000-12-3456"),
        ("national_id", "ABCDE1234F"),
        ("bank_account", "GB82 WEST 1234 5698 7654 32"),
        ("ip_address", "192.0.2.44"),
    ],
)
def test_surrogate_preserves_type_format_and_script(kind, original):
    [(detected_kind, surrogate)] = extract_surrogates(f"see {original}. Thanks")
    assert (
        detected_kind == kind
        and surrogate != original
        and shape(surrogate) == shape(original)
    )
    assert (
        extract_surrogates(f"{original}!!")
        == [(kind, surrogate)]
        != extract_surrogates(original, b"other key")
    )


def test_checksums_and_ranges_stay_valid():
    card, account, address = values(
        "4111111111111111, GB82WEST12345698765432, 203.0.113.255"
    )
    assert luhn_residue(card) == 0 and card[0] == "4"
    assert iban_residue(account) == 1 and ipaddress.ip_address(address)


def test_name_surrogates_preserve_gender_script_and_coreference():
    surrogates = values(
        "Mary Quill met Dr. Okafor and John Quill. Later MARY thanked Okafor. Nice Day"
    )
    mary, quill, okafor, john, *repeat_mentions = surrogates
    assert (
        mary in GIVEN_NAMES["latin", "female"] and john in GIVEN_NAMES["latin", "male"]
    )
    assert repeat_mentions == [quill, mary.upper(), okafor] and shape(quill) == shape(
        "Quill"
    )

    anna, surname, rahul, _ = values("Анна Выдуманова и राहुल नकली से")
    assert (
        anna in GIVEN_NAMES["cyrillic", "female"]
        and rahul in GIVEN_NAMES["devanagari", "male"]
    )
    assert surname.endswith("ова") and surname != "Выдуманова"


def test_format_variants_of_an_entity_map_to_same_surrogate():
    intl_phone, national_phone, upper_email, lower_email = values(
        "+1 (202) 555-0143, 202.555.0143, AB@X.EXAMPLE, ab@x.example"
    )
    assert (
        re.sub(r"\D", "", intl_phone) == "1" + re.sub(r"\D", "", national_phone)
        and upper_email == lower_email.upper()
    )


@pytest.mark.parametrize(
    ("prefix", "originals"),
    [
        ("Ms ", GIVEN_NAMES["greek", "female"].split()),
        ("Ms ", [a + b for a in "AEIOU" for b in "aeiou"]),
        ("", [f"{a}@{b}.example" for a in "aeiou" for b in "aeiou"]),
        (
            "",
            [f"{a}.{b}.{c}.1" for a in range(10) for b in range(10) for c in range(10)],
        ),
    ],
)
def test_surrogates_stay_distinct_when_value_space_is_exhausted(prefix, originals):
    surrogates = values(", ".join(prefix + original for original in originals * 2))
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates) - set(originals)) == len(originals)


def test_text_without_personal_data_is_unchanged():
    text = "On 2024-03-01 The Fund paid 1,250.50 (v1.2.3.4.5) at 3.14159265358979 to Paris @ noon."
    assert Pseudonymiser(KEY).rewrite(text) == (text, [])


@given(
    st.lists(
        st.sampled_from([*"İßẞ_@.+- 1漢\n", "Mr ", "Anna ", "Ab", "5550143", "x.org"])
    )
)
def test_text_around_surrogates_is_unchanged(parts):
    def get_text_outside_spans(text, spans):
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        return [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]

    text = "".join(parts)
    pseudonymiser = Pseudonymiser(KEY)
    rewritten, entities = pseudonymiser.rewrite(text)
    expected = get_text_outside_spans(
        text, [mention[:2] for mention in pseudonymiser.detect(text)]
    )
    assert (
        get_text_outside_spans(rewritten, [entity[1:] for entity in entities])
        == expected
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    address = "someone@mail.example"
    texts = [None, "", address, address, "word " * 300_000 + address]
    replaced_df = replace_personal_data(
        with_conflicting_columns(make_documents_df(spark, texts), "entities", "kind"),
        KEY,
    )
    expected = [text and text.replace(address, *values(address)) for text in texts]
    assert collect_tuples(replaced_df, "doc_id", "text") == list(enumerate(expected))
    assert "Exchange" not in physical_plan(replaced_df)
    assert replace_personal_data(make_documents_df(spark, []), KEY).collect() == []


def test_query_replaces_all_personal_data_and_nothing_else(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    rewritten_by_id = dict(
        collect_tuples(
            queries.pseudonymised_documents(spark, data_dir), "doc_id", "text"
        )
    )
    for row in read_table_rows(data_dir, "documents"):
        originals, text = (
            pii_pattern.findall(row["text"]),
            rewritten_by_id[row["doc_id"]],
        )
        assert not any(original in text for original in originals)
        assert len(pii_pattern.findall(text)) == len(originals) and (
            originals or text == row["text"]
        )
