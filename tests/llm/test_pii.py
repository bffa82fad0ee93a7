"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re

import pyarrow as pa
import pytest

from ordermill.llm import joins
from ordermill.llm.pii import names
from ordermill.llm.pii.detection import find_mentions, iban_remainder, luhn_remainder
from ordermill.llm.pii.replacement import replace_personal_data
from ordermill.llm.pii.surrogates import surrogate, match_original_format
from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import rows

KEY = b"a key for the tests"
MENTION_CASES = [
    ("mail Ève.34@Mail7.example.com.", "email", "Ève.34@Mail7.example.com"),
    ("call +1 (017) 555-7713%%%", "phone", "(017) 555-7713"),
    ("or 017.555.7713", "phone", "017.555.7713"),
    ("ruf +49 30 1234567 an", "phone", "30 1234567"),
    ("pay 4111 1111 1111 1111 now", "card", "4111 1111 1111 1111"),
    ("pay 9807915762804490!!", "card", "9807915762804490"),
    ("to GB82 WEST 1234 5698 7654 32", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("is 078-05-1120.", "ssn", "078-05-1120"),
    ("from 192.0.2.77.", "ipv4", "192.0.2.77"),
    ("from 2001:db8::8a2e:7334,", "ipv6", "2001:db8::8a2e:7334"),
    ('TOKEN = "00FF00FF00FF00FF"!!', "secret", "00FF00FF00FF00FF"),
    ("ask Dr. Quillfeather", "family_name", "Quillfeather"),
]


def extract_mentions(text):
    return [
        mention
        for _, _, mentions in find_mentions(pa.array([text]))
        for mention in mentions
    ]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


def replaced(spark, texts, key=KEY):
    result = replace_personal_data(
        documents(spark, list(enumerate(texts))), key, "spans"
    )
    return [
        [text[start:end] for start, end, _ in spans]
        for _, text, spans in rows(result, "doc_id", "text", "spans")
    ]


@pytest.mark.parametrize("text, kind, written", MENTION_CASES)
def test_mention_is_detected_and_surrogate_preserves_format(text, kind, written):
    [mention] = extract_mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, written)
    replacement = match_original_format(
        written, kind, surrogate(KEY, kind, mention.value, 0)
    )
    assert replacement != written and (
        shape(replacement) == shape(written) or kind == "family_name"
    )
    assert (
        len({surrogate(key, kind, mention.value, 5) for key in (KEY, b"another key")})
        == 2
    )


def test_ordinary_text_has_no_mentions():
    text = "CC BY-NC 4.0, version 1.2.3.4.5, on 2024-03-05 at 12:30:45, 999.1.1.1"
    text += ", The General Public"
    assert (
        extract_mentions(
            f"{text}, pi 3.1415926535897932, token = none, @home, 1700000000000 ms"
        )
        == []
    )


def test_surrogates_have_valid_checksums():
    assert luhn_remainder(surrogate(KEY, "card", "4111111111111111", 0)) == 0
    assert iban_remainder(surrogate(KEY, "iban", "GB82WEST12345698765432", 0)) == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    text = "Maria Okafor met John Okafor. Later Ms. Okafor left, said MARIA."
    latin, cyrillic = replaced(spark, [text, "Анна Иванова, Иван Иванов"])
    maria, okafor, john, *later_mentions = latin
    assert later_mentions == [okafor, okafor, maria.upper()] and "Okafor" not in latin
    assert [names.GENDER_BY_NAME[name.lower()] for name in (maria, john)] == [
        "female",
        "male",
    ]
    anna, ivanova, ivan, ivanov = cyrillic
    assert [names.GENDER_BY_NAME[name.lower()] for name in (anna, ivan)] == [
        "female",
        "male",
    ]
    assert ivanova == f"{ivanov}а" and re.fullmatch("[А-Яа-я]+", "".join(cyrillic))


def test_infers_name_gender_from_titles_across_corpus(spark):
    texts = ["Mr Luca Voss", "Herr Dr. Luca Voss", "Ms Luca Voss", "My name is Luca."]
    texts += ["Mrs. Ingrid Voss", "Dr Ingrid Voss", "Mr Noa Voss", "Ms Noa Voss"]
    given_names = [spans[0] for spans in replaced(spark, texts)]
    luca = given_names[0]
    ingrid = given_names[4]
    noa = given_names[6]
    assert given_names == [luca] * 4 + [ingrid] * 2 + [noa] * 2
    genders = [names.infer_gender(name.lower()) for name in (luca, ingrid, noa)]
    assert genders == ["male", "female", "female"]


@pytest.mark.parametrize("attempt", [0, 5, 20])
@pytest.mark.parametrize(
    "female, male", [("rosetta", "leonardo"), ("ксения", "глеб"), ("ζωή", "σπύρος")]
)
def test_unlisted_name_surrogates_preserve_script_and_suffix_gender(
    female, male, attempt
):
    for name, gender in ((female, "female"), (male, "male")):
        replacement = surrogate(KEY, "given_name", name, attempt)
        assert names.infer_gender(replacement) == gender
        assert names.get_unicode_script(replacement[0]) == names.get_unicode_script(
            name[0]
        )


@pytest.mark.parametrize(
    "text, found",
    [
        ("Hi, my name is Thandi Mokoena. Ask Thandi.", ["Thandi", "Mokoena", "Thandi"]),
        ("Меня зовут Ксения, а это госпожа Орлова", ["Ксения", "Орлова"]),
        ("My name is Dr. Voss", ["Voss"]),
        ("my name is not important", []),
    ],
)
def test_detects_names_in_self_introductions(text, found):
    assert [
        text[mention.start : mention.end] for mention in extract_mentions(text)
    ] == found


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_surrogates_stay_unique_when_value_space_is_exhausted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    full_names = [f"{name.title()} Smith" for name in names.GENDER_BY_NAME]
    emails = [f"{letter}@x.example" for letter in "abcdefghijklmnopqrstuvwxyz"]
    ips = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    texts = full_names + emails + ips
    surrogates = [
        spans[0]
        for spans in replaced(spark, texts + [f"again {text}" for text in texts])
    ]
    assert surrogates[: len(texts)] == surrogates[len(texts) :]
    assert len(set(surrogates)) == len(texts)
    assert set(surrogates).isdisjoint(text.split()[0] for text in texts)


def test_phone_number_gets_same_surrogate_across_formats(spark):
    [parenthesized], [dotted] = replaced(
        spark, ["+1 (017) 555-7713", "017.555.7713"], key=None
    )
    assert re.sub(r"\D", "", parenthesized) == dotted.replace(".", "") != "0175557713"


def test_preserves_edge_case_rows_and_extra_columns(spark):
    filler = "plain words " * 300_000 + "a." * 100_000 + " "
    docs = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (None, filler + "me@a.example"),
    ]
    result = replace_personal_data(documents(spark, docs), KEY)
    (_, long_text, *extra_values), *other_rows = rows(result)
    assert (
        other_rows == [(*row, *CONFLICTING_COLUMNS) for row in docs[:4]]
        and tuple(extra_values) == CONFLICTING_COLUMNS
    )
    assert long_text.startswith(filler) and "me@a.example" not in long_text
    assert rows(replace_personal_data(documents(spark, []))) == []
