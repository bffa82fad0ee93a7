"""Detect PII mentions in text and resolve each to the entity it refers to."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ordermill.llm.pii.names import (
    GENDER_BY_NAME,
    INTRODUCTIONS,
    GENDER_BY_TITLE,
    split_family_name,
)


class Mention(NamedTuple):
    """A detected PII span. Mentions of one entity share a ``kind`` and normalised ``value``.

    ``gender`` is set for given names preceded by a gendered title.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


@dataclass(frozen=True)
class Detector:
    """A regex PII detector. Each named group in ``pattern`` captures a mention of that kind.

    ``hint`` is a linear-time RE2 pre-filter; only texts that match it are searched.
    """

    hint: str
    pattern: regex.Pattern
    accepts: Callable[[str], bool] = bool


def keep_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def luhn_remainder(digits: str) -> int:
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_card(text: str) -> bool:
    """Check for a card number. 16-digit values skip the checksum: mistyped ones are still PII."""
    digits = keep_alphanumeric(text)
    return len(digits) == 16 or (digits[0] in "23456" and luhn_remainder(digits) == 0)


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_CAPITALISED_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*(?:-\p{Lu}\p{Ll}+)?"
_GIVEN_NAME = "|".join(name.title() for name in GENDER_BY_NAME)
_TITLE = "|".join(GENDER_BY_TITLE)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTIONS)}) "
_SECRET_NAME = (
    r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']? ?[=:] ?[\"']?"
)
_KEY_PREFIX = r"(?:AKIA|gh[pousr]_|xox[abp]-|sk_live_|sk-)"

# Ordered by priority: if two mentions overlap, the earlier detector takes precedence.
DETECTORS = (
    Detector(
        "@",
        regex.compile(
            r"(?<![\w.%+-])[.%+-]*+(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)+)"
        ),
        lambda text: text.rpartition(".")[2][:2].isalpha(),
    ),
    Detector(
        _SECRET_NAME,
        regex.compile(rf"{_SECRET_NAME}(?P<secret>[A-Za-z0-9_+/-]{{8,}})"),
        lambda text: any(map(str.isdigit, text)),
    ),
    Detector(
        _KEY_PREFIX, regex.compile(rf"\b{_KEY_PREFIX}(?P<secret>[A-Za-z0-9]{{16,}})")
    ),
    Detector(
        "[A-Z]{2}[0-9]{2}",
        regex.compile(
            r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        lambda text: iban_remainder(keep_alphanumeric(text)) == 1,
    ),
    Detector(
        ":[0-9a-fA-F]{1,4}:",
        regex.compile(
            r"(?<![\w:])(?P<ipv6>[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7})(?!:?\w)"
        ),
        lambda text: text.count("::") == 1 or text.count(":") == 7,
    ),
    Detector(
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(
            rf"(?<!\w|[0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])"
        ),
    ),
    Detector(
        "[0-9]{4}[ -]?[0-9]{4}",
        regex.compile(
            r"(?<![\w+]|[0-9][.,])(?P<card>[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
            r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)"
        ),
        _is_card,
    ),
    Detector(
        "[0-9]{3}-[0-9]{2}-",
        regex.compile(r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)"),
    ),
    Detector(
        "[0-9]{3}[ .-]?[0-9]{4}",
        regex.compile(
            r"(?:\+1[ .-]?(?P<phone>\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4})"
            r"|(?P<phone>\([0-9]{3}\)\s?[0-9]{3}[ .-][0-9]{4})"
            r"|(?<!\w)(?P<phone>[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}))(?!\w)"
        ),
    ),
    Detector(
        r"\+[2-9]",
        regex.compile(
            r"(?<!\w)\+(?:7|[2-9][0-9]{2}(?=[ .-])|[2-9][0-9])[ .-]?"
            r"(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})(?!\w)"
        ),
    ),
    Detector(
        f"(?:{_GIVEN_NAME}) ",
        regex.compile(
            rf"\b(?:(?P<given_name>{_GIVEN_NAME}) ){{1,3}}(?:\p{{Lu}}\. )?"
            rf"(?P<family_name>{_CAPITALISED_NAME})"
        ),
    ),
    Detector(
        rf"(?:{_TITLE})\.? ",
        regex.compile(
            rf"\b(?:(?:{_TITLE})\.? ){{1,3}}+(?:(?P<given_name>{_CAPITALISED_NAME}) )?"
            rf"(?P<family_name>{_CAPITALISED_NAME})"
        ),
    ),
    Detector(
        _INTRODUCTION,
        regex.compile(
            rf"\b{_INTRODUCTION}(?!(?:{_TITLE})\b)(?P<given_name>{_CAPITALISED_NAME})"
            rf"(?: (?P<family_name>{_CAPITALISED_NAME}))?"
        ),
    ),
)
_ANY_HINT = "|".join(detector.hint for detector in DETECTORS)
_CAPITALISED_WORD = regex.compile(
    r"\b\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+(?:-\p{Lu}\p{L}+)?"
)
_AFTER_TITLES = regex.compile(rf"(?<=\b(?:({_TITLE})\.? ){{1,3}})")
_LEADING_ZEROS = re.compile(r"\b0+\B")


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted mentions for each text that contains PII."""
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _ANY_HINT).fill_null(False)
    )
    texts = texts.take(candidate_rows)
    hint_matches = [
        pc.match_substring_regex(texts, d.hint).to_pylist() for d in DETECTORS
    ]
    for row, text, *hits in zip(
        candidate_rows.tolist(), texts.to_pylist(), *hint_matches
    ):
        if mentions := _run_detectors(
            text, [d for d, hit in zip(DETECTORS, hits) if hit]
        ):
            yield row, text, mentions


def _run_detectors(text: str, detectors: list[Detector]) -> list[Mention]:
    mentions, covered = [], bytearray(len(text))

    def add_mention(start: int, end: int, kind: str) -> None:
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            gender = (
                _infer_gender_from_title(text, start) if kind == "given_name" else None
            )
            mentions.append(
                Mention(start, end, kind, _value(kind, text[start:end]), gender)
            )

    for detector in detectors:
        for match in detector.pattern.finditer(text):
            for kind in detector.pattern.groupindex:
                for start, end in match.spans(kind):
                    if detector.accepts(text[start:end]):
                        add_mention(start, end, kind)

    # Also match standalone occurrences of any given or family name detected in this text.
    names = {
        text[m.start : m.end].lower(): m.kind
        for m in mentions
        if m.kind.endswith("_name")
    }
    for word in _CAPITALISED_WORD.finditer(text) if names else ():
        if kind := names.get(word[0].lower()):
            add_mention(*word.span(), kind)
    return sorted(mentions)


def _infer_gender_from_title(text: str, start: int) -> str | None:
    match = _AFTER_TITLES.match(text, start)
    return (
        next(filter(None, map(GENDER_BY_TITLE.get, match.captures(1))), None)
        if match
        else None
    )


def _value(kind: str, raw_value: str) -> str:
    match kind:
        case "phone" | "card" | "ssn" | "iban":
            return keep_alphanumeric(raw_value)
        case "ipv4":
            return _LEADING_ZEROS.sub("", raw_value)
        case "family_name":
            return split_family_name(raw_value.lower())[0]
        case "secret":
            return raw_value
        case _:
            return raw_value.lower()
