"""Generate format-preserving surrogates for PII entities from a secret key.

A surrogate depends only on the key, the entity, its gender and the attempt number, so it is
deterministic across tasks. Later attempts sample from larger value spaces to resolve collisions.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Sequence
from functools import lru_cache

from ordermill.llm.pii import names
from ordermill.llm.pii.detection import iban_remainder, luhn_remainder

# After this many collisions, treat the format as exhausted and lengthen the surrogate.
_ATTEMPTS_PER_FORMAT = 8
_ATTEMPTS_WITH_REAL_NAMES = 3
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}


class _KeyedRandom:
    """Deterministic pseudorandom generator whose output is unpredictable without the key."""

    def __init__(self, key: bytes, *seed_parts: object):
        self._state = hmac.digest(
            key, "\0".join(map(str, seed_parts)).encode(), "sha256"
        )

    def pick(self, options: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def like(self, text: str, letters: str | None = None) -> str:
        """Randomise digits and letters, preserving character class, script and case."""
        return "".join(self.pick(_get_alphabet(char, letters)) for char in text)


def surrogate(
    key: bytes, kind: str, value: str, attempt: int, gender: str | None = None
) -> str:
    """Return a normalised surrogate. ``gender`` overrides the gender inferred from a given name."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_digits = rng.like("0" * (attempt // _ATTEMPTS_PER_FORMAT))
    match kind:
        case "email":
            mailbox, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            return f"{rng.like(mailbox)}{extra_digits}@{_KeyedRandom(key, 'domain', domain).like(host)}.{tld}"
        case "phone":
            return rng.pick("23456789") + rng.like(value[1:]) + extra_digits
        case "card":
            body = value[0] + rng.like(value[1:-1]) + extra_digits
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            account = rng.like(value[4:]) + extra_digits
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        case "ipv4":
            return _generate_ip_address(rng, value, len(extra_digits))
        case "given_name" | "family_name":
            return _name(rng, kind, value, attempt, gender)
        case _:
            is_hex = all(char in string.hexdigits for char in value if char.isalnum())
            return rng.like(value, "abcdef" if is_hex else None) + extra_digits


def match_original_format(original: str, kind: str, replacement: str) -> str:
    """Apply the original mention's case, separators and grammatical gender to a surrogate."""
    if kind in ("phone", "card", "ssn", "iban"):
        replacement_chars = iter(replacement)
        formatted = "".join(
            next(replacement_chars) if char.isalnum() else char for char in original
        )
        return formatted + "".join(replacement_chars)
    if kind == "secret":
        return replacement
    if kind == "family_name" and names.split_family_name(original.lower())[1]:
        replacement = names.female_family_name(replacement)
    if original.isupper():
        return replacement.upper()
    if kind.endswith("_name"):
        return replacement.capitalize()
    cased_chars = (
        new.upper() if old.isupper() else new for old, new in zip(original, replacement)
    )
    return "".join(cased_chars) + replacement[len(original) :]


def _generate_ip_address(rng: _KeyedRandom, value: str, fallback_level: int) -> str:
    """Generate an IP with matching octet widths, falling back to any IPv4, then documentation IPv6."""
    if fallback_level > 1:
        return "2001:db8::" + rng.like("0a0a:0a0a:0a0a:0a0a", "abcdef")
    octet_ranges = [
        range(256) if fallback_level else _OCTETS_BY_WIDTH[len(o)]
        for o in value.split(".")
    ]
    return ".".join(str(rng.pick(octets)) for octets in octet_ranges)


def _name(
    rng: _KeyedRandom, kind: str, value: str, attempt: int, gender: str | None
) -> str:
    pool = names.NAME_POOLS.get(names.get_unicode_script(value[0]))
    if pool is None:
        return rng.like(value + value[0] * (attempt // _ATTEMPTS_PER_FORMAT))
    if kind == "family_name":
        real_names = pool.family.split()
        suffix = rng.pick(pool.consonants) + rng.pick(real_names)[-2:]
    elif gender := gender or names.infer_gender(value):
        real_names = pool.given_names(gender)
        suffix = pool.endings(gender)[0]
    else:
        real_names, suffix = [], ""
    if real_names and attempt < _ATTEMPTS_WITH_REAL_NAMES:
        return rng.pick(real_names)
    syllables = range(2 + attempt // _ATTEMPTS_PER_FORMAT)
    synthetic_stem = "".join(
        rng.pick(pool.consonants) + rng.pick(pool.vowels) for _ in syllables
    )
    return synthetic_stem + suffix


@lru_cache(maxsize=4096)
def _get_alphabet(char: str, letters: str | None) -> str:
    if char in string.digits:
        return string.digits
    if not char.isalpha():
        return char
    script = names.get_unicode_script(char)
    if script == "LATIN":
        letters = letters or string.ascii_lowercase
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(max(ord(char) - 32, 0), ord(char) + 32))
    return "".join(
        candidate
        for candidate in nearby_chars
        if candidate.isalpha() and names.get_unicode_script(candidate) == script
        if candidate.isupper() == char.isupper()
    )
