"""Byte-pair encoding by dynamic programming over prefixes.

Every prefix of a valid encoding is the valid encoding of its own bytes. Each byte prefix therefore
has exactly one valid last token: the token ending there that forms a valid pair with the last token
of the preceding prefix. A *prefix table* stores that token for every byte. Backtracking through it
yields the token ids, and it can be extended or updated without re-encoding the rest of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

from ordermill.llm.words import byte_mask

# Pre-tokenization pattern that splits a text into pieces. Tokens never cross a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Possible leading bytes of a UTF-8 whitespace character.
_POSSIBLE_WHITESPACE_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_START = -1
_PAIR_CACHE_SIZE = 1 << 18


def find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that precede a visible character.

    The text on each side of such an offset can be pre-tokenized independently.
    """
    return np.flatnonzero(
        (data[:-1] == 0x20) & ~byte_mask(data[1:], _POSSIBLE_WHITESPACE_BYTES)
    )


class PrefixEncoder:
    """BPE encoder built from a rank file with one base64-encoded token and its id per line."""

    def __init__(self, rank_file: bytes):
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._tokens = [b""] * (max(self._ranks.values()) + 1)
        self._matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
            self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self._matcher.make_automaton()
        self._may_follow = _ValidPairCache(self._ranks, self._tokens)
        self.token_bytes = pa.array(self._tokens, pa.large_binary())

    def table(self, text: str) -> list[int]:
        """Build the prefix table: the last token of each byte prefix, computed per piece."""
        table = []
        for piece in _SPLIT_REGEX.findall(text):
            table += self._extend(piece.encode(), ())
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the prefix table of ``text[:start] + replacement + text[end:]``.

        Reuses ``table``, the prefix table of ``text``. Only entries from the edit to the next safe
        split offset are recomputed, plus those of any piece just before the edit whose start
        offset has changed.
        """
        head = text[:start].encode()
        tail = text[end:].encode()
        left = find_safe_split_offsets(np.frombuffer(head, np.uint8)).max(initial=0)
        right = find_safe_split_offsets(np.frombuffer(tail, np.uint8)).min(
            initial=len(tail)
        )
        before = head[left:].decode()
        after = tail[:right].decode()

        cached_entries, offset = {}, left
        for piece in _SPLIT_REGEX.findall(before + text[start:end] + after):
            piece_end = offset + len(piece.encode())
            cached_entries[offset] = table[offset : min(piece_end - 1, len(head))]
            offset = piece_end

        patched = table[:left]
        for piece in _SPLIT_REGEX.findall(before + replacement + after):
            patched += self._extend(
                piece.encode(), cached_entries.get(len(patched), ())
            )
        return patched + table[len(table) - len(tail) + right :]

    def _extend(self, piece: bytes, cached_entries: Sequence[int]) -> list[int]:
        """Build the prefix table of one piece, resuming after its cached leading entries."""
        last_tokens = [_START, *cached_entries[: len(piece)]]
        position = len(last_tokens) - 1
        valid_pairs = self._may_follow
        for end, (token, length) in self._matcher.iter(piece.decode("latin-1")):
            if end == position and valid_pairs[last_tokens[-length], token]:
                last_tokens.append(token)
                position += 1
        # A piece found in the vocabulary encodes as one token, even if no merges produce it.
        last_tokens[-1] = self._ranks.get(piece, last_tokens[-1])
        return last_tokens[1:]


class _ValidPairCache(dict):
    """Lazy cache of whether BPE encodes the bytes of a token pair back into that same pair."""

    def __init__(self, ranks: dict[bytes, int], tokens: list[bytes]):
        super().__init__()
        self._ranks, self._tokens = ranks, tokens

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        expected = [self._tokens[token] for token in pair if token != _START]
        parts = [bytes([byte]) for token in expected for byte in token]
        while merges := [
            (self._ranks[left + right], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if left + right in self._ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self[pair] = parts == expected
        return self[pair]
