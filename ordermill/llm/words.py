"""Tokenise batches of texts into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ordermill.llm.batches import to_binary_array, lengths_to_offsets, unpack

WHITE_SPACE = string.whitespace.encode()
LETTERS = string.ascii_letters.encode()
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Word i is ``vocabulary[codes[i]]``; text t has words ``offsets[t]`` to ``offsets[t + 1]``.
    ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``, the concatenated UTF-8
    of all texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, minlength=len(self.counts))

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of words ``first`` and the end offsets of words ``last``.

        Offsets are 0-based code point positions within each text.
        """
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        base_offsets = to_char_offsets(self.text_starts)[self.owners[first]]
        return (
            to_char_offsets(self.starts[first]) - base_offsets,
            to_char_offsets(self.ends[last]) - base_offsets,
        )


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), np.bool_)


def split_at_white_space(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalising the words."""
    data, text_starts = unpack(texts)
    return split_runs(data, text_starts, ~byte_mask(data, WHITE_SPACE))


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    data, text_starts = unpack(texts)
    word_mask = byte_mask(data, LETTERS + string.digits.encode())
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    is_word_char = np.array(
        [unicodedata.category(chr(point))[0] in "LMN" for point in unique_points], bool
    )
    word_mask[non_ascii] = is_word_char[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    words = split_runs(data, text_starts, word_mask)
    lower = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return replace(
        words, vocabulary=lower.dictionary, codes=lower.indices.to_numpy()[words.codes]
    )


def split_runs(
    data: np.ndarray,
    text_starts: np.ndarray,
    word_mask: np.ndarray,
    split_offsets: np.ndarray | None = None,
) -> Words:
    """Extract the byte runs set in ``word_mask``, also splitting before ``split_offsets``."""
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[text_starts] = False
    if split_offsets is not None:
        continues_word[split_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    codes = encoded.indices.to_numpy()
    offsets = np.searchsorted(starts, text_starts)
    return Words(vocabulary, codes, offsets, starts, ends, data, text_starts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values.

    ``mix_hashes(prefix_hash) + word_hash`` extends the hash of a word sequence.
    """
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(31))
