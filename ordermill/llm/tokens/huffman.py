"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from ordermill.llm.batches import lengths_to_offsets, find_run_offsets
from ordermill.llm.tokens.packed import ID

# A code must fit in the decoder's four-byte window at any bit offset within the first byte.
MAX_CODE_LENGTH = 25
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_length`` bits by package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"No code of at most {max_length} bits for {len(used_ids)} ids is supported"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    levels, packages = [], leaves[:0]
    for _ in range(max_length):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


def block_starts(
    token_counts: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's token offset and each text's block offset for concatenated texts."""
    block_counts = -(-token_counts // block_size)
    first_blocks = lengths_to_offsets(block_counts)
    base_offsets = np.repeat(
        lengths_to_offsets(token_counts)[:-1] - first_blocks[:-1] * block_size,
        block_counts,
    )
    return base_offsets + np.arange(first_blocks[-1]) * block_size, first_blocks


class HuffmanCode:
    """Canonical Huffman code, assigned in (length, id) order and fully defined by its lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        self._ordered = np.argsort(lengths, kind="stable")[np.sum(lengths == 0) :]
        self._table_rows = 1 << (self._width - lengths[self._ordered].astype(np.int64))

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode concatenated token ids, most significant bit first, with each text byte-aligned.

        Return the encoded bytes, the byte offset of each text and the bit offset of each id.
        """
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets(-(-np.diff(bit_offsets[offsets]) // 8))
        padding = byte_offsets * 8 - bit_offsets[offsets]
        bit_offsets = bit_offsets[:-1] + np.repeat(padding[:-1], np.diff(offsets))

        # OR together codes that start in the same 32-bit word; overflow bits go into the next word.
        shifted_codes = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        run_starts = find_run_offsets(word_indices := bit_offsets >> 5)[:-1]
        merged = np.bitwise_or.reduceat(shifted_codes, run_starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = merged >> np.uint64(32)
        words[word_indices[run_starts] + 1] |= merged.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of ``block_sizes`` ids starting at the bit offsets in ``checkpoints``.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        steps = int(block_sizes.max(initial=0))
        padded = data + bytes(4 * steps + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((steps, len(bit_offsets)), np.uint32)
        mask = (1 << self._width) - 1
        base_shift = 32 - self._width
        for entry in entries:
            entry[:] = self._table[
                (windows[bit_offsets >> 3] >> (base_shift - (bit_offsets & 7))) & mask
            ]
            bit_offsets += entry & ((1 << _LENGTH_BITS) - 1)
        return (
            entries.T[np.arange(steps) < block_sizes[:, None]] >> _LENGTH_BITS
        ).astype(ID)

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = lengths_to_offsets(self._table_rows)[:-1]
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping the next ``_width`` bits to a token id and its code length."""
        entries = self._ordered << _LENGTH_BITS | self.lengths[self._ordered]
        table = np.zeros(1 << self._width, np.uint32)
        table[: self._table_rows.sum()] = np.repeat(entries, self._table_rows)
        return table
