"""The self-contained ``.tok`` file format. All integers are little-endian::

    magic, ids per block, vocabulary size, documents, blocks    8 bytes and 4 int64
    code length of each token id                                uint8
    all doc_ids, then each document's token count               int64
    bit offset of each block in the bitstream, then its end     int64
    Huffman-coded bitstream

Each document starts a new block, and each block can be decoded independently from its offset.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from ordermill.llm.batches import lengths_to_offsets, unpack
from ordermill.llm.tokens.huffman import HuffmanCode, block_starts
from ordermill.llm.tokens.packed import ID

_MAGIC = b"HUFFTOK1"
_HEADER = struct.Struct("<8s4q")
_INT64_DTYPE = np.dtype("<i8")


def serialise_token_file(
    batch: pa.RecordBatch, code: HuffmanCode, block_size: int
) -> list[bytes]:
    """Serialise a batch of ``doc_id``, ``n_ids``, ``checkpoints`` and ``codes`` as a token file."""
    data, byte_offsets = unpack(batch["codes"])
    relative_checkpoints = batch["checkpoints"]
    base_offsets = np.repeat(
        byte_offsets[:-1] * 8, relative_checkpoints.value_lengths()
    )
    checkpoints = base_offsets + relative_checkpoints.flatten().to_numpy()
    index = [
        batch["doc_id"].to_numpy(),
        batch["n_ids"].to_numpy(),
        checkpoints,
        [len(data) * 8],
    ]
    return [
        _HEADER.pack(
            _MAGIC, block_size, len(code.lengths), len(batch), len(checkpoints)
        ),
        code.lengths.tobytes(),
        np.concatenate(index).astype(_INT64_DTYPE).tobytes(),
        data.tobytes(),
    ]


class TokenFile:
    """Token file reader. Document ``doc_ids[i]`` spans positions ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, file: pa.NativeFile, name: str):
        magic, block_size, vocabulary_size, n_documents, n_blocks = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{name} is not a token file")
        self._code = HuffmanCode(np.frombuffer(file.read(vocabulary_size), np.uint8))
        self.doc_ids, token_counts, self._checkpoints = (
            np.frombuffer(file.read(count * _INT64_DTYPE.itemsize), _INT64_DTYPE)
            for count in (n_documents, n_documents, n_blocks + 1)
        )
        self._file, self._codes_at = file, file.tell()
        if self._codes_at + self._checkpoints[-1] // 8 != file.size():
            raise ValueError(f"{name} does not have the size that its index states")
        self.offsets = lengths_to_offsets(token_counts)
        self._block_offsets = np.append(
            block_starts(token_counts, block_size)[0], self.offsets[-1]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the overlapping blocks."""
        if start >= end:
            return np.zeros(0, ID)
        first_block = np.searchsorted(self._block_offsets, start, "right") - 1
        bounds = slice(first_block, np.searchsorted(self._block_offsets, end) + 1)
        bit_offsets = self._checkpoints[bounds]
        token_offsets = self._block_offsets[bounds]
        start_byte = bit_offsets[0] // 8
        end_byte = -(-bit_offsets[-1] // 8)
        data = self._file.read_at(end_byte - start_byte, self._codes_at + start_byte)
        ids = self._code.decode(
            data, bit_offsets[:-1] - 8 * start_byte, np.diff(token_offsets)
        )
        return ids[start - token_offsets[0] : end - token_offsets[0]]
