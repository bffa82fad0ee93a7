"""Tokenize text using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    select_id_and_text,
    unpack,
)
from ordermill.llm.tokens.packed import ID, IdCache
from ordermill.llm.words import LETTERS, WHITE_SPACE, byte_mask, split_runs

_PUNCTUATION_BYTES = b".,;:!?#$%&*"
_WORDS_PER_CALL = 200
_PROBE_TEXT = " It's 12.5 km\r\n\tto  Zürich (e.g. by-car) " + " ".join(
    f"Word{mark}word" for mark in _PUNCTUATION_BYTES.decode()
)


def tokenize(
    documents: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize ``text`` without truncation, returning ``doc_id`` and packed ``ids`` for each row.

    If given, ``end_id`` is appended to every text, including null and empty ones. No other special
    tokens are added. Duplicate rows and null document ids are preserved; extra columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    worker_state = sc.broadcast(_WorkerState(Path(tokenizer_file).read_bytes()))

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = worker_state.value.encoder.encode(batch["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return [batch["doc_id"], to_binary_array(ids, offsets)]

    return map_slices(
        select_id_and_text(documents), tokenize_batch, "doc_id long, ids binary"
    )


class _WorkerState:
    """Encoder state, built lazily per Python worker and freed when it drops the broadcast."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def encoder(self) -> _Encoder:
        return _Encoder(self._definition)


class _Encoder:
    """Encode texts into a flat array of token ids with per-text offsets.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently of
    context, so each distinct word is encoded once and cached. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items() if suffix else ():
            self._ends_word[token_id] = token.endswith(suffix)
        normalizer = self._tokenizer.normalizer
        self._folds_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )
        self._cache = IdCache()
        probe = pa.array([_PROBE_TEXT])
        ids_by_word = self._by_word(probe)[0]
        ids_by_text = self._by_text(probe)[0]
        self._words_stand_alone = bool(suffix) and np.array_equal(
            ids_by_word, ids_by_text
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._by_word(texts) if self._words_stand_alone else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._call(texts.to_pylist())
        return np.fromiter(chain.from_iterable(id_lists), ID), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = unpack(texts)
        word_ends = byte_mask(data[:-1], LETTERS) & byte_mask(
            data[1:], _PUNCTUATION_BYTES
        )
        non_whitespace = ~byte_mask(data, WHITE_SPACE)
        words = split_runs(
            data, text_starts, non_whitespace, np.flatnonzero(word_ends) + 1
        )
        vocabulary = words.vocabulary
        if self._folds_case:
            is_alpha = pc.utf8_is_alpha(vocabulary)
            vocabulary = pc.if_else(is_alpha, pc.ascii_lower(vocabulary), vocabulary)
        ids, offsets = self._cache.ids(vocabulary, words.codes, self._encode_words)
        return ids, offsets[words.offsets]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, batching alphabetic ones and splitting the result on end-of-word tokens."""
        alpha_words = [word for word in words if word.isalpha()]
        chunks = [
            alpha_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(alpha_words), _WORDS_PER_CALL)
        ]
        packed = {}
        for chunk, ids in zip(
            chunks, self._call([" ".join(chunk) for chunk in chunks])
        ):
            ids = np.array(ids, ID)
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            if len(end_offsets) == len(chunk):
                blobs = to_binary_array(ids, np.concatenate([[0], end_offsets]))
                packed.update(zip(chunk, blobs.to_numpy(zero_copy_only=False)))
        remaining_words = [word for word in words if word not in packed]
        packed.update(
            zip(
                remaining_words,
                (np.array(ids, ID).tobytes() for ids in self._call(remaining_words)),
            )
        )
        return [packed[word] for word in words]

    def _call(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
