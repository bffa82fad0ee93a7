"""Byte-level BPE over DataFrames: encoding, decoding, and exact incremental appends and edits.

Every method returns one row per input row, so duplicate rows and null document ids are preserved
and empty input gives empty output. Null texts and id lists are treated as empty. Texts are encoded
without truncation, in time linear in their byte length. Extra columns are ignored.
"""

from __future__ import annotations

from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from ordermill.llm.batches import (
    to_binary_array,
    to_list_array,
    map_slices,
    text_or_empty,
    select_id_and_text,
    unpack,
)
from ordermill.llm.tokens.packed import ID, IdCache
from ordermill.llm.tokens.prefix_table import PrefixEncoder, find_safe_split_offsets
from ordermill.llm.words import split_runs


class ByteBpe:
    """BPE tokenizer loaded from a rank file. Special tokens are plain text; ``ids`` are packed."""

    def __init__(self, spark: SparkSession, rank_file: str):
        self._tables = spark.sparkContext.broadcast(
            _WorkerTables(Path(rank_file).read_bytes())
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``text``, returning ``doc_id`` and the packed token ``ids``."""
        return map_slices(
            select_id_and_text(documents),
            lambda batch: [batch["doc_id"], self.encode_batch(batch["text"])],
            "doc_id long, ids binary",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id`` and ``decoded`` bytes. Unknown ids raise an error."""
        return map_slices(
            encoded.select("doc_id", _binary_or_empty("ids")),
            lambda batch: [batch["doc_id"], self.decode_batch(batch["ids"])],
            "doc_id long, decoded binary",
        )

    def encode_verified(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and a ``token_ids`` array verified by a round trip."""

        def encode_and_verify(batch: pa.RecordBatch) -> list:
            packed = self.encode_batch(batch["text"])
            if self.decode_batch(packed) != batch["text"].cast(pa.large_binary()):
                raise ValueError(
                    "The ids do not decode to the text; the rank file is unsound"
                )
            ids, offsets = unpack(packed, ID)
            return [batch["doc_id"], np.diff(offsets), to_list_array(ids, offsets)]

        schema = "doc_id long, n_tokens long, token_ids array<int>"
        return map_slices(select_id_and_text(documents), encode_and_verify, schema)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array within a task, so several steps can share one Python worker."""
        data, text_starts = unpack(texts)
        words = split_runs(
            data, text_starts, np.ones(len(data), bool), find_safe_split_offsets(data)
        )
        tables = self._tables.value
        ids, offsets = tables.cache.ids(
            words.vocabulary, words.codes, tables.encode_words
        )
        return to_binary_array(ids, offsets[words.offsets])

    def decode_batch(self, packed: pa.Array) -> pa.Array:
        """Decode an Arrow array of packed ids within a task."""
        ids, offsets = unpack(packed, ID)
        data, byte_offsets = unpack(self._tables.value.encoder.token_bytes.take(ids))
        return to_binary_array(data, byte_offsets[offsets])

    def encode_editable(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text``, ``ids`` and ``last_tokens`` for use with ``edit``."""
        empty_documents = select_id_and_text(documents).select(
            "doc_id",
            col("text").alias("suffix"),
            lit(None).alias("text"),
            lit(None).alias("last_tokens"),
        )
        return self.append(empty_documents, col("suffix"))

    def append(self, editable: DataFrame, suffix: Column) -> DataFrame:
        """Append ``suffix`` to editable rows. The result is identical to re-encoding the full text."""
        return self.edit(editable, lit(None), lit(None), suffix)

    def edit(
        self, editable: DataFrame, start: Column, end: Column, insert: Column
    ) -> DataFrame:
        """Replace the code points in ``[start, end)`` with ``insert`` in each editable row.

        Positions are zero-based and clamped to the text bounds; null means the end of the text.
        """

        def edit_row(encoder: PrefixEncoder, row: dict) -> tuple:
            text = row["text"]
            edit_start = row["start"]
            edit_end = row["end"]
            replacement = row["insert"]
            old_table = np.frombuffer(row["last_tokens"], ID).tolist() or encoder.table(
                text
            )
            new_table = encoder.edit(text, old_table, edit_start, edit_end, replacement)
            ids = _pack_ids(encoder.ids(new_table))
            return (
                row["doc_id"],
                text[:edit_start] + replacement + text[edit_end:],
                ids,
                _pack_ids(new_table),
            )

        def edit_batch(batch: pa.RecordBatch) -> list:
            encoder = self._tables.value.encoder
            return list(zip(*(edit_row(encoder, row) for row in batch.to_pylist())))

        length = F.length(text_or_empty())
        clamped_start = greatest(least(start.cast("long"), length), lit(0))
        edits = editable.select(
            "doc_id",
            text_or_empty().alias("text"),
            _binary_or_empty("last_tokens"),
            clamped_start.alias("start"),
            greatest(least(end.cast("long"), length), clamped_start).alias("end"),
            coalesce(insert, lit("")).alias("insert"),
        )
        schema = "doc_id long, text string, ids binary, last_tokens binary"
        return map_slices(edits, edit_batch, schema)


class _WorkerTables:
    """Encoder and cache, built lazily per Python worker and freed when it drops the broadcast."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file

    @cached_property
    def encoder(self) -> PrefixEncoder:
        return PrefixEncoder(self._rank_file)

    @cached_property
    def cache(self) -> IdCache:
        return IdCache()

    def encode_words(self, words: list[str]) -> list[bytes]:
        return [_pack_ids(self.encoder.ids(self.encoder.table(word))) for word in words]


def _binary_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("binary"), lit(b"")).alias(name)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
