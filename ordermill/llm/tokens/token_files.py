"""Read and write a corpus of token ids as Huffman-coded binary files sorted by ``doc_id``.

A ``manifest`` Parquet table is written last, alongside the files. It records each file's starting
token offset, so any document or token range can be located without opening unrelated files.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from ordermill.llm.batches import (
    to_binary_array,
    to_list_array,
    map_batches,
    map_slices,
    lengths_to_offsets,
    find_run_offsets,
    slice_batches,
    unpack,
)
from ordermill.llm.tokens.file_format import TokenFile, serialise_token_file
from ordermill.llm.tokens.huffman import HuffmanCode, block_starts, code_lengths
from ordermill.llm.tokens.packed import ID
from ordermill.operators.ranking import add_running_totals
from ordermill.storage.files import open_file, write_file_atomically
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace

MAX_VOCABULARY = 1 << 22
_FILES = "name string, first_doc_id long, last_doc_id long, n_ids long"
_IDS_PER_READ = 1 << 19


def write_token_files(
    tokenized_df: DataFrame,
    folder: Folder,
    max_code_length: int = 18,
    block_ids: int = 128,
    file_bytes: int = 16 << 20,
) -> None:
    """Write ``doc_id`` and packed ``ids`` to a new folder using one corpus-wide Huffman code.

    Rows with a null ``doc_id`` are dropped, and null ``ids`` are stored as an empty document. Rows
    with a duplicate ``doc_id`` are all stored, ordered by a hash of their token ids. Documents are
    never split, so a very long one can push its file past ``file_bytes``. Other columns are ignored.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    ids = coalesce(col("ids").cast("binary"), lit(b"")).alias("ids")
    documents = tokenized_df.select(col("doc_id").cast("long"), ids).where(
        col("doc_id").isNotNull()
    )
    with ScratchSpace(folder.spark) as scratch:
        documents = scratch.keep(documents, compression="zstd")
        counts = _count_ids(documents)
        code = HuffmanCode(code_lengths(counts, max_code_length))
        encoded_bytes = int(counts @ code.lengths) // 8
        num_partitions = max(
            2 * encoded_bytes // file_bytes,
            folder.spark.sparkContext.defaultParallelism,
        )
        sorted_df = (
            _encode_documents(documents, code, block_ids)
            .repartitionByRange(num_partitions, "doc_id", "tie_break")
            .sortWithinPartitions("doc_id", "tie_break")
        )
        files = scratch.keep(
            _write_files(sorted_df, folder.uri, code, block_ids, file_bytes)
        )
        start = (col("running_n_ids") - col("n_ids")).alias("start")
        manifest = add_running_totals(files, [], ["name"], ["n_ids"]).select(
            *files.columns, start
        )
        manifest.write.parquet((folder / "manifest").path)


def read_token_files(
    folder: Folder, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus) and packed ``ids``.

    If ``doc_id_range`` is given, only blocks for documents in that inclusive range are read.
    """
    uri = folder.uri
    min_doc_id, max_doc_id = doc_id_range or (-(1 << 63), (1 << 63) - 1)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _documents(
                    f"{uri}/{file['name']}", file["start"], min_doc_id, max_doc_id
                )

    files = _read_manifest(folder)
    matching_files = files.where(
        (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
    )
    partitioned_files = matching_files.repartition(max(matching_files.count(), 1))
    return map_batches(
        partitioned_files, read_partition, "doc_id long, start long, ids binary"
    )


def read_token_ranges(folder: Folder, ranges: DataFrame) -> DataFrame:
    """Read the token ids at corpus offsets ``[start, end)`` for each ``range_id``.

    Only overlapping blocks are decoded, even in the middle of a long document. Each range is
    returned in chunks of bounded size, each with the ``range_id``, its own ``start`` and its
    packed ``ids``.

    Offsets are zero-based and clamped to the corpus; a null offset leaves that side unbounded.
    Empty ranges produce no rows, duplicate ranges produce duplicate rows, and other columns are
    ignored.
    """
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        requested_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (name, file_start), file_chunks in groupby(
            requested_chunks, itemgetter("name", "origin")
        ):
            with open_file(f"{uri}/{name}") as file:
                token_file = TokenFile(file, name)
                for chunk in file_chunks:
                    ids = token_file.ids(
                        chunk["start"] - file_start, chunk["end"] - file_start
                    )
                    yield [[chunk["range_id"]], [chunk["start"]], [ids.tobytes()]]

    files = _read_manifest(folder).selectExpr(
        "name", "start AS origin", "start", "start + n_ids AS end"
    )
    num_files, total_tokens = files.agg(count("*"), F.max("end")).first()
    clamped = ranges.select(
        col("range_id").cast("long"),
        greatest(col("start").cast("long"), lit(0)).alias("start"),
        least(col("end").cast("long"), lit(total_tokens or 0)).alias("end"),
    )
    file_buckets = _split_ranges_into_buckets(files).withColumnsRenamed(
        {"start": "held_from", "end": "held_to"}
    )
    overlap = {"start": greatest("start", "held_from"), "end": least("end", "held_to")}
    chunks = (
        _split_ranges_into_buckets(clamped)
        .join(file_buckets, "stretch")
        .withColumns(overlap)
        .where("start < end")
    )
    num_partitions = max(num_files, folder.spark.sparkContext.defaultParallelism)
    sorted_chunks = chunks.repartitionByRange(
        num_partitions, "start", "range_id"
    ).sortWithinPartitions("start")
    return map_batches(
        sorted_chunks, read_partition, "range_id long, start long, ids binary"
    )


def _read_manifest(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(f"{_FILES}, start long").parquet(
        (folder / "manifest").path
    )


def _split_ranges_into_buckets(ranges: DataFrame) -> DataFrame:
    """Split ranges into fixed-size buckets so overlapping ranges share a ``stretch`` join key."""
    bucket_ids = expr(
        f"sequence(start div {_IDS_PER_READ}, (end - 1) div {_IDS_PER_READ})"
    )
    bucket_start = col("stretch") * _IDS_PER_READ
    bounds = {
        "start": greatest("start", bucket_start),
        "end": least("end", bucket_start + _IDS_PER_READ),
    }
    return (
        ranges.where("start < end")
        .withColumn("stretch", explode(bucket_ids))
        .withColumns(bounds)
    )


def _count_ids(documents: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        running_counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches):
            ids, _ = unpack(batch["ids"], ID)
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(f"Token ids must be below {MAX_VOCABULARY}")
            batch_counts = np.bincount(ids, minlength=len(running_counts))
            running_counts = batch_counts + np.pad(
                running_counts, (0, len(batch_counts) - len(running_counts))
            )
        yield [np.flatnonzero(running_counts), running_counts[running_counts > 0]]

    partial_counts = map_batches(
        documents.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_documents(
    documents: DataFrame, code: HuffmanCode, block_ids: int
) -> DataFrame:
    """Huffman-encode documents before sorting so that only compressed data is shuffled."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = unpack(batch["ids"], ID)
        data, byte_offsets, bit_offsets = code.encode(ids, offsets)
        starts, first_blocks = block_starts(np.diff(offsets), block_ids)
        relative_bit_offsets = bit_offsets[starts] - np.repeat(
            byte_offsets[:-1] * 8, np.diff(first_blocks)
        )
        checkpoints = to_list_array(relative_bit_offsets, first_blocks)
        return [
            batch["doc_id"],
            np.diff(offsets),
            checkpoints,
            to_binary_array(data, byte_offsets),
        ]

    schema = "doc_id long, n_ids long, checkpoints array<long>, codes binary"
    return map_slices(documents, encode_batch, schema).withColumn(
        "tie_break", xxhash64("n_ids", "codes")
    )


def _write_files(
    sorted_df: DataFrame, uri: str, code: HuffmanCode, block_ids: int, file_bytes: int
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        for file_index, batch in enumerate(
            _coalesce_batches(slice_batches(batches), file_bytes)
        ):
            name = f"part-{partition_id:08d}-{file_index:06d}.tok"
            write_file_atomically(
                f"{uri}/{name}", serialise_token_file(batch, code, block_ids)
            )
            doc_ids = batch["doc_id"].to_numpy()
            yield [[name], doc_ids[:1], doc_ids[-1:], [batch["n_ids"].to_numpy().sum()]]

    return map_batches(sorted_df, write_partition, _FILES)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _documents(
    uri: str, start: int, min_doc_id: int, max_doc_id: int
) -> Iterator[list]:
    with open_file(uri) as file:
        token_file = TokenFile(file, uri)
        doc_ids = token_file.doc_ids
        offsets = token_file.offsets
        begin = np.searchsorted(doc_ids, min_doc_id)
        end = np.searchsorted(doc_ids, max_doc_id, "right")
        for first, last in pairwise(
            begin + find_run_offsets(offsets[begin:end] // _IDS_PER_READ)
        ):
            ids = token_file.ids(offsets[first], offsets[last])
            packed = to_binary_array(ids, offsets[first : last + 1] - offsets[first])
            yield [doc_ids[first:last], start + offsets[first:last], packed]
