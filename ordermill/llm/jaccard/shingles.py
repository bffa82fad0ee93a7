"""Document shingling, and a pre-filter that prunes documents with no possible match.

Text is tokenised on ASCII whitespace, with only A-Z lower-cased. Shingles are identified by 64-bit
hashes, so the probability of a collision between two n-word texts is about n * n / 2 ** 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from xxhash import xxh3_128_digest

from ordermill.llm.batches import (
    to_binary_array,
    group_batches_by_key,
    map_batches,
    map_slices,
    lengths_to_offsets,
    find_run_offsets,
    unpack,
)
from ordermill.llm.words import mix_hashes, split_at_white_space

_SHINGLES_PER_RANGE = 1 << 20
_MIN_RANGES = 256


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles, sorted by index, then hash.

    A text with fewer than ``width`` words yields a single shingle of all its words.
    """
    words = split_at_white_space(pc.ascii_lower(texts))
    hashes = words.hashes()
    num_words = len(hashes)
    remaining_words = words.offsets[1:][words.owners] - np.arange(num_words)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for offset in range(1, width):
        hashes = mix_hashes(hashes) + padded[offset : offset + num_words] * (
            remaining_words > offset
        )
    is_complete = remaining_words >= np.minimum(words.counts, width)[words.owners]
    row_indices = words.owners[is_complete]
    hashes = hashes[is_complete]
    for row_hashes in np.split(hashes, find_run_offsets(row_indices)[1:-1]):
        row_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    return row_indices[is_first], hashes[is_first]


def summarise_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, and shingle set ``size`` and ``digest``."""

    def summarise_batch(batch: pa.RecordBatch) -> list:
        row_indices, hashes = compute_shingle_sets(batch["text"], width)
        sizes = np.bincount(row_indices, minlength=len(batch))
        digests = [
            xxh3_128_digest(part)
            for part in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
        ]
        return [batch["doc_id"], batch["text_hash"], sizes, digests]

    df = texts.withColumn("text_hash", xxhash64("text"))
    return map_slices(
        df, summarise_batch, "doc_id long, text_hash long, size long, digest binary"
    )


def explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one (``doc_id``, ``shingle``) row per distinct shingle in each input row."""

    def explode_batch(batch: pa.RecordBatch) -> list:
        row_indices, hashes = compute_shingle_sets(batch["text"], width)
        return [batch["doc_id"].to_numpy()[row_indices], hashes.view(np.int64)]

    return map_slices(texts, explode_batch, "doc_id long, shingle long")


def bound_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``shared``, an upper bound on how many of a ``doc_id``'s shingles occur in other rows.

    This is the only step that shuffles every shingle, at under five bytes each. Hashes are
    partitioned into ranges of up to a million, within which 32-bit keys are sufficient: a
    collision can only raise the bound.
    """
    num_ranges = max(_MIN_RANGES, total_shingles // _SHINGLES_PER_RANGE)
    num_partitions = min(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_ranges
    )
    packed = map_slices(
        texts,
        lambda batch: _partition_shingles(batch, width, num_ranges),
        "range int, keys binary, id_steps binary, witnesses binary",
    )
    by_range = packed.repartitionById(num_partitions, "range").sortWithinPartitions(
        "range"
    )
    partial_counts = map_batches(by_range, _count_shared, "doc_id long, shared long")
    return partial_counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def _partition_shingles(batch: pa.RecordBatch, width: int, num_ranges: int) -> list:
    """Pack a batch's shingles by hash range.

    A shingle that repeats within the batch may be a hot key. A per-batch salt routes all its
    occurrences to one range, and its unsalted range gets a single marker in ``witnesses``.
    """
    row_indices, hashes = compute_shingle_sets(batch["text"], width)
    is_duplicate = _is_repeated(hashes)
    salt = hashes.sum(keepdims=True)
    range_ids = _hash_to_range(
        np.where(is_duplicate, mix_hashes(hashes + salt), hashes), num_ranges
    )
    order = np.argsort(range_ids, kind="stable")
    range_ids = range_ids[order]
    keys = hashes.astype(np.uint32)[order]
    markers = np.unique(hashes[is_duplicate])
    marker_range_ids = _hash_to_range(markers, num_ranges)

    # Delta-encode the ids: nearly all deltas are 0 or 1, so they compress very well.
    doc_ids = batch["doc_id"].to_numpy()[row_indices[order]]
    starts = find_run_offsets(range_ids)[:-1]
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]

    used_ranges = np.union1d(range_ids[starts], marker_range_ids)
    offsets = np.append(np.searchsorted(range_ids, used_ranges), len(range_ids))
    marker_offsets = np.append(
        np.searchsorted(marker_range_ids, used_ranges), len(markers)
    )
    marker_keys = to_binary_array(markers.astype(np.uint32), marker_offsets)
    return [
        used_ranges.astype(np.int32),
        to_binary_array(keys, offsets),
        to_binary_array(deltas, offsets),
        marker_keys,
    ]


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for group in group_batches_by_key(batches, "range"):
        keys, offsets = unpack(group["keys"], np.uint32)
        markers, _ = unpack(group["witnesses"], np.uint32)
        prefix_sums = lengths_to_offsets(unpack(group["id_steps"], np.int64)[0])
        doc_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        is_shared = _is_repeated(np.concatenate([keys, markers]))[: len(keys)]
        yield np.unique(doc_ids[is_shared], return_counts=True)


def _hash_to_range(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_ranges) >> shift).astype(
        np.min_scalar_type(num_ranges)
    )


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return is_duplicate
