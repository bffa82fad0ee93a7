"""Detect benchmark contamination in training data with spaced seeds, allowing word substitutions.

A *seed* is a hash of the words at a mask's 1 positions, ignoring those at its 0 positions.
Benchmark and corpus seeds are joined, and each hit is verified by comparing the surrounding words.
Words are lowercased alphanumeric runs, so matching ignores case, whitespace and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    reverse,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ordermill.llm.batches import (
    to_list_array,
    map_batches,
    slice_batches,
    text_key,
    text_or_empty,
)
from ordermill.llm.joins import not_among
from ordermill.llm.words import Words, mix_hashes, split_alphanumeric
from ordermill.operators.frames import prevent_inlining
from ordermill.storage.scratch import materialize

_MAX_FILTER_BITS = 28
_FILTER_BITS_PER_SEED = 256
_HITS_PER_BATCH = 20_000
_PADDING_HASH = 0
_ITEM_SEED_COLUMNS = ["seed", "mask", "item_words"]
_SEED_SCHEMA = (
    "id long, text_hash long, seed long, mask int, "
    "words array<long>, starts array<int>, ends array<int>"
)


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if ``window`` aligned words differ in at most ``substitutions`` positions.

    A benchmark item shorter than the window must match exactly and in full. Items shorter than
    every mask are too short to indicate contamination and are ignored. A set of masks that could
    miss an overlap raises ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11100111", "110101101")

    def __post_init__(self):
        if not self.substitutions < self.window <= 31:
            raise ValueError(
                "The window must exceed the substitutions and be at most 31 words"
            )
        placements = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask survives substitutions at {substituted_positions}"
                )


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find document passages that overlap the items in ``benchmark_df`` (``item_id``, ``text``).

    Return one row per ``doc_id``, ``text_hash``, ``item_id`` and maximal passage, with ``start``
    and ``end`` as code point offsets. Text shared by several items is attributed to the lowest
    ``item_id``; use ``find_leaked_items`` to list them all. Null and empty texts never match, and
    long texts are not truncated. Each row is matched on its own text regardless of its id, and
    duplicate rows are reported once.
    """
    return _merge(
        _find_verified_hits(
            documents_df, _extract_benchmark_seeds(benchmark_df, rule), rule
        ).drop(*_ITEM_SEED_COLUMNS)
    )


def find_leaked_items(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per leaked ``item_id``, with the lowest ``doc_id`` that overlaps it.

    Exclude these items when evaluating a model trained on ``documents_df``. Hits are deduplicated
    by seed and context before joining to the items, which avoids a many-to-many join on shared
    text. Null, empty and duplicate inputs are handled as in ``find_overlaps``.
    """
    seeds_df = materialize(_extract_benchmark_seeds(benchmark_df, rule))
    min_doc_id = F.min("doc_id").alias("doc_id")
    hits_df = materialize(
        _find_verified_hits(documents_df, seeds_df, rule)
        .groupBy(*_ITEM_SEED_COLUMNS)
        .agg(min_doc_id)
    )
    return seeds_df.join(hits_df, _ITEM_SEED_COLUMNS).groupBy("item_id").agg(min_doc_id)


def contamination_report(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and sorted ``passages`` for each input row."""
    passage = struct("start", "end", "item_id")
    passages_df = (
        find_overlaps(documents_df, benchmark_df, rule)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(sort_array(collect_list(passage)).alias("passages"))
    )
    keys_df = documents_df.select(text_key().alias("key"))
    return keys_df.join(materialize(passages_df), "key", "left").select(
        "key.doc_id",
        col("passages").isNotNull().alias("contaminated"),
        coalesce("passages", array()).alias("passages"),
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, leaving all columns unchanged."""
    overlaps_df = find_overlaps(documents_df, benchmark_df, rule)
    keys_df = materialize(
        overlaps_df.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    return not_among(documents_df, text_key(), keys_df)


def _extract_benchmark_seeds(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    seeds_df = _extract_seeds(
        benchmark_df.select(col("item_id").alias("doc_id"), "text"), rule
    )
    return seeds_df.select("id", "seed", "mask", "words").toDF(
        "item_id", *_ITEM_SEED_COLUMNS
    )


def _find_verified_hits(
    documents_df: DataFrame, item_seeds_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    unique_seeds_df = materialize(
        item_seeds_df.groupBy(*_ITEM_SEED_COLUMNS).agg(
            F.min("item_id").alias("item_id")
        )
    )
    hits_df = _extract_seeds(
        documents_df, rule, _build_bloom_filter(unique_seeds_df)
    ).join(unique_seeds_df, ["seed", "mask"])
    return _verify_hits(hits_df, rule)


def _extract_seeds(
    texts_df: DataFrame, rule: OverlapRule, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds and their context windows, optionally prefiltered by ``bloom_filter``."""

    def generate_seed_batches(batches):
        for batch in slice_batches(batches):
            words = split_alphanumeric(batch["text"])
            hashes = words.hashes()
            for mask_index, mask in enumerate(rule.masks):
                positions, seeds = _compute_masked_hashes(
                    words, hashes, mask, bloom_filter
                )
                for start in range(0, len(positions), _HITS_PER_BATCH):
                    chunk = slice(start, start + _HITS_PER_BATCH)
                    row_indices = words.owners[positions[chunk]]
                    yield [
                        batch["doc_id"].take(row_indices),
                        batch["text_hash"].take(row_indices),
                        seeds[chunk].view(np.int64),
                        np.full(len(row_indices), mask_index),
                        *_extract_context_windows(
                            words, hashes, positions[chunk], len(mask), rule.window
                        ),
                    ]

    keyed_df = texts_df.select(text_key().alias("key"), text_or_empty().alias("text"))
    return map_batches(
        keyed_df.select("key.*", "text"), generate_seed_batches, _SEED_SCHEMA
    )


def _compute_masked_hashes(
    words: Words, hashes: np.ndarray, mask: str, bloom_filter: Broadcast | None
) -> tuple[np.ndarray, np.ndarray]:
    num_seeds = max(len(hashes) - len(mask) + 1, 0)
    seeds = np.zeros(num_seeds, np.uint64)
    for pos in _set_bit_positions(mask):
        seeds = mix_hashes(seeds + hashes[pos : pos + num_seeds])
    positions = np.arange(num_seeds)
    for shift in (0, 32) if bloom_filter else ():
        bit_indices = (seeds[positions].view(np.int64) >> shift) & (
            64 * len(bloom_filter.value) - 1
        )
        positions = positions[
            (bloom_filter.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        ]
    positions = positions[
        words.owners[positions] == words.owners[positions + len(mask) - 1]
    ]
    return positions, seeds[positions]


def _extract_context_windows(
    words: Words,
    hashes: np.ndarray,
    positions: np.ndarray,
    mask_length: int,
    window_size: int,
) -> list[pa.ListArray]:
    context_indices = positions[:, None] + np.arange(
        mask_length - window_size, window_size
    )
    row_indices = words.owners[positions, None]
    clipped = np.clip(
        context_indices, words.offsets[row_indices], words.offsets[row_indices + 1] - 1
    ).ravel()
    context_hashes = np.where(
        clipped == context_indices.ravel(),
        hashes.view(np.int64)[clipped],
        _PADDING_HASH,
    )
    offsets = np.arange(len(positions) + 1) * context_indices.shape[1]
    return [
        to_list_array(values, offsets)
        for values in (context_hashes, *words.character_spans(clipped, clipped))
    ]


def _build_bloom_filter(seeds_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the seeds, capped at 32 MiB.

    For very large benchmarks, the cap means more false positives reach the join.
    """
    num_bits = 1 << min(
        max(seeds_df.count() * _FILTER_BITS_PER_SEED, 63).bit_length(), _MAX_FILTER_BITS
    )
    probes = [shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in (0, 32)]
    nonzero_slots = (
        seeds_df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("slot"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bitset)


def _verify_hits(hits_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the hits that satisfy ``rule``, with the character span of their matching words."""
    compared_df = hits_df.withColumns(
        {
            "equal": _to_bitmask(
                zip_with(
                    "words", "item_words", lambda a, b: (a == b) & (a != _PADDING_HASH)
                )
            ),
            "in_text": _to_bitmask(
                transform("words", lambda word: word != _PADDING_HASH)
            ),
            "in_item": _to_bitmask(
                transform("item_words", lambda word: word != _PADDING_HASH)
            ),
        }
    )
    equal_bits = col("equal")
    item_bits = col("in_item")

    def match_window(window_mask: int) -> Column:
        is_full_window = (
            item_bits.bitwiseAND(col("in_text")).bitwiseAND(window_mask) == window_mask
        )
        meets_threshold = (
            bit_count(equal_bits.bitwiseAND(window_mask))
            >= rule.window - rule.substitutions
        )
        return when(
            is_full_window & meets_threshold, equal_bits.bitwiseAND(window_mask)
        ).otherwise(0)

    shifts = range(rule.window - min(map(len, rule.masks)) + 1)
    window_matches = [
        match_window(((1 << rule.window) - 1) << shift) for shift in shifts
    ]
    is_short_item_match = (bit_count(item_bits) < rule.window) & (
        equal_bits == item_bits
    )
    window_match_bits = reduce(lambda acc, bits: acc.bitwiseOR(bits), window_matches)
    match_bits = when(is_short_item_match, equal_bits).otherwise(window_match_bits)

    def filter_matched(col_name: str) -> Column:
        return F.filter(col_name, lambda _, pos: bit_get("agreeing", pos) == 1)

    return (
        compared_df.withColumn("agreeing", prevent_inlining(match_bits))
        .where(col("agreeing") != 0)
        .select(
            col("id").alias("doc_id"),
            "text_hash",
            "item_id",
            *_ITEM_SEED_COLUMNS,
            array_min(filter_matched("starts")).alias("start"),
            array_max(filter_matched("ends")).alias("end"),
        )
    )


def _merge(spans_df: DataFrame) -> DataFrame:
    key_cols = ["doc_id", "text_hash", "item_id"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy(*key_cols, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _to_bitmask(flags: Column) -> Column:
    """Pack a boolean array into a bitmask, with the first element as the least significant bit."""
    zero = lit(0).cast("long")
    return aggregate(
        reverse(flags), zero, lambda acc, flag: acc * 2 + flag.cast("long")
    )
