"""Vertical partitioning: split the global n-gram order into independently joined fragments.

Shingles are ordered by ascending document frequency. Shingles that occur in exactly the same
documents are merged into one *term*, weighted by their count, so a shared passage costs one term.
Shingles unique to a document add no overlap and count only towards its set size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    flatten,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ordermill.llm.batches import map_batches, map_slices
from ordermill.storage.scratch import ScratchSpace

_TERMS_PER_PRODUCT = 4096
_TILES_PER_BATCH = 128
_OVERLAP_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Tile:
    """Pairwise overlap counts between the documents of two blocks. Ids are sorted ascending."""

    left_ids: np.ndarray
    left_sizes: np.ndarray
    right_ids: np.ndarray
    right_sizes: np.ndarray
    overlaps: np.ndarray


def rank_terms(
    shingles: DataFrame, sizes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``weight``, ``rank``, ``rest`` and document ``size`` per ``doc_id`` and ``term``.

    ``rank`` increases along the global term order. ``rest`` is the document's suffix weight: the
    total weight of this term and all later ones.
    """
    shingles = scratch.keep(shingles)
    doc_hash = xxhash64("doc_id")
    term_id = xxhash64(
        F.sum(shiftright(doc_hash, 32)), F.sum(shiftright(shiftleft(doc_hash, 32), 32))
    )
    stats = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), term_id.alias("term")
    )
    shared_shingles = scratch.keep(stats.where(col("frequency") > 1))

    rank = col("frequency") + col("term") / 2.0**64
    suffix_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), desc("term")
    )
    return scratch.keep(
        shingles.join(shared_shingles, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "frequency", "term")
        .agg(count("*").cast("int").alias("weight"))
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .join(sizes, "doc_id")
        .select("doc_id", "size", "term", "weight", rank.alias("rank"), "rest")
    )


def split_into_segments(terms: DataFrame, num_fragments: int) -> DataFrame:
    """Group each document's ``terms`` and ``weights`` by ``fragment``, balanced by row count."""
    probabilities = [i / num_fragments for i in range(1, num_fragments)]
    pivots = terms.approxQuantile("rank", probabilities, 0.001) if probabilities else []
    fragment = sum(((col("rank") > pivot).cast("int") for pivot in pivots), lit(0))
    return (
        terms.groupBy("doc_id", "size", fragment.alias("fragment"))
        .agg(collect_list(struct("term", "weight")).alias("own"))
        .select(
            "doc_id",
            "size",
            "fragment",
            col("own.term").alias("terms"),
            col("own.weight").alias("weights"),
        )
    )


def map_overlaps(
    segments: DataFrame,
    tiles: DataFrame,
    func: Callable[[Tile], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Count overlaps per fragment, sum them per document pair, and apply ``func`` to each tile.

    ``segments`` must include each document's ``block``, a bounded set of documents. ``tiles``
    holds the ``left_block`` and ``right_block`` pairs to compare.
    """
    segment = struct("doc_id", "size", "terms", "weights")
    packed_block = struct(
        col("members.doc_id").alias("ids"),
        col("members.size").alias("sizes"),
        transform("members.terms", lambda terms: size(terms)).alias("counts"),
        flatten("members.terms").alias("terms"),
        flatten("members.weights").alias("weights"),
    )
    blocks = (
        segments.groupBy("block", "fragment")
        .agg(sort_array(collect_list(segment)).alias("members"))
        .select("block", "fragment", packed_block)
    )
    pairs = tiles.join(
        blocks.toDF("left_block", "fragment", "left"), "left_block"
    ).join(blocks.toDF("right_block", "fragment", "right"), ["right_block", "fragment"])
    partial_overlaps = map_batches(
        pairs.select(
            concat_ws(" ", "left_block", "right_block").alias("tile"), "left", "right"
        ),
        _count_fragment_overlaps,
        "tile string, left_ids array<long>, left_sizes array<long>, "
        "right_ids array<long>, right_sizes array<long>, overlaps binary",
    )
    fragment_list = collect_list(struct(*partial_overlaps.columns[1:]))
    by_tile = (
        partial_overlaps.groupBy("tile")
        .agg(fragment_list.alias("parts"))
        .select("parts")
    )

    def process_tiles(batch: pa.RecordBatch) -> list:
        results = [
            func(_sum_fragments(fragments.values)) for fragments in batch["parts"]
        ]
        return [np.concatenate(column) for column in zip(*results)]

    return map_slices(by_tile, process_tiles, schema)


def _count_fragment_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for start in range(0, len(batch), _TILES_PER_BATCH):
            tile, left, right = batch.slice(start, _TILES_PER_BATCH).columns
            members = [
                side.field(name) for side in (left, right) for name in ("ids", "sizes")
            ]
            yield [
                tile,
                *members,
                [_compute_partial_overlaps(*pair) for pair in zip(left, right)],
            ]


def _compute_partial_overlaps(left: pa.StructScalar, right: pa.StructScalar) -> bytes:
    """Multiply the document-term matrices of two blocks over their shared terms."""
    terms = [side["terms"].values.to_numpy() for side in (left, right)]
    counts = [side["counts"].values.to_numpy() for side in (left, right)]
    common, left_indices, _ = np.intersect1d(*terms, return_indices=True)
    weights = left["weights"].values.to_numpy()[left_indices]
    overlaps = np.zeros([len(side) for side in counts])
    for start in range(0, len(common), _TERMS_PER_PRODUCT):
        chunk = slice(start, start + _TERMS_PER_PRODUCT)
        lhs, rhs = (
            _build_incidence_matrix(*side, common[chunk]) for side in zip(terms, counts)
        )
        overlaps += (lhs * weights[chunk]) @ rhs.T
    return overlaps.astype(_OVERLAP_DTYPE).tobytes()


def _build_incidence_matrix(
    terms: np.ndarray, counts: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    column_indices = np.searchsorted(columns, terms) % len(columns)
    found = columns[column_indices] == terms
    matrix = np.zeros((len(counts), len(columns)))
    matrix[np.repeat(np.arange(len(counts)), counts)[found], column_indices[found]] = 1
    return matrix


def _sum_fragments(fragments: pa.StructArray) -> Tile:
    """Sum a tile's partial overlaps. Each fragment omits the documents with no terms in it."""

    def get_members(side: str) -> tuple[np.ndarray, np.ndarray]:
        ids, first_indices = np.unique(
            fragments.field(f"{side}_ids").flatten(), return_index=True
        )
        return ids, fragments.field(f"{side}_sizes").flatten().to_numpy()[first_indices]

    (left_ids, left_sizes), (right_ids, right_sizes) = get_members("left"), get_members(
        "right"
    )
    overlaps = np.zeros((len(left_ids), len(right_ids)), np.int64)
    for fragment in fragments:
        rows = np.searchsorted(left_ids, fragment["left_ids"].values)
        columns = np.searchsorted(right_ids, fragment["right_ids"].values)
        partial_overlaps = np.frombuffer(
            fragment["overlaps"].as_buffer(), _OVERLAP_DTYPE
        )
        overlaps[rows[:, None], columns] += partial_overlaps.reshape(
            len(rows), len(columns)
        )
    return Tile(left_ids, left_sizes, right_ids, right_sizes, overlaps)
