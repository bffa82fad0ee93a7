"""Jaccard similarity join on shingle sets, with matches grouped into connected components."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct

from ordermill.llm.batches import text_key, select_id_and_text
from ordermill.llm.jaccard import candidates
from ordermill.llm.jaccard.fragments import (
    Tile,
    split_into_segments,
    map_overlaps,
    rank_terms,
)
from ordermill.llm.jaccard.shingles import (
    bound_shared_shingles,
    explode_shingles,
    summarise_sets,
)
from ordermill.llm.joins import among, not_among
from ordermill.operators.components import connected_components, distinct_edges
from ordermill.storage.scratch import ScratchSpace


class JaccardJoin:
    """Exact similarity self-join of ``doc_id``/``text`` rows on ``width``-word shingle sets.

    Two documents are linked if their Jaccard similarity is at least ``threshold``. Documents with
    identical sets form an equivalence class represented by its minimum id, so exact duplicates
    generate no pairs.

    Null or blank texts have an empty set and never match. Texts are never truncated. Rows with a
    null ``doc_id`` are excluded from the join. Rows sharing a ``doc_id`` count as one document,
    using the text with the lowest hash. Other columns are ignored; empty input gives empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        num_fragments: int = 4,
        block_size: int = 128,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )
        self._documents = documents
        self._block_size = block_size
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._scratch = ScratchSpace(documents.sparkSession)
        texts = select_id_and_text(documents).where(col("doc_id").isNotNull())
        with ScratchSpace(documents.sparkSession) as temp_scratch:
            self._classes = self._scratch.keep(
                _group_identical_sets(texts, width, temp_scratch)
            )
            terms = self._terms_of_possible_partners(texts, width, temp_scratch)
            self._segments = self._scratch.keep(
                split_into_segments(terms, num_fragments)
            )
            self._prefix = candidates.select_prefix_terms(
                terms, self._threshold, self._scratch
            )
        hubs = self._scratch.keep(candidates.find_nearest_hubs(self._prefix))
        self._families = self._deal(hubs.withColumn("name", col("hub").cast("string")))

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and class ``representative``."""
        return self._classes.select(
            "doc_id", col("size").alias("n_shingles"), "representative"
        )

    def links(self) -> DataFrame:
        """Return linked representatives: ``left_id`` < ``right_id``, ``overlap``, ``jaccard``."""
        tile_fn = partial(_extract_scored_links, threshold=self._threshold)
        schema = "left_id long, right_id long, overlap long, jaccard double"
        return self._compare(self._families, lit(True), tile_fn, schema)

    def link_counts(self) -> DataFrame:
        """Return ``membership`` plus ``n_links``, the number of other classes a document links to.

        Each tile returns one count per document, so the pairs themselves are never shuffled.
        """
        tile_fn = partial(_count_links_per_document, threshold=self._threshold)
        counts = self._compare(
            self._families, lit(True), tile_fn, "representative long, n long"
        )
        totals = counts.groupBy("representative").agg(F.sum("n").alias("n_links"))
        members = self.membership()
        with_counts = members.join(self._scratch.keep(totals), "representative", "left")
        return with_counts.select(*members.columns, "n_links").fillna({"n_links": 0})

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id).

        Each document is first compared only with its hub. Documents linked to the same hub are
        already connected, so their pairs are skipped, making a tight cluster of near-duplicates
        linear rather than quadratic in cost. A second pass compares all pairs that could still
        merge two components.
        """
        hub_edges = self._scratch.keep(self._links_with_hubs())
        connected = col("neighbour").isNotNull() | (col("doc_id") == col("hub"))
        with_hub_edges = self._families.join(
            hub_edges, col("doc_id") == col("node"), "left"
        )
        cluster_names = with_hub_edges.select(
            "doc_id",
            connected.alias("settled"),
            concat_ws("-", "hub", connected).alias("name"),
        )
        tile_fn = partial(_find_spanning_edges, threshold=self._threshold)
        clusters = self._deal(self._scratch.keep(cluster_names))
        new_edges = self._compare(
            clusters, ~col("settled"), tile_fn, "node long, neighbour long"
        )
        edges = self._scratch.keep(
            distinct_edges(hub_edges.union(new_edges), "node", "neighbour")
        )

        labels = self._scratch.keep(connected_components(edges, self._scratch))
        min_ids = self._scratch.keep(
            labels.groupBy("component").agg(F.min("node").alias("least"))
        )
        component_ids = labels.join(min_ids, "component").select("node", "least")
        return (
            self.membership()
            .join(component_ids, col("representative") == col("node"), "left")
            .withColumn("component_id", coalesce("least", "representative"))
            .select("doc_id", "n_shingles", "component_id")
        )

    def drop_duplicates(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the minimum ``doc_id`` in each component."""
        drop_ids = (
            self.groups().where(col("doc_id") != col("component_id")).select("doc_id")
        )
        retained_docs = not_among(
            self._documents, col("doc_id"), self._scratch.keep(drop_ids)
        )
        return _deduplicate_by_id(retained_docs, self._classes)

    def _terms_of_possible_partners(
        self, texts: DataFrame, width: int, scratch: ScratchSpace
    ) -> DataFrame:
        doc_id, classes = col("doc_id"), self._classes
        texts = _deduplicate_by_id(texts, classes)
        duplicate_ids = classes.where(doc_id != col("representative")).select("doc_id")
        num_shingles = classes.agg(F.sum("size")).first()[0] or 0
        bounds = bound_shared_shingles(
            not_among(texts, doc_id, duplicate_ids), width, num_shingles
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        sizes = scratch.keep(
            bounds.join(classes, "doc_id")
            .where(col("shared") * denominator >= col("size") * numerator)
            .select("doc_id", "size")
        )
        shingles = explode_shingles(among(texts, doc_id, sizes.select("doc_id")), width)
        return rank_terms(shingles, sizes, scratch)

    def _deal(self, cluster_names: DataFrame) -> DataFrame:
        return candidates.assign_blocks(cluster_names, self._block_size, self._scratch)

    def _links_with_hubs(self) -> DataFrame:
        spokes = self._families.where(col("doc_id") != col("hub"))
        hubs = spokes.select(
            col("hub").alias("doc_id"), col("name").alias("block")
        ).distinct()
        blocks = spokes.select("doc_id", "block").union(hubs)
        tiles = (
            spokes.select("block", "name").toDF("left_block", "right_block").distinct()
        )
        tile_fn = partial(_extract_linked_ids, threshold=self._threshold)
        segments = self._segments.join(blocks, "doc_id")
        return map_overlaps(segments, tiles, tile_fn, "node long, neighbour long")

    def _compare(
        self, members: DataFrame, within: Column, tile_fn, schema: str
    ) -> DataFrame:
        """Compare all candidate cluster pairs and self-join the clusters selected by ``within``."""
        self_pairs = (
            members.where(within)
            .select("crowd", "crowd")
            .toDF("left", "right")
            .distinct()
        )
        pairs = candidates.find_candidate_cluster_pairs(self._prefix, members).union(
            self_pairs
        )
        segments = self._segments.join(members.select("doc_id", "block"), "doc_id")
        return map_overlaps(segments, candidates.tiles_of(pairs), tile_fn, schema)


def _group_identical_sets(
    texts: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    version = F.min(struct("text_hash", "size", "digest")).alias("version")
    per_id = (
        summarise_sets(texts, width)
        .groupBy("doc_id")
        .agg(version, count("*").alias("rows"))
    )
    sets = scratch.keep(per_id.select("doc_id", "rows", "version.*"))
    min_ids = (
        sets.where(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    representative = coalesce("first", "doc_id").alias("representative")
    classes = sets.join(scratch.keep(min_ids), "digest", "left")
    return classes.select("doc_id", "rows", "text_hash", "size", representative)


def _deduplicate_by_id(documents: DataFrame, classes: DataFrame) -> DataFrame:
    duplicates = classes.where(col("rows") > 1)
    if duplicates.isEmpty():
        return documents
    doc_id = col("doc_id")
    duplicate_ids = duplicates.select("doc_id")
    canonical = among(
        documents, text_key(), duplicates.select(struct("doc_id", "text_hash"))
    )
    return not_among(documents, doc_id, duplicate_ids).union(
        canonical.dropDuplicates(["doc_id"])
    )


def _meets_threshold(tile: Tile, threshold: Fraction) -> np.ndarray:
    numerator, denominator = threshold.as_integer_ratio()
    union_sizes = tile.left_sizes[:, None] + tile.right_sizes - tile.overlaps
    return tile.overlaps * denominator >= union_sizes * numerator


def _extract_linked_ids(tile: Tile, threshold: Fraction) -> list[np.ndarray]:
    rows, columns = np.nonzero(_meets_threshold(tile, threshold))
    return [tile.left_ids[rows], tile.right_ids[columns]]


def _extract_scored_links(tile: Tile, threshold: Fraction) -> list[np.ndarray]:
    is_linked = _meets_threshold(tile, threshold)
    if np.array_equal(tile.left_ids, tile.right_ids):
        is_linked = np.triu(is_linked, 1)
    rows, columns = np.nonzero(is_linked)
    left = tile.left_ids[rows]
    right = tile.right_ids[columns]
    overlaps = tile.overlaps[is_linked]
    union_sizes = tile.left_sizes[rows] + tile.right_sizes[columns] - overlaps
    return [
        np.minimum(left, right),
        np.maximum(left, right),
        overlaps,
        overlaps / union_sizes,
    ]


def _count_links_per_document(tile: Tile, threshold: Fraction) -> list[np.ndarray]:
    left_ids, right_ids, *_ = _extract_scored_links(tile, threshold)
    return list(np.unique(np.concatenate([left_ids, right_ids]), return_counts=True))


def _find_spanning_edges(tile: Tile, threshold: Fraction) -> list[np.ndarray]:
    """Reduce a tile's links to at most one edge per document, preserving connected components."""
    ids = np.union1d(tile.left_ids, tile.right_ids)
    endpoints = np.searchsorted(ids, _extract_linked_ids(tile, threshold))
    labels = np.arange(len(ids))
    while np.any(labels[endpoints[0]] != labels[endpoints[1]]):
        np.minimum.at(labels, endpoints, labels[endpoints[::-1]])
        labels = labels[labels]
    is_non_root = labels != np.arange(len(ids))
    return [ids[is_non_root], ids[labels[is_non_root]]]
