"""Candidate block pair generation using prefix and positional filtering.

Two documents can only match if both have enough weight remaining from their first shared term on.
Likely matches are grouped into clusters (the ``crowd`` column), the filters are applied between
clusters, and each cluster is split into blocks. Clustering affects performance only, never recall.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ordermill.storage.scratch import ScratchSpace


def select_prefix_terms(
    terms: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Select the terms that could be the first one a document shares with a matching document.

    ``reach`` is the maximum size of such a match. ``hub`` holds the distance and id of the term's
    most central document: the one with the largest fraction of its set remaining at that term.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size, suffix_weight = col("size"), col("rest")
    prefix = terms.where(suffix_weight * denominator >= size * numerator).withColumn(
        "reach", expr(f"rest * {numerator + denominator} div {numerator} - size")
    )
    centrality = struct((-suffix_weight / size).alias("distance"), "doc_id")
    term_stats = prefix.groupBy("term").agg(
        F.min(centrality).alias("hub"),
        F.min(size).alias("smallest"),
        count("*").alias("n"),
    )
    return scratch.keep(
        prefix.join(scratch.keep(term_stats.where(col("n") > 1)), "term")
        .where(col("reach") >= col("smallest"))
        .select("doc_id", "term", "size", "reach", "hub")
    )


def find_nearest_hubs(prefix: DataFrame) -> DataFrame:
    """Return the most central ``hub`` across the prefix terms of each ``doc_id``."""
    return prefix.groupBy("doc_id").agg(F.min("hub")["doc_id"].alias("hub"))


def find_candidate_cluster_pairs(prefix: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``left``/``right`` pairs of distinct clusters with members that pass the filters."""
    cluster_bounds = (
        prefix.join(members, "doc_id")
        .groupBy("term", "crowd")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    left = cluster_bounds.alias("one")
    right = cluster_bounds.alias("other")
    condition = "one.crowd < other.crowd AND one.reach >= other.size AND other.reach >= one.size"
    pairs = left.join(right, "term").where(condition)
    return pairs.select("one.crowd", "other.crowd").toDF("left", "right").distinct()


def assign_blocks(
    names: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``crowd`` and ``block`` columns based on each row's ``doc_id`` and cluster ``name``."""
    num_blocks = ceil(count("*") / block_size).alias("blocks")
    with_block_counts = names.join(
        scratch.keep(names.groupBy("name").agg(num_blocks)), "name"
    )
    block_index = pmod(xxhash64("doc_id"), col("blocks"))
    return scratch.keep(
        with_block_counts.withColumns(
            {
                "crowd": struct("name", "blocks"),
                "block": _block(col("name"), block_index),
            }
        )
    )


def tiles_of(cluster_pairs: DataFrame) -> DataFrame:
    """Expand ``left``/``right`` cluster pairs into the block pairs (tiles) that cover them."""

    def explode_block_indices(side: str) -> Column:
        return explode(sequence(lit(0), col(f"{side}.blocks") - 1))

    return (
        cluster_pairs.withColumn("row", explode_block_indices("left"))
        .repartition("left", "right", "row")
        .withColumn("column", explode_block_indices("right"))
        .where((col("left") != col("right")) | (col("row") <= col("column")))
        .select(
            _block(col("left.name"), col("row")).alias("left_block"),
            _block(col("right.name"), col("column")).alias("right_block"),
        )
    )


def _block(cluster_name: Column, block_index: Column) -> Column:
    return concat_ws("/", cluster_name, block_index)
