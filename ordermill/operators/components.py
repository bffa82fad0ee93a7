"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ordermill.operators.frames import explode_structs, make_struct
from ordermill.storage.scratch import ScratchSpace


def distinct_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Build distinct undirected edges from two columns, dropping self-loops and null endpoints."""
    endpoints = least(src, dst).alias("node"), greatest(src, dst).alias("neighbour")
    return pairs.where(col(src) != col(dst)).select(*endpoints).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (``node``, ``neighbour``) edge in both directions."""
    node = col("node")
    neighbour = col("neighbour")
    directions = [
        make_struct(node=node, neighbour=neighbour),
        make_struct(node=neighbour, neighbour=node),
    ]
    return edges.select(explode_structs(directions))


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label every ``node`` of undirected (``node``, ``neighbour``) edges with its ``component``.

    Each iteration maps every node to whichever of itself and its neighbours has the lowest hash.
    Any graph is expected to shrink by a constant factor, so even a long chain takes a logarithmic
    number of iterations. A high-degree node costs only a map-side minimum and a splittable join.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(scratch.keep(_pick_representatives(edges, seed=len(mappings))))
        edges = scratch.keep(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return xxhash64(lit(seed), node)

    node = col("node")
    neighbour = col("neighbour")
    candidate = when(hash_node(node) < hash_node(neighbour), node).otherwise(neighbour)
    return (
        symmetrize_edges(edges)
        .groupBy(node)
        .agg(min_by(candidate, hash_node(candidate)).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    src_labels = mapping.toDF("node", "one")
    dst_labels = mapping.toDF("neighbour", "other")
    return distinct_edges(
        edges.join(src_labels, "node").join(dst_labels, "neighbour"), "one", "other"
    )
