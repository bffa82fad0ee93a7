"""Exact item co-occurrence counts that avoid enumerating all pairs in large baskets.

``basket_items`` is always a materialized DataFrame of distinct (``basket``, ``item``) rows.
An itemset's support is the number of baskets that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ordermill.operators.frames import explode_structs, make_struct, union_all
from ordermill.operators.keys import build_lookup_table
from ordermill.operators.ranking import top_per_group
from ordermill.storage.scratch import ScratchSpace
from ordermill.storage.shipping import ship_package

# Pairs are enumerated for baskets up to this size. Affects performance only, never results.
MAX_SMALL_BASKET_SIZE = 256
_MIN_BUCKETS = 4
_ROWS_PER_BUCKET = 100_000


def count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    return build_lookup_table(basket_items, ["item"], F.count("*").alias("baskets"))


def find_top_cooccurring_items(
    basket_items: DataFrame,
    count: int,
    min_support: int,
    scratch: ScratchSpace,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each ``item``'s top ``count`` partners, ranked by shared ``baskets``, then by id."""
    first = col("items")[0]
    second = col("items")[1]
    pairs = _find_frequent_pairs(
        basket_items, min_support, scratch, max_small_size, partners=count
    ).select(
        explode_structs(
            [
                make_struct(item=first, partner=second),
                make_struct(item=second, partner=first),
            ]
        ),
        "baskets",
    )
    return top_per_group(pairs, ["item"], [desc("baskets"), "partner"], count, "rank")


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    scratch: ScratchSpace,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find all itemsets of size 2 to ``max_size`` that meet ``min_support``, as sorted ``items``.

    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one item at a time, and only those whose
    subsets are all frequent are counted. Unlike FP-growth, this stops at ``max_size``.
    """
    pairs = scratch.keep(
        _find_frequent_pairs(basket_items, min_support, scratch, max_small_size)
    )
    levels = [pairs]
    for size in range(3, max_size + 1):
        candidates = scratch.keep(_extend(levels[-1], pairs, size))
        if candidates.isEmpty():
            break
        support_counts = _count_itemset_support(candidates, size, basket_items)
        levels.append(scratch.keep(support_counts.where(col("baskets") >= min_support)))
    return union_all(levels)


def _find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    scratch: ScratchSpace,
    max_small_size: int,
    partners: int | None = None,
) -> DataFrame:
    """Find pairs that meet ``min_support``: all, or at least each item's top ``partners``."""
    frequent_items = count_baskets_per_item(basket_items).where(
        col("baskets") >= min_support
    )
    basket_items = scratch.keep(basket_items.join(frequent_items, "item", "left_semi"))
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = scratch.keep(basket_sizes.where(col("size") > max_small_size))
    pairs = _enumerate_small_basket_pairs(
        basket_items.join(large_baskets, "basket", "left_anti")
    )
    if not large_baskets.isEmpty():
        pairs = scratch.keep(pairs)
        large_basket_items = scratch.keep(basket_items.join(large_baskets, "basket"))
        pair_totals = (
            pairs.unionByName(
                _count_itemset_support(pairs.select("items"), 2, large_basket_items)
            )
            .groupBy("items")
            .agg(F.sum("baskets").alias("baskets"))
        )
        all_pairs = pair_totals.union(
            _find_large_basket_pairs(large_basket_items, min_support, partners, scratch)
        )
        pairs = all_pairs.groupBy("items").agg(F.max("baskets").alias("baskets"))
    return pairs.where(col("baskets") >= min_support)


def _enumerate_small_basket_pairs(small_basket_items: DataFrame) -> DataFrame:
    items = col("content")
    return (
        small_basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("content"))
        .select(items, posexplode(items).alias("position", "item"))
        .withColumn(
            "partner", explode(F.slice(items, col("position") + 2, F.size(items)))
        )
        .groupBy("item", "partner")
        .count()
        .select(array("item", "partner").alias("items"), col("count").alias("baskets"))
    )


def _find_large_basket_pairs(
    large_basket_items: DataFrame,
    min_support: int,
    partners: int | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find pairs that are frequent in large baskets alone, optionally only each item's top pairs.

    Items are hashed into buckets, and each task counts one pair of buckets. It emits only frequent
    pairs, at most ``partners`` per item. Items in exactly the same large baskets tie as partners,
    so only the lowest ids in each such equivalence class can rank among any item's top partners.
    """
    signature = struct(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2)))
    classes = large_basket_items.groupBy("item").agg(
        signature.alias("class"), F.count("*").alias("baskets")
    )
    classes = scratch.keep(classes.where(col("baskets") >= min_support))
    query_items = candidates = scratch.keep(
        large_basket_items.join(classes, "item", "left_semi")
    )
    if partners is not None:
        lowest_ids = top_per_group(classes, ["class"], ["item"], partners + 1, "rank")
        candidates = query_items.join(lowest_ids, "item", "left_semi")
    bucket = pmod(
        F.hash("item"), max(_MIN_BUCKETS, query_items.count() // _ROWS_PER_BUCKET)
    )

    def group_by_tile(
        df: DataFrame, bucket_column: str, other: DataFrame, other_bucket_column: str
    ) -> GroupedData:
        other_buckets = other.select(
            "basket", bucket.alias(other_bucket_column)
        ).distinct()
        tiled = df.select("basket", "item", bucket.alias(bucket_column)).join(
            other_buckets, "basket"
        )
        # Both sides derive from one DataFrame, and a cogroup needs their columns to be distinct.
        return tiled.toDF(*tiled.columns).groupBy("lane", "partner_lane")

    ship_package(large_basket_items.sparkSession)
    pair_counts = (
        group_by_tile(query_items, "lane", candidates, "partner_lane")
        .cogroup(group_by_tile(candidates, "partner_lane", query_items, "lane"))
        .applyInArrow(
            lambda left, right: _count_pairs_in_tile(
                left, right, min_support, partners
            ),
            "item long, partner long, baskets long",
        )
    )
    return pair_counts.select(
        sort_array(array("item", "partner")).alias("items"), "baskets"
    )


def _count_pairs_in_tile(
    query_items: pa.Table, candidates: pa.Table, min_support: int, partners: int | None
) -> pa.Table:
    """Count the frequent pairs in one tile (pair of buckets) using prefix filtering.

    Items that share n baskets must share one outside the n - 1 largest, so those are only probed
    by binary search rather than scanned.
    """
    items_by_basket = dict(_iter_sorted_groups(candidates, "basket", "item"))
    results = [np.zeros((3, 0), np.int64)]
    for item, baskets in _iter_sorted_groups(query_items, "item", "basket"):
        by_size = sorted((items_by_basket[basket] for basket in baskets), key=len)
        if (prefix_len := len(by_size) - min_support + 1) < 1:
            continue
        partner_ids, counts = np.unique(
            np.concatenate(by_size[:prefix_len]), return_counts=True
        )
        for items in by_size[prefix_len:]:
            counts += (
                items[np.searchsorted(items, partner_ids) % len(items)] == partner_ids
            )
        mask = (counts >= min_support) & (
            partner_ids > item if partners is None else partner_ids != item
        )
        top_idx = np.flatnonzero(mask)[
            np.argsort(-counts[mask], kind="stable")[:partners]
        ]
        results.append(
            np.stack(
                [np.full(len(top_idx), item), partner_ids[top_idx], counts[top_idx]]
            )
        )
    return pa.table(list(np.hstack(results)), names=["item", "partner", "baskets"])


def _iter_sorted_groups(
    table: pa.Table, key: str, value: str
) -> Iterator[tuple[int, np.ndarray]]:
    table = table.sort_by([(key, "ascending"), (value, "ascending")])
    keys, offsets = np.unique(table[key].to_numpy(), return_index=True)
    return zip(keys.tolist(), np.split(table[value].to_numpy(), offsets[1:]))


def _extend(itemsets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size`` items whose immediate subsets are all in ``itemsets``."""
    items = col("items")
    extensions = pairs.select(items[0].alias("last"), items[1].alias("next"))
    return (
        itemsets.withColumn("last", element_at(items, -1))
        .join(extensions, "last")
        .select(array_append(items, col("next")).alias("items"))
        .withColumn(
            "subset", explode(transform(items, lambda i: array_remove(items, i)))
        )
        .join(itemsets.select(items.alias("subset")), "subset", "left_semi")
        .groupBy(items)
        .count()
        .where(col("count") == size)
        .select(items)
    )


def _count_itemset_support(
    itemsets: DataFrame, size: int, basket_items: DataFrame
) -> DataFrame:
    """Count each itemset's support by checking its rarest item's baskets for the other items."""
    rarest_items = (
        itemsets.withColumn("item", explode("items"))
        .join(count_baskets_per_item(basket_items), "item")
        .groupBy("items")
        .agg(
            F.min(struct("baskets", "item"))["item"].alias("item"),
            F.count("*").alias("found"),
        )
        .where(col("found") == size)
    )
    matches = rarest_items.join(basket_items, "item").select(
        "items", "basket", array_remove("items", col("item")).alias("others")
    )
    for position in range(size - 1):
        matches = matches.withColumn("item", col("others")[position])
        matches = matches.join(basket_items, ["basket", "item"], "left_semi")
    return matches.groupBy("items").agg(F.count("*").alias("baskets"))
