"""Product recommendations based on each customer's category preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ordermill.llm.joins import broadcast_if_small
from ordermill.operators.frames import explode_structs, make_struct, union_all
from ordermill.operators.keys import max_in_latest_version, build_lookup_table
from ordermill.operators.ranking import add_running_totals, top_per_group
from ordermill.operators.sizing import repartition_by_hash
from ordermill.storage.scratch import ScratchSpace

# Key of the shop-wide best-seller ranking. Each category (``shelf``) also has its own ranking.
_WHOLE_SHOP = "*"
_PLACES_PER_PAGE = 1000
_PURCHASES_PER_ROW = 100
_ENTRY_BYTES = 80


def recommend(
    items: DataFrame, products: DataFrame, count: int = 10, crowd_weight: float = 16.0
) -> DataFrame:
    """Return the top ``count`` products for each customer, excluding those already purchased.

    The model assumes a customer picks a category, then a product by its popularity within it. Their
    category history is smoothed with a shop-wide prior worth ``crowd_weight`` purchases, so new
    customers get the best sellers. ``score`` is the product's probability under that model.

    No customer is scored against the full catalogue. Their best products must be near the top of
    the shop-wide ranking or of one of their categories' rankings, so only those ranks are read.
    Purchase histories that fit in one row are scored and ranked within their partition. Larger
    histories stay distributed across tasks and use joins, which gives the same scores.
    """
    scratch = ScratchSpace(items.sparkSession)
    category_key = concat(
        lit("/"), coalesce(max_in_latest_version("category"), lit(""))
    )
    catalogue = build_lookup_table(products, ["id"], category_key.alias("shelf")).toDF(
        "product_id", "shelf"
    )
    user_items = items.dropna(subset="user_id")
    purchases = scratch.keep(
        build_lookup_table(user_items, ["user_id", "product_id"]).join(
            catalogue, "product_id", "left"
        )
    )
    rankings = scratch.keep(_rank_best_sellers(purchases))
    purchase_counts = purchases.groupBy("user_id").count()
    large_accounts = broadcast_if_small(
        scratch.keep(
            purchase_counts.where(col("count") > _PURCHASES_PER_ROW).select("user_id")
        )
    )
    small_histories, large_histories = (
        purchases.join(large_accounts, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    candidates = [
        _get_small_history_candidates(
            repartition_by_hash(small_histories, purchases.count(), "user_id"),
            rankings,
            count,
            scratch,
        ),
        _get_candidates_by_join(
            scratch.keep(large_histories), rankings, count, scratch
        ),
    ]

    affinity = coalesce("owned_on_shelf", lit(0)) * col("shelf_share")
    score = (affinity + crowd_weight * col("shop_share")) / (
        col("purchases") + crowd_weight
    )
    scored = (
        df.select("user_id", "product_id", score.alias("score")) for df in candidates
    )
    by_score = [desc("score"), "product_id"]
    top_ranked = (
        top_per_group(df, ["user_id"], by_score, count, "product_rank") for df in scored
    )
    return union_all(top_ranked).select(
        "user_id", "product_rank", "product_id", "score"
    )


def _get_small_history_candidates(
    purchases: DataFrame, rankings: DataFrame, count: int, scratch: ScratchSpace
) -> DataFrame:
    """Generate candidates for customers with few purchases, using only the top of each ranking."""
    entry = struct("place", "product_id", "shelf", "shelf_share", "shop_share")
    top_entries = scratch.keep(
        rankings.where(col("place") <= _PURCHASES_PER_ROW + count)
        .groupBy("list")
        .agg(sort_array(collect_list(entry)).alias("head"))
    )

    def contains(array_column: str, value_column: str) -> Column:
        return array_contains(array_column, col(value_column))

    purchase_count = size("shelves")
    is_category = col("list") != _WHOLE_SHOP
    category_purchase_count = purchase_count - size(
        array_remove("shelves", col("list"))
    )
    max_rank = (
        when(is_category, col("owned_on_shelf")).otherwise(purchase_count) + count
    )
    return (
        purchases.groupBy("user_id")
        .agg(
            collect_list("product_id").alias("owned"),
            collect_list("shelf").alias("shelves"),
        )
        .withColumn(
            "list", explode(array_append(array_distinct("shelves"), _WHOLE_SHOP))
        )
        .withColumns(
            {"purchases": purchase_count, "owned_on_shelf": category_purchase_count}
        )
        .join(broadcast_if_small(top_entries, size("head") * _ENTRY_BYTES), "list")
        .select("*", inline(F.slice("head", 1, max_rank)))
        .where(
            ~contains("owned", "product_id")
            & (is_category | ~contains("shelves", "shelf"))
        )
    )


def _get_candidates_by_join(
    purchases: DataFrame, rankings: DataFrame, count: int, scratch: ScratchSpace
) -> DataFrame:
    """Generate candidates using joins, for customers with any number of purchases."""
    purchase_counts = scratch.keep(
        _explode_list_keys(purchases)
        .groupBy("user_id", "list")
        .agg(F.count("shelf").alias("owned"))
    )
    return (
        _get_candidate_ranks(purchase_counts, count)
        .join(rankings, ["list", "place"])
        .join(
            purchase_counts.toDF("user_id", "shelf", "owned_on_shelf"),
            ["user_id", "shelf"],
            "left",
        )
        # Products in a category the customer has bought from come only from that category's ranking.
        .where((col("list") != _WHOLE_SHOP) | col("owned_on_shelf").isNull())
        .join(purchases, ["user_id", "product_id"], "left_anti")
    )


def _explode_list_keys(df: DataFrame) -> DataFrame:
    list_keys = explode_structs(
        [make_struct(list=col("shelf")), make_struct(list=_WHOLE_SHOP)]
    )
    return df.select("*", list_keys).dropna(subset="list")


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and buyer share, in its category and shop-wide."""
    buyer_counts = (
        purchases.dropna()
        .groupBy("shelf", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    entries = _explode_list_keys(buyer_counts).withColumn("entries", lit(1))
    by_buyers = [desc("buyers"), "product_id"]
    share = col("buyers") / col("overall_buyers")
    by_product = Window.partitionBy("product_id")
    return add_running_totals(
        entries, ["list"], by_buyers, ["entries", "buyers"]
    ).select(
        "list",
        col("running_entries").alias("place"),
        "product_id",
        "shelf",
        F.max(share).over(by_product).alias("shelf_share"),
        F.min(share).over(by_product).alias("shop_share"),
    )


def _get_candidate_ranks(purchase_counts: DataFrame, count: int) -> DataFrame:
    """Generate enough ranks per customer and ranking to leave ``count`` unpurchased products.

    Ranks are generated in pages and rebalanced to avoid skew, since one account may have bought
    most of the catalogue.
    """
    max_rank = col("owned") + count
    page_start = col("first_place")
    page_end = least(page_start + _PLACES_PER_PAGE - 1, max_rank)
    return (
        purchase_counts.withColumn(
            "purchases", F.max("owned").over(Window.partitionBy("user_id"))
        )
        .withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(_PLACES_PER_PAGE)))
        )
        .hint("rebalance")
        .withColumn("place", explode(sequence(page_start, page_end)))
    )
