"""Customer cohort retention and linked account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between

from ordermill.functions.times import month_start
from ordermill.operators.components import (
    symmetrize_edges,
    connected_components,
    distinct_edges,
)
from ordermill.operators.keys import build_lookup_table
from ordermill.storage.scratch import ScratchSpace


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping customers into cohorts by their first order month."""
    activity = (
        orders.select("user_id", month_start("created_at").alias("month"))
        .dropna()
        .distinct()
    )
    months_since = months_between("month", "cohort_month").cast("int")
    # Every customer is active in their first month, so that month has the cohort's largest count.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def find_linked_accounts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Group linked user ids into connected components.

    Two user ids are linked when one is on an order and the other is on one of its items. The group
    id is the smallest user id. Path length is unlimited and no account is excluded.
    """
    scratch = ScratchSpace(orders.sparkSession)
    order_users = build_lookup_table(orders, ["order_id", "user_id"]).toDF(
        "order_id", "buyer"
    )
    item_users = build_lookup_table(items, ["order_id", "user_id"]).toDF(
        "order_id", "other"
    )
    edges = scratch.keep(
        distinct_edges(item_users.join(order_users, "order_id"), "buyer", "other")
    )
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(count("*").alias("direct_links"))
    )
    accounts = scratch.keep(connected_components(edges, scratch).join(degrees, "node"))
    groups = build_lookup_table(
        accounts,
        ["component"],
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
    )
    return accounts.join(groups, "component").select(
        col("node").alias("user_id"), "group_id", "group_size", "direct_links"
    )
