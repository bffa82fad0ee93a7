"""Data quality queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.datasets import ITEM_ORDER_FK, ITEM_PRODUCT_FK
from ordermill.quality import integrity, orders, profiles, readiness, reconciliation
from ordermill.sources.tables import read_items, read_orders, read_products, read_shop


def dataset_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the datasets missing from each upload batch."""
    return readiness.check_batch_readiness(read_shop(spark, data_dir))


def orphan_items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with no matching order."""
    items = read_items(spark, data_dir)
    return integrity.find_orphan_items(
        items, read_orders(spark, data_dir), ITEM_ORDER_FK
    )


def orphan_items_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with no matching product."""
    items = read_items(spark, data_dir)
    return integrity.find_orphan_items(
        items, read_products(spark, data_dir), ITEM_PRODUCT_FK
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that violate each foreign key."""
    return integrity.build_integrity_report(read_shop(spark, data_dir))


def orphan_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long items wait for parent rows, separating late-arriving from missing parents."""
    return integrity.orphan_wait_times(read_shop(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, covering both exact duplicates and conflicting versions."""
    return profiles.find_duplicate_keys(read_shop(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly null and distinct counts for every column, to help detect stale feeds."""
    return profiles.column_profile(read_shop(spark, data_dir))


def order_item_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no items or whose item count differs from the declared count."""
    return orders.find_item_count_mismatches(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and items with missing or out-of-order timestamps."""
    return orders.find_timeline_violations(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploaded revenue with KPI revenue for each batch."""
    return reconciliation.revenue_bridge(read_shop(spark, data_dir))


def kpi_basis_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily KPIs on the order and item attribution bases, flagging days that differ."""
    return reconciliation.reconcile_bases(read_shop(spark, data_dir))
