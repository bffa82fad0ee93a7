"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, to_date, when

from ordermill.datasets import ITEM_ORDER_FK, ORDER_ITEMS, ShopTables
from ordermill.history.catalogue import category_margins
from ordermill.history.changes import find_affected_dates_by_batch
from ordermill.history.current import (
    History,
    get_current_snapshot_for_dates,
    get_current_snapshot,
)
from ordermill.history.zones import Archive
from ordermill.kpis import daily, totals
from ordermill.kpis.sales import Basis
from ordermill.operators.keys import null_safe_semi_join, build_id_range_filter
from ordermill.quality.integrity import find_orphan_items, orphan_wait_times
from ordermill.quality.profiles import column_profile
from ordermill.quality.reconciliation import revenue_bridge
from ordermill.reports.periods import rolling, rollup
from ordermill.sources.tables import read_shop
from ordermill.storage.scratch import ScratchSpace, materialize
from tests.support import create_df, make_shop, rows, settings, collect_shuffle_metrics

# Lower Spark's size thresholds so that small test tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
SMALL_TASKS_CONF = {"spark.ordermill.rowsPerTask": "200"}
FORBIDDEN_PLAN_NODES = ("Broadcast", "Cartesian", "Python")


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture(scope="module")
def skewed_shop(spark, data_dir):
    """Return skewed tables: a third of the items share one product, another third one order."""
    shop = read_shop(spark, data_dir)
    bucket = pmod(F.hash("id"), 3)
    skewed_keys = {
        name: when(bucket == n, shop.order_items.dropna().first()[name]).otherwise(
            col(name)
        )
        for n, name in enumerate(["product_id", "order_id"])
    }
    items_df = materialize(shop.order_items.withColumns(skewed_keys).repartition(8))
    return ShopTables(shop.products, shop.orders, items_df)


@pytest.mark.parametrize(
    ("report", "hot_joins"),
    [
        (daily.category_kpis, 2),
        (daily.order_kpis, 1),
        (totals.top_brands, 2),
        (revenue_bridge, 2),
        (rollup, 1),
        (rolling, 1),
        (
            lambda shop: find_orphan_items(
                shop.order_items, shop.orders, ITEM_ORDER_FK
            ),
            1,
        ),
        (lambda shop: category_margins(shop.order_items, shop.products), 2),
    ],
)
def test_skewed_joins_are_split_without_requiring_broadcast(
    spark, skewed_shop, report, hot_joins
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(report(skewed_shop))
    assert plan.count("skew=true") == hot_joins
    assert not any(node in plan for node in FORBIDDEN_PLAN_NODES)


def test_orphan_wait_times_preaggregate_hot_keys_before_shuffle(spark, skewed_shop):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(orphan_wait_times(skewed_shop))
    scan_stages = [stage for stage in plan.split("Exchange") if "FileScan" in stage]
    assert len(scan_stages) == 4 and all("partial_" in stage for stage in scan_stages)
    assert not any(node in plan for node in FORBIDDEN_PLAN_NODES)


def test_rollup_windows_share_one_shuffle(spark, skewed_shop):
    plan = get_final_plan(rollup(skewed_shop))
    assert "Exchange" not in plan[plan.index("Window") : plan.rindex("Window")]


@pytest.mark.parametrize("report", [rollup, rolling])
def test_period_window_partitions_scale_with_input_size(spark, report):
    def count_window_partitions(num_sales):
        sale = {"product_id": 1, "created_at": "2025-01-01"}
        sales = [sale | {"order_id": n, "user_id": n} for n in range(num_sales)]
        shop = make_shop(spark, products=[{"id": 1}], orders=sales, order_items=sales)
        with settings(spark, SMALL_TASKS_CONF):
            plan = get_final_plan(report(shop))
        reader, _, shuffle = plan[plan.rindex("Window") :].partition("Exchange")
        assert "coalesced" not in reader
        return int(re.search(r", (\d+)\)", shuffle)[1])

    assert (count_window_partitions(1000), count_window_partitions(2000)) == (10, 20)


def test_incremental_refresh_prunes_month_partitions(spark, folder):
    archive = Archive(folder)
    days = {n: f"2025-0{1 + n // 100}-0{1 + n % 2}" for n in range(400)}
    sales = [
        {"id": n, "order_id": n, "product_id": 1, "created_at": days[n]} for n in days
    ]
    archive.store(
        make_shop(spark, products=[{"id": 1}], orders=sales, order_items=sales)
    )
    # Corrupt the February and March partitions so the read fails unless they are pruned.
    corrupt_files = list(Path(folder.path).glob("*/*/month=2025-0[23]-01/*.parquet"))
    for file in corrupt_files:
        file.write_bytes(b"not Parquet")

    dates_df = spark.sql("VALUES (DATE '2025-01-01'), (DATE '2025-04-02')").toDF(
        "order_date"
    )
    with ScratchSpace(spark) as scratch:
        snapshot = get_current_snapshot_for_dates(
            History(archive), dates_df, Basis.ORDER, "run_no", scratch
        )
        assert (
            len(corrupt_files),
            snapshot.order_items.count(),
            snapshot.orders.count(),
        ) == (4, 100, 100)


@pytest.mark.parametrize("basis", Basis)
@pytest.mark.parametrize(("days", "copies_rows"), [(1, True), (4, False)])
def test_refresh_materializes_only_small_subsets_of_history(
    spark, folder, basis, days, copies_rows
):
    def make_batch(uploaded_at, ids, offset):
        sale = {"product_id": 1, "sale_price": offset}
        sales = [
            sale | {"id": n, "order_id": n, "created_at": sale_dates[(n + offset) % 5]}
            for n in ids
        ]
        return make_shop(
            spark, uploaded_at, products=[{"id": 1}], orders=sales, order_items=sales
        )

    sale_dates = [None, "2025-01-01", "2025-01-02", "2025-02-01", "2025-03-01"]
    initial_batch = make_batch("2025-03-05", range(40), 1)
    corrections = make_batch("2025-03-06", range(30, 45), 2)
    archive = Archive(folder)
    archive.store(initial_batch)
    history = History(archive, archive.as_stored(corrections))
    dates_df = create_df(spark, "day string", [(day,) for day in sale_dates[:days]])
    dates_df = dates_df.select(to_date("day").alias("order_date"))
    full_refresh_df = daily.daily_sales(
        get_current_snapshot(initial_batch.union(corrections)), basis
    )
    with ScratchSpace(spark) as scratch:
        snapshot = get_current_snapshot_for_dates(
            history, dates_df, basis, "uploaded_at", scratch
        )
        incremental_df = daily.daily_sales(snapshot, basis)
        assert (
            rows(incremental_df)
            == rows(null_safe_semi_join(full_refresh_df, dates_df))
            != []
        )
        files = snapshot.orders.inputFiles() + snapshot.order_items.inputFiles()
        assert any(folder.path not in file for file in files) == copies_rows


def test_archive_lookup_with_large_id_set_returns_exact_matches(spark, folder):
    archive = Archive(folder)
    items = [{"id": n, "created_at": f"2025-0{1 + n % 3}-01"} for n in range(-4, 8)]
    archive.store(make_shop(spark, order_items=items))
    matched_df = archive.rows_with(ORDER_ITEMS, spark.range(0, 400_000, 2))
    assert rows(matched_df, "id") == [(0,), (2,), (4,), (6,)]


def get_file_row_counts(folder, pattern):
    return [pq.read_metadata(file).num_rows for file in Path(folder.path).glob(pattern)]


def test_index_sort_is_distributed_across_tasks(spark, folder):
    shop = make_shop(
        spark,
        order_items=[
            {"id": n, "order_id": n, "product_id": n % 2} for n in range(2000)
        ],
    )
    items_df = materialize(shop.order_items.repartition(8))
    with settings(spark, SMALL_TASKS_CONF | {"spark.sql.files.minPartitionNum": "8"}):
        Archive(folder).store(ShopTables(shop.products, shop.orders, items_df))
    row_counts = get_file_row_counts(folder, "index/*/*/*.parquet")
    assert sum(row_counts) == 4002 and max(row_counts) <= 400


def test_archive_sort_splits_skewed_month_and_order_across_tasks(spark, folder):
    items = [
        {"id": n, "order_id": min(n, 1000), "created_at": "2025-01-01"}
        for n in range(2000)
    ]
    with settings(spark, SMALL_TASKS_CONF):
        Archive(folder).store(make_shop(spark, order_items=items))
    row_counts = get_file_row_counts(folder, "order_items/*/*/*.parquet")
    assert sum(row_counts) == 2000 and max(row_counts) <= 400


def test_id_range_filter_stays_selective_with_outlier_id(spark):
    ids_df = spark.range(990_000, 1_000_000).union(spark.range(7, 8))
    assert spark.range(1_000_000).where(build_id_range_filter(ids_df)).count() == 10_001
    boundary_ids_df = create_df(spark, "id long", [(-(2**63),), (None,), (2**63 - 1,)])
    assert boundary_ids_df.where(build_id_range_filter(boundary_ids_df)).count() == 2


def test_product_version_join_uses_period_key_to_limit_fanout(spark):
    days = [(date(2024, 1, 1) + timedelta(n)).isoformat() for n in range(500)]
    products = [{"id": 1, "cost": n, "uploaded_at": day} for n, day in enumerate(days)]
    items = [
        {"product_id": 1, "sale_price": n, "created_at": day}
        for n, day in enumerate(days)
    ]
    shop = make_shop(spark, products=products, order_items=items)
    margins_df = category_margins(shop.order_items, shop.products)
    assert re.search(r"Join \[product_id#\w+, period#\w+\]", get_final_plan(margins_df))
    assert tuple(
        margins_df.agg(F.sum("item_rows"), F.max(F.abs("margin"))).first()
    ) == (500, 0)


def test_affected_dates_avoid_join_fanout_for_hot_product(spark):
    """Joining these orders directly to these product uploads would produce a billion rows."""
    start = "TIMESTAMP_NTZ '2024-01-01'"
    products_df = spark.range(10_000).selectExpr(
        f"{start} + id * INTERVAL 1 HOUR AS uploaded_at", "1L AS id"
    )
    sales_df = spark.range(100_000).selectExpr(
        "id", "id AS order_id", "1L AS product_id", f"{start} AS uploaded_at"
    )
    shop = ShopTables(
        products_df, sales_df.withColumn("created_at", col("uploaded_at")), sales_df
    )
    counts_df = find_affected_dates_by_batch(shop).groupBy("touched_orders").count()
    assert [tuple(row) for row in counts_df.collect()] == [(100_000, 10_000)]


def test_category_kpis_prune_unused_columns(spark, data_dir):
    plan = get_final_plan(daily.category_kpis(read_shop(spark, data_dir)))
    assert "struct<order_id:bigint,product_id:bigint,sale_price:decimal(18,2)>" in plan
    assert "struct<order_id:bigint,status:string,created_at:timestamp_ntz>" in plan
    assert "struct<id:bigint,category:string>" in plan


def test_column_profile_distributes_distinct_values_and_preaggregates_duplicates(spark):
    shop = make_shop(
        spark, order_items=[{"id": n, "status": "shipped"} for n in range(2000)]
    )
    with settings(spark, SMALL_TASKS_CONF):
        profile_df = column_profile(shop)
        shuffled_rows, num_partitions = max(collect_shuffle_metrics(profile_df))
    assert 2000 < shuffled_rows < 4000 and shuffled_rows / num_partitions <= 200
    counts = {
        row.column_name: (row.null_count, row.distinct_count)
        for row in profile_df.collect()
    }
    assert [counts[name] for name in ("id", "status", "user_id")] == [
        (0, 2000),
        (0, 1),
        (2000, 0),
    ]
