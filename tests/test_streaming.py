"""Check that streams lose no data when batches are split or a crash occurs between writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.datasets import ORDER_ITEMS, ORDERS
from ordermill.sources.tables import RUN_LOGS, read_products, stream_table
from ordermill.streaming import sql
from ordermill.streaming.orders import ItemsWithOrders, OrderStatuses, OrphanAlerts
from ordermill.streaming.sales import BrandLeaderboard, HourlyKpis
from ordermill.streaming.uploads import RejectionRates, ReplayFilter
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    crash_before_commit,
    rows,
)

SCHEMAS = {
    "order_items": ORDER_ITEMS.accepted_schema,
    "shop_orders": ORDERS.accepted_schema,
    "run_logs": RUN_LOGS,
}
ITEM_AND_ORDER_TABLES = ["order_items", "shop_orders"]


def deliver(source_dir, table_name, batch):
    folder = source_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, folder / f"{len(list(folder.iterdir()))}.parquet")


def run_available_now(job, source_dir, tables):
    streams = [
        stream_table(job.folder.spark, str(source_dir), name, SCHEMAS[name])
        for name in tables
    ]
    job.writer(*streams).trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize(
    ("job_class", "tables", "last_write", "expected"),
    [
        (HourlyKpis, ["order_items"], "hours", sql.STREAM_HOURLY_KPIS),
        (BrandLeaderboard, ["order_items"], "leaderboard", sql.STREAM_TOP_BRANDS),
        (ReplayFilter, ["order_items"], "items", sql.STREAM_REPLAY_FILTER),
        (OrderStatuses, ["shop_orders"], "statuses", sql.STREAM_ORDER_STATUS),
        (
            ItemsWithOrders,
            ITEM_AND_ORDER_TABLES,
            "matches",
            sql.STREAM_ITEMS_WITH_ORDERS,
        ),
        (OrphanAlerts, ITEM_AND_ORDER_TABLES, "arrivals", sql.STREAM_ORPHAN_ALERTS),
        (RejectionRates, ["run_logs"], "rates", sql.STREAM_REJECTION_RATES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_recovers_from_crash(
    spark, folder, tmp_path, awkward_dir, job_class, tables, last_write, expected
):
    static_dfs = (
        [read_products(spark, awkward_dir)] if job_class is BrandLeaderboard else []
    )
    job = job_class(folder / "job", *static_dfs)
    source_dir = tmp_path / "inbox"
    remaining_batches = {}
    for fraction, name in zip([0.7, 0.3], tables):
        full_table = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
        full_table = full_table.sort_by(
            "line_no" if name == "run_logs" else "uploaded_at"
        )
        split_index = int(len(full_table) * fraction)
        deliver(source_dir, name, full_table[:split_index])
        remaining_batches[name] = full_table[split_index:]
    run_available_now(job, source_dir, tables)

    for name, batch in remaining_batches.items():
        deliver(source_dir, name, batch)
    with crash_before_commit(last_write):
        run_available_now(job, source_dir, tables)
    run_available_now(job, source_dir, tables)
    if job_class is OrphanAlerts:
        job.finish()
    assert_matches_sql(job.result(), expected, awkward_dir)


def test_orphan_alerts_are_raised_as_deadlines_pass(folder, tmp_path):
    job = OrphanAlerts(folder / "job")
    source_dir = tmp_path / "inbox"

    def write_events(table_name, *events):
        records = [
            {"order_id": order_id, "uploaded_at": time} for order_id, time in events
        ]
        deliver(
            source_dir, table_name, create_arrow_table(SCHEMAS[table_name], records)
        )

    write_events("order_items", (1, "2025-01-01"), (2, "2025-01-01"), (3, "2025-01-05"))
    write_events("shop_orders", (9, "2025-01-03"))
    run_available_now(job, source_dir, ITEM_AND_ORDER_TABLES)
    assert job.result().isEmpty()

    write_events("shop_orders", (1, "2025-01-03"), (2, "2025-01-03T00:00:01"))
    run_available_now(job, source_dir, ITEM_AND_ORDER_TABLES)
    assert rows(job.result(), "order_id") == [(2,)]

    write_events("order_items", (4, "2024-12-30"))
    run_available_now(job, source_dir, ITEM_AND_ORDER_TABLES)
    assert rows(job.result(), "order_id") == [(2,), (4,)]

    for _ in range(2):
        job.finish()
        assert rows(job.result(), "order_id") == [(2,), (3,), (4,)]
