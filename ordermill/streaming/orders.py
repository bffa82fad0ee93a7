"""Streaming jobs for item-order joins, orphan item alerts and order status tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    get,
    lit,
    size,
    sort_array,
    struct,
    timestamp_add,
    to_date,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from ordermill.datasets import INTEGER, MONEY, TEXT, TIME, build_schema
from ordermill.functions.times import exact_seconds
from ordermill.operators.keys import build_lookup_table, build_id_range_filter
from ordermill.session import run_concurrently
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace
from ordermill.storage.table import Partitioning, Table
from ordermill.streaming.job import MergingJob

_ITEM_SIDE_SCHEMA = build_schema(
    order_id=INTEGER,
    order_item_id=INTEGER,
    product_id=INTEGER,
    sale_price=MONEY,
    item_uploaded_at=TIME,
)
_ORDER_SIDE_SCHEMA = build_schema(
    order_id=INTEGER,
    user_id=INTEGER,
    order_status=TEXT,
    order_created_at=TIME,
    order_uploaded_at=TIME,
)
_UPLOAD_DATE_FIELD = StructField("upload_date", DateType())
_ALERT_SCHEMA = build_schema(
    id=INTEGER, order_id=INTEGER, source_file=TEXT, uploaded_at=TIME, deadline=TIME
)
_STATUS_SCHEMA = build_schema(
    order_id=INTEGER,
    status=TEXT,
    previous_status=TEXT,
    status_since=TIME,
    status_changes=INTEGER,
)


class ItemsWithOrders(MergingJob):
    """Joins each item row to its order rows uploaded within ``max_gap`` before or after it.

    A stream-stream join would keep a whole order in one task's state and drop out-of-order rows.
    Instead, each micro-batch is joined to the other stream's stored rows with nearby upload dates.
    This is a batch join, so a skewed order can be split across tasks.
    """

    def __init__(self, folder: Folder, max_gap: timedelta = timedelta(days=7)):
        super().__init__(folder)
        self._max_gap = max_gap
        self._items = Table(
            folder / "items", StructType([*_ITEM_SIDE_SCHEMA, _UPLOAD_DATE_FIELD])
        )
        self._orders = Table(
            folder / "orders", StructType([*_ORDER_SIDE_SCHEMA, _UPLOAD_DATE_FIELD])
        )
        self._matches = Table(
            folder / "matches",
            StructType([*_ITEM_SIDE_SCHEMA, *_ORDER_SIDE_SCHEMA[1:]]),
        )

    def writer(self, items: DataFrame, orders: DataFrame) -> DataStreamWriter:
        upload_date = to_date("uploaded_at").alias(_UPLOAD_DATE_FIELD.name)
        items = items.select(
            "order_id",
            col("id").alias("order_item_id"),
            "product_id",
            "sale_price",
            col("uploaded_at").alias("item_uploaded_at"),
            upload_date,
        )
        orders = orders.select(
            "order_id",
            "user_id",
            col("status").alias("order_status"),
            col("created_at").alias("order_created_at"),
            col("uploaded_at").alias("order_uploaded_at"),
            upload_date,
        )
        return self._merging(items.unionByName(orders, allowMissingColumns=True))

    def result(self) -> DataFrame:
        return self._matches.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        items_table = self._items.at_step(step)
        orders_table = self._orders.at_step(step)
        new_items, new_orders = run_concurrently(
            self.folder.spark,
            [
                lambda: items_table.append(batch_df.dropna(subset="item_uploaded_at")),
                lambda: orders_table.append(
                    batch_df.dropna(subset="order_uploaded_at")
                ),
            ],
        )
        candidate_orders = self._around(orders_table.read(), new_items).unionByName(
            new_orders
        )
        joined = new_items.join(candidate_orders, "order_id").union(
            self._around(items_table.read(), new_orders).join(new_orders, "order_id")
        )
        gap_seconds = F.abs(
            exact_seconds(col("item_uploaded_at"), col("order_uploaded_at"))
        )
        self._matches.at_step(step).append(
            joined.where(gap_seconds <= int(self._max_gap.total_seconds()))
        )

    def _around(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Filter ``stored_df`` to upload dates that can match ``new_df``, enabling file skipping."""
        upload_date = col(_UPLOAD_DATE_FIELD.name)
        margin_days = self._max_gap.days + 1
        start = new_df.agg(F.min(upload_date) - margin_days).scalar()
        end = new_df.agg(F.max(upload_date) + margin_days).scalar()
        return stored_df.where(upload_date.between(start, end))


class OrphanAlerts(MergingJob):
    """Emits an alert for each item row whose order is still missing ``timeout`` after its upload.

    A deadline expires once the order stream's high-water mark passes it, so orders must arrive in
    upload order. The high-water mark and the pending items are persisted between micro-batches.
    """

    def __init__(self, folder: Folder, timeout: timedelta = timedelta(hours=48)):
        super().__init__(folder)
        self._patience = timeout
        self._alerts = Table(folder / "alerts", _ALERT_SCHEMA)
        self._waiting = Table(folder / "waiting", _ALERT_SCHEMA)
        self._arrivals = Table(
            folder / "arrivals", build_schema(order_id=INTEGER, arrived_at=TIME)
        )
        self._clock = Table(folder / "clock", build_schema(arrived_at=TIME))

    def writer(self, items: DataFrame, orders: DataFrame) -> DataStreamWriter:
        timeout_seconds = lit(int(self._patience.total_seconds()))
        items = items.withColumn(
            "deadline", timestamp_add("SECOND", timeout_seconds, "uploaded_at")
        )
        orders = orders.select("order_id", col("uploaded_at").alias("arrived_at"))
        combined = items.select(_ALERT_SCHEMA.fieldNames()).unionByName(
            orders, allowMissingColumns=True
        )
        return self._merging(combined)

    def finish(self) -> None:
        """Flush all pending items as alerts. Call this once both streams have ended."""
        step = self._arrivals.version + 1
        self._alerts.at_step(step).append(self._waiting.at_step(step).read())

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        pending_table = self._waiting.at_step(step)
        arrivals_table = self._arrivals.at_step(step)
        is_order = col("arrived_at").isNotNull()
        orders = batch_df.where(is_order).select("order_id", "arrived_at")
        items = pending_table.read().unionByName(
            batch_df.where(~is_order).drop("arrived_at")
        )

        arrivals = (
            arrivals_table.read()
            .where(build_id_range_filter(items.select("order_id")))
            .unionByName(orders)
        )
        first_arrivals = build_lookup_table(
            arrivals, ["order_id"], F.min("arrived_at").alias("arrived_at")
        )
        is_on_time = col("arrived_at") <= col("deadline")
        watermark_table = self._clock.at_step(step)
        max_arrival = F.max("arrived_at").alias("arrived_at")
        watermark_table.overwrite(
            watermark_table.read().union(orders.select("arrived_at")).agg(max_arrival)
        )
        is_overdue = col("deadline") < self._clock.read().agg(max_arrival).scalar()
        unmatched = scratch.keep(
            items.join(first_arrivals, "order_id", "left")
            .where(~is_on_time.eqNullSafe(True))
            .withColumn("overdue", is_overdue.eqNullSafe(True))
        )
        self._alerts.at_step(step).append(unmatched.where(col("overdue")))
        pending_table.overwrite(unmatched.where(~col("overdue")))
        arrivals_table.append(orders.dropna())


class OrderStatuses(MergingJob):
    """Tracks each order's current status, its start time, the previous status and the change count.

    Conflicting statuses within an upload resolve to the maximum. The state for an order is its
    set of distinct (upload time, status) pairs. Pairs are deduplicated before the shuffle, so state
    grows with the number of uploads that contain the order, not with their row count.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = Table(
            folder / "statuses", _STATUS_SCHEMA, Partitioning.monthly("status_since")
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        status_history = sort_array(collect_set(struct("uploaded_at", "status")))
        changes = col("changes")
        statuses = (
            orders.dropna(subset=["order_id", "status"])
            .groupBy("order_id")
            .agg(status_history.alias("sightings"))
            # Keep each upload's last (maximum) status, then drop consecutive duplicate statuses.
            .withColumn(
                "uploads", _filter_changed_entries(col("sightings"), "uploaded_at", +1)
            )
            .withColumn(
                "changes", _filter_changed_entries(col("uploads"), "status", -1)
            )
            .select(
                "order_id",
                element_at(changes, -1)["status"].alias("status"),
                try_element_at(changes, lit(-2))["status"].alias("previous_status"),
                element_at(changes, -1)["uploaded_at"].alias("status_since"),
                (size(changes) - 1).cast("long").alias("status_changes"),
            )
        )
        return self._merging(statuses).outputMode("update")

    def result(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        updates = scratch.keep(batch_df)
        order_ids = updates.select("order_id")
        self._table.at_step(step).replace(
            order_ids, updates, within=build_id_range_filter(order_ids)
        )


def _filter_changed_entries(entries: Column, field: str, offset: int) -> Column:
    """Keep entries whose ``field`` differs from the one ``offset`` away (null if out of bounds)."""
    return F.filter(
        entries,
        lambda entry, i: ~entry[field].eqNullSafe(get(entries, i + offset)[field]),
    )
