"""Queries that replay a data directory's tables through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.logs.parsing import parse_run_timestamp
from ordermill.plans.lake import Corrections, Lake
from ordermill.sources.staging import open_staging
from ordermill.sources.tables import (
    read_items,
    read_orders,
    read_products,
    read_run_logs,
)
from ordermill.storage.scratch import create_scratch_folder
from ordermill.streaming.orders import ItemsWithOrders, OrderStatuses, OrphanAlerts
from ordermill.streaming.replay import replay
from ordermill.streaming.sales import BrandLeaderboard, HourlyKpis
from ordermill.streaming.uploads import RejectionRates, ReplayFilter, UploadWorkflow


def upload_triggered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both KPI tables as staged files arrive, with later uploads correcting earlier ones."""
    lake = Lake(create_scratch_folder(spark), corrections=Corrections.LATER_UPLOAD)
    staging = open_staging(spark, data_dir)
    job = UploadWorkflow(lake, staging.only)
    replay(job, staging.arrivals())
    return job.result()


def stream_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's file failure rate over a seven-day sliding window."""
    job = RejectionRates(create_scratch_folder(spark))
    replay(
        job,
        read_run_logs(spark, data_dir),
        arrival=parse_run_timestamp(col("log_path")),
    )
    return job.result()


def stream_replay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate item rows that were sent more than once."""
    job = ReplayFilter(create_scratch_folder(spark))
    replay(job, read_items(spark, data_dir))
    return job.result()


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue, item counts and order counts using only the item stream."""
    job = HourlyKpis(create_scratch_folder(spark))
    replay(job, read_items(spark, data_dir))
    return job.result()


def stream_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue for each day."""
    job = BrandLeaderboard(create_scratch_folder(spark), read_products(spark, data_dir))
    replay(job, read_items(spark, data_dir))
    return job.result()


def stream_items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to their orders where the upload times are at most a week apart."""
    job = ItemsWithOrders(create_scratch_folder(spark))
    replay(job, read_items(spark, data_dir), read_orders(spark, data_dir))
    return job.result()


def stream_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose order was still missing two days after the item was uploaded."""
    job = OrphanAlerts(create_scratch_folder(spark))
    replay(job, read_items(spark, data_dir), read_orders(spark, data_dir))
    job.finish()
    return job.result()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous status of each order."""
    job = OrderStatuses(create_scratch_folder(spark))
    replay(job, read_orders(spark, data_dir))
    return job.result()
