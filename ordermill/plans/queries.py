"""Queries that run the jobs on a data folder using a temporary lake and return the stored output.

Use these as a dry run before running a job against a real lake.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from ordermill.datasets import DATASETS
from ordermill.functions.times import timestamp_literal
from ordermill.history.current import get_current_snapshot
from ordermill.history.loads import DEFAULT_LOADS, build_upload_period_filters
from ordermill.kpis.daily import category_sales
from ordermill.kpis.sales import Basis
from ordermill.kpis.store import CATEGORY_KPIS
from ordermill.logs.audit import VALIDATION
from ordermill.plans.backfill import backfill
from ordermill.plans.drill import stop_between_kpi_writes
from ordermill.plans.lake import Corrections, Lake
from ordermill.plans.restore import restore
from ordermill.plans.transformation import transform
from ordermill.plans.validation import validate
from ordermill.plans.workflow import run_workflow
from ordermill.sources.staging import open_staging
from ordermill.sources.tables import read_shop
from ordermill.storage.scratch import create_scratch_folder

STALE_SINCE = date(2025, 1, 1)
BACKFILL_RANGE = (date(2024, 12, 25), date(2025, 3, 31))


def staging_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files and return each file's status, target path and record count."""
    lake = Lake(create_scratch_folder(spark))
    validate(lake, open_staging(spark, data_dir))
    return lake.raw.ledger.read().select(
        "path", "dataset", "status", "target", "record_count"
    )


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files and return the events read back from the JSON Lines audit log."""
    lake = Lake(create_scratch_folder(spark))
    validate(lake, open_staging(spark, data_dir))
    return lake.audit.read(VALIDATION).select(
        "event", "dataset", "file", "reference", "level", "target", "invalid_count"
    )


def kpi_transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the accepted rows as one batch and return both stored KPI tables."""
    lake = Lake(create_scratch_folder(spark))
    transform(lake, read_shop(spark, data_dir))
    return lake.stored_kpis()


def item_basis_transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both KPI tables by each item's own date, status and customer, with rounded rates."""
    lake = Lake(create_scratch_folder(spark), Basis.ITEM)
    transform(lake, read_shop(spark, data_dir))
    return lake.stored_kpis()


def staged_files_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow end to end on the staged files and return both stored KPI tables."""
    lake = Lake(create_scratch_folder(spark))
    run_workflow(lake, open_staging(spark, data_dir))
    return lake.stored_kpis()


def workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between KPI writes, rerun the workflow, and return each file's location."""
    root = create_scratch_folder(spark)
    staging = open_staging(spark, data_dir)
    stop_between_kpi_writes(root, staging)
    reopened_lake = Lake.open(root)
    run_workflow(reopened_lake, staging)
    return reopened_lake.locate(staging.listing())


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow, then restore and checksum every stored file using only the lake."""
    root = create_scratch_folder(spark)
    run_workflow(Lake(root), open_staging(spark, data_dir))
    return restore(Lake.open(root), create_scratch_folder(spark))


def incremental_kpis(
    spark: SparkSession, data_dir: str, num_loads: int = DEFAULT_LOADS
) -> DataFrame:
    """Transform the accepted rows incrementally, with later uploads superseding earlier ones."""
    shop = read_shop(spark, data_dir)
    lake = Lake(create_scratch_folder(spark), corrections=Corrections.LATER_UPLOAD)
    cumulative_filter = lit(False)
    for period_filter in build_upload_period_filters(
        [shop[dataset] for dataset in DATASETS], num_loads
    ):
        cumulative_filter |= period_filter
        transform(lake, shop.where(cumulative_filter))
    return lake.stored_kpis()


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = BACKFILL_RANGE,
    stale_since: date = STALE_SINCE,
) -> DataFrame:
    """Build a category KPI table from uploads before ``stale_since``, then backfill a date range."""
    shop = read_shop(spark, data_dir)
    lake = Lake(create_scratch_folder(spark), corrections=Corrections.LATER_UPLOAD)
    table = lake.kpi_table(CATEGORY_KPIS)
    stale_snapshot = get_current_snapshot(
        shop.where(col("uploaded_at") < timestamp_literal(stale_since))
    )
    table.upsert(CATEGORY_KPIS.rows(category_sales(stale_snapshot)))
    backfill(lake, *date_range, history=shop, layouts=[CATEGORY_KPIS])
    return table.read().withColumn(
        "backfilled", to_date("order_date").between(*date_range)
    )
