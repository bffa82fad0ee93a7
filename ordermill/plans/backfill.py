"""Backfill job: recompute KPIs for a range of order dates from historical data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql.functions import col, date_add, lit

from ordermill.datasets import ShopTables
from ordermill.history.current import History
from ordermill.kpis.store import KPI_LAYOUTS, KpiLayout
from ordermill.logs.audit import TRANSFORMATION, note
from ordermill.plans.lake import Lake
from ordermill.plans.transformation import KpiRefresh, build_quarantine_events
from ordermill.storage.scratch import ScratchSpace


def backfill(
    lake: Lake,
    start_date: date,
    end_date: date,
    history: ShopTables | None = None,
    layouts: Sequence[KpiLayout] = KPI_LAYOUTS,
) -> None:
    """Overwrite the KPIs from ``start_date`` to ``end_date`` inclusive, leaving other dates unchanged.

    KPIs are computed from ``history`` if provided, otherwise from the lake's archive. Keys in the
    range that no longer have any sales are deleted.
    """
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty")
    source = (
        History(recent=lake.archive.as_stored(history))
        if history
        else History(lake.archive)
    )
    dates = lake.spark.range((end_date - start_date).days + 1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("order_date")
    )
    with ScratchSpace(lake.spark) as scratch:
        KpiRefresh.for_dates(lake, source, dates, scratch).write(layouts)
    events = [note(lake.spark, "backfilled", table=layout.name) for layout in layouts]
    lake.audit.write(TRANSFORMATION, [*events, build_quarantine_events(lake)])
