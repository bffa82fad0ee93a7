"""Transformation job: update both KPI tables from accepted rows, then archive those rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.datasets import ShopTables
from ordermill.history.changes import find_affected_dates
from ordermill.history.current import (
    History,
    get_current_snapshot_for_dates,
    get_current_snapshot,
)
from ordermill.history.zones import Batch
from ordermill.ingest.summary import RunOutcome
from ordermill.kpis.daily import daily_sales
from ordermill.kpis.sales import Basis
from ordermill.kpis.store import KPI_LAYOUTS, KpiLayout
from ordermill.logs.audit import (
    TRANSFORMATION,
    build_archive_events,
    build_events,
    note,
)
from ordermill.operators.frames import union_all
from ordermill.plans.lake import Corrections, Lake
from ordermill.session import run_concurrently
from ordermill.storage.scratch import ScratchSpace


def transform(lake: Lake, input_tables: ShopTables | None = None) -> RunOutcome:
    """Incrementally update both KPI tables from the files that are not yet archived.

    Input comes from the lake's raw zone, or from ``input_tables`` if it was validated elsewhere.
    Distinct counts and averages are not additive across batches, so every affected date is
    recomputed from the archive plus the new rows. Other dates are unchanged.

    Archiving is the last step, which makes retries idempotent: an interrupted run leaves its files
    pending and the next run writes the same KPIs. If any dataset has no rows at all, no KPIs are
    written, nothing is archived, and the files also stay pending.
    """
    with ScratchSpace(lake.spark) as scratch:
        batch = (
            lake.archive.pending(input_tables, scratch)
            if input_tables
            else lake.pending().batch()
        )
        if missing := lake.archive.missing_datasets(batch):
            error_event = note(
                lake.spark, "datasets_missing", "error", missing_datasets=missing
            )
            lake.audit.write(TRANSFORMATION, [error_event])
            return RunOutcome.NOT_READY
        if batch.files.isEmpty():
            lake.audit.write(TRANSFORMATION, [note(lake.spark, "up_to_date")])
            return RunOutcome.NO_FILES

        if refresh := KpiRefresh.for_batch(lake, batch, scratch):
            refresh.write(KPI_LAYOUTS)
        archived = lake.archive.stage(batch)
        lake.audit.write(
            TRANSFORMATION,
            [build_quarantine_events(lake), build_archive_events(archived)],
        )
        lake.archive.finish_run(archived)
        return RunOutcome.TRANSFORMED


def build_quarantine_events(lake: Lake) -> DataFrame:
    """Build a warning with the row count for each KPI table that has quarantined null-key rows."""
    null_key_rows = union_all(
        lake.kpi_table(layout).set_aside().select(lit(layout.name).alias("table"))
        for layout in KPI_LAYOUTS
    )
    counts = null_key_rows.groupBy("table").count()
    return build_events(
        counts, "set_aside", "warning", table=col("table"), row_count=col("count")
    )


@dataclass(frozen=True)
class KpiRefresh:
    """The dates to recompute and their complete sales fact data, shared by both KPI tables."""

    lake: Lake
    dates: DataFrame
    fact: DataFrame

    @classmethod
    def for_dates(
        cls, lake: Lake, history: History, dates: DataFrame, scratch: ScratchSpace
    ) -> KpiRefresh:
        version_column = lake.corrections.version_column
        snapshot = get_current_snapshot_for_dates(
            history, dates, lake.basis, version_column, scratch
        )
        return cls(lake, dates, scratch.keep(daily_sales(snapshot, lake.basis)))

    @classmethod
    def for_batch(
        cls, lake: Lake, batch: Batch, scratch: ScratchSpace
    ) -> KpiRefresh | None:
        """Build the refresh for the dates affected by ``batch``, or return None if none is needed."""
        new_tables = lake.archive.as_stored(batch.rows)
        if lake.archive.next_run > 1:
            version_column = lake.corrections.version_column
            dates = find_affected_dates(
                new_tables, lake.archive, lake.basis, version_column, scratch
            )
            if dates.isEmpty():
                return None
            return cls.for_dates(
                lake, History(lake.archive, new_tables), dates, scratch
            )

        # On the initial load the batch is the full history, so no archive lookup is needed.
        date_source = (
            new_tables.orders if lake.basis is Basis.ORDER else new_tables.order_items
        )
        snapshot = (
            new_tables
            if lake.corrections is Corrections.LATER_RUN
            else get_current_snapshot(new_tables)
        )
        dates = date_source.select("order_date").distinct()
        return cls(lake, dates, scratch.keep(daily_sales(snapshot, lake.basis)))

    def write(self, layouts: Sequence[KpiLayout]) -> None:
        """Upsert the KPIs for the refreshed dates and delete keys that no longer have any sales."""
        self.lake.fix_rules()
        run_concurrently(
            self.lake.spark, (partial(self._write_table, layout) for layout in layouts)
        )

    def _write_table(self, layout: KpiLayout) -> None:
        kpis = layout.rows(self.fact, self.lake.basis)
        self.lake.kpi_table(layout).replace_dates(self.dates, kpis)
