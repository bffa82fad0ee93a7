"""Fault injection for testing workflow recovery after a failure."""

from __future__ import annotations

from ordermill.ingest.summary import RunOutcome
from ordermill.kpis.store import ORDER_KPIS, KpiLayout, KpiTable
from ordermill.plans.lake import Lake
from ordermill.plans.workflow import run_workflow
from ordermill.sources.staging import Staging
from ordermill.storage.folder import Folder


def stop_between_kpi_writes(root: Folder, staging: Staging) -> None:
    """Run the workflow with a simulated crash that leaves only the category KPI table written.

    A run with nothing to transform exits normally before reaching the failure point.
    """
    try:
        outcome = run_workflow(_FaultInjectingLake(root), staging)
    except _SimulatedCrash:
        return
    if outcome is RunOutcome.TRANSFORMED:
        raise RuntimeError("The run finished although it should have been stopped")


class _SimulatedCrash(Exception):
    pass


class _FaultInjectingLake(Lake):
    def kpi_table(self, layout: KpiLayout) -> KpiTable:
        if layout is ORDER_KPIS:
            raise _SimulatedCrash
        return super().kpi_table(layout)
