"""End-to-end workflow: validation followed by transformation."""

from __future__ import annotations

from ordermill.ingest.summary import RunOutcome
from ordermill.plans.lake import Lake
from ordermill.plans.transformation import transform
from ordermill.plans.validation import validate
from ordermill.sources.staging import Staging, StagingFolder


def run_workflow(lake: Lake, staging: Staging | None = None) -> RunOutcome:
    """Validate new uploads, by default from the lake's staging folder, and update the KPI tables.

    The lake's ledgers track all progress, so this also resumes an interrupted run: files that an
    earlier run accepted but did not archive are transformed even if there are no new uploads.
    """
    validation_result = validate(lake, staging)
    if validation_result.has_valid_files or not lake.pending().is_empty():
        outcome = transform(lake)
        if validation_result.has_valid_files or outcome is RunOutcome.TRANSFORMED:
            return outcome
    return (
        RunOutcome.NO_VALID_FILES
        if validation_result.validated
        else RunOutcome.NO_FILES
    )


def has_work(lake: Lake) -> bool:
    """Return whether there are new staged files or pending files that are ready to transform."""
    if not StagingFolder(lake.root).headers(lake.settled_files()).isEmpty():
        return True
    pending = lake.pending()
    return not pending.is_empty() and not lake.archive.missing_datasets(pending.batch())
