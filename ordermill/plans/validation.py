"""Validation job: route staged uploads to the raw and rejected zones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ordermill.datasets import ORDERS, ShopTables
from ordermill.history.zones import count_rows_per_file
from ordermill.ingest.headers import (
    ERROR,
    LOAD_ERROR_MESSAGE,
    REJECTED,
    VALIDATED,
    validate_headers,
    build_validation_results,
)
from ordermill.ingest.records import parse_accepted_files, extract_rejected_lines
from ordermill.ingest.summary import ValidationResult, summarize
from ordermill.logs.audit import VALIDATION, build_events, build_validation_events
from ordermill.plans.lake import Lake
from ordermill.plans.pending import PendingFiles
from ordermill.quality.integrity import build_integrity_report
from ordermill.session import run_concurrently
from ordermill.sources.pieces import FILE_KEY
from ordermill.sources.staging import Staging, StagingFolder
from ordermill.storage.scratch import ScratchSpace
from ordermill.storage.table import Table


def validate(lake: Lake, staging: Staging | None = None) -> ValidationResult:
    """Validate new and modified uploads, by default from the lake's staging folder.

    After all headers are checked, valid files are copied to the raw zone, where each supersedes any
    pending file with the same path, and invalid files to the rejected zone. Unreadable files are
    not copied and do not block the run. All pending items are then checked for referential
    integrity against all accepted parents, and the audit log and validation result are written.

    The ledger is committed last, so an interrupted run is safe to retry. Logging is at-least-once.
    """
    staging = staging or StagingFolder(lake.root)
    with ScratchSpace(lake.spark) as scratch:
        header_results = scratch.keep(
            build_validation_results(
                validate_headers(staging.headers(lake.settled_files()))
            )
        )
        accepted, copied_files = _route_files(lake, staging, header_results, scratch)
        entries = scratch.keep(
            _build_ledger_entries(header_results, copied_files, accepted)
        )
        result = _publish_results(
            lake, entries, lake.pending().joined_by(entries, accepted)
        )
        lake.raw.finish_run(entries)
    return result


def report_pending_orphans(lake: Lake, pending: ShopTables) -> DataFrame:
    """Build the integrity report for pending items, looking up archived orders via the index."""
    shop = replace(lake.archive.rows().union(pending), order_items=pending.order_items)
    if lake.archive.next_run == 1:
        return build_integrity_report(shop)
    archived_orders = lake.archive.rows_with(
        ORDERS, pending.order_items.select("order_id")
    )
    return build_integrity_report(
        shop, replace(shop, orders=archived_orders.unionByName(pending.orders))
    )


def _route_files(
    lake: Lake, staging: Staging, header_results: DataFrame, scratch: ScratchSpace
) -> tuple[ShopTables, DataFrame]:
    """Copy files to their zones and parse the copies. Return accepted rows and copied file keys."""
    run_no = lake.raw.next_run

    def copy_files(status: str, target_table: Table) -> DataFrame:
        chunks = staging.read(header_results.where(col("status") == status), scratch)
        return validate_headers(
            target_table.append(chunks.withColumn("judged_in", lit(run_no)))
        )

    def ingest_valid_files() -> tuple[DataFrame, ShopTables]:
        chunks = copy_files(VALIDATED, lake.raw.files)
        return chunks, lake.raw.begin_run(parse_accepted_files(chunks))

    def quarantine_files() -> DataFrame:
        chunks = copy_files(REJECTED, lake.rejected_files)
        lake.quarantine.at_step(run_no).append(extract_rejected_lines(chunks))
        return chunks

    (valid_chunks, accepted), rejected_chunks = run_concurrently(
        lake.spark, [ingest_valid_files, quarantine_files]
    )
    return accepted, valid_chunks.union(rejected_chunks).where(
        col("bytes_before") == 0
    ).select(FILE_KEY)


def _build_ledger_entries(
    header_results: DataFrame, copied_files: DataFrame, accepted: ShopTables
) -> DataFrame:
    counts = count_rows_per_file(accepted).withColumnRenamed("source_file", "target")
    copy_failed = col("target").isNotNull() & col("copied").isNull()
    error_values = {"status": ERROR, "error": LOAD_ERROR_MESSAGE, "target": None}
    record_count = when(col("status") == VALIDATED, coalesce("row_count", lit(0)))
    return (
        header_results.join(
            copied_files.withColumn("copied", lit(True)), FILE_KEY, "left"
        )
        .withColumns(
            {
                c: when(copy_failed, value).otherwise(col(c))
                for c, value in error_values.items()
            }
        )
        .join(counts, ["dataset", "target", "uploaded_at"], "left")
        .withColumn("record_count", record_count)
    )


def _publish_results(
    lake: Lake, entries: DataFrame, pending: PendingFiles
) -> ValidationResult:
    """Write the run's audit log and validation result."""
    summary = summarize(entries)

    def write_audit_log() -> None:
        orphan_report = report_pending_orphans(lake, pending.rows())
        replacements = pending.replacing().where(col("run_no") == lake.raw.next_run)
        replacement_events = build_events(
            replacements, "replaced", dataset=col("dataset"), file=col("path")
        )
        lake.audit.write(
            VALIDATION,
            [
                *build_validation_events(entries, summary, orphan_report),
                replacement_events,
            ],
        )

    result, _ = run_concurrently(
        lake.spark, [lambda: ValidationResult.of(summary), write_audit_log]
    )
    result.write(lake.root / VALIDATION)
    return result
