"""Validated files in the raw zone that are pending transformation."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit

from ordermill.datasets import ShopTables
from ordermill.history.zones import ACCEPTED_FILE_KEY, Batch, Zone
from ordermill.ingest.headers import VALIDATED

_ENTRY_COLUMNS = ["path", "dataset", "uploaded_at", "target", "record_count", "run_no"]


class PendingFiles:
    """The latest version of each file accepted into the raw zone from ``first_run`` onward."""

    def __init__(
        self,
        raw: Zone,
        first_run: int,
        entries: DataFrame | None = None,
        tables: ShopTables | None = None,
    ):
        self._raw, self._first_run = raw, first_run
        if entries is None:
            ledger = raw.ledger.read_since(first_run).where(col("run_no") >= first_run)
            entries = _filter_validated(ledger)
            tables = raw.rows(first_run)
        self._entries, self._rows = entries, tables

    def joined_by(self, entries: DataFrame, tables: ShopTables) -> PendingFiles:
        """Return the pending files plus the current validation run's uncommitted results."""
        new_entries = _filter_validated(
            entries.withColumn("run_no", lit(self._raw.next_run))
        )
        return PendingFiles(
            self._raw,
            self._first_run,
            self._entries.union(new_entries),
            self._rows.union(tables),
        )

    def is_empty(self) -> bool:
        return self._entries.isEmpty()

    def replacing(self) -> DataFrame:
        """Return the ledger entries of files that supersede an earlier version."""
        return self._versions.where(
            col("follows") if self._any_replaced else lit(False)
        )

    def rows(self) -> ShopTables:
        join_keys = [col("target").alias("source_file"), "run_no"]
        return ShopTables.build(
            lambda dataset: self._without_replaced(self._rows[dataset], *join_keys)
        )

    def batch(self) -> Batch:
        files = self._without_replaced(
            self._entries, "path", "run_no"
        ).withColumnsRenamed(
            {
                "target": "source_file",
                "record_count": "row_count",
                "run_no": "judged_in",
            }
        )
        chunks = self._raw.files.read_since(self._first_run)
        chunks = chunks.where(col("judged_in") >= self._first_run)
        return Batch(
            files.select(*ACCEPTED_FILE_KEY, "row_count", "judged_in"),
            self.rows(),
            self._without_replaced(chunks, "path", col("run_no").alias("judged_in")),
        )

    @cached_property
    def _versions(self) -> DataFrame:
        version_window = Window.partitionBy("path").orderBy("run_no", "uploaded_at")
        adjacent_runs = {"follows": lag("run_no"), "replaced": lead("run_no")}
        return self._entries.withColumns(
            {
                name: expr.over(version_window).isNotNull()
                for name, expr in adjacent_runs.items()
            }
        )

    @cached_property
    def _any_replaced(self) -> bool:
        return not self._versions.where(col("replaced")).isEmpty()

    def _without_replaced(self, df: DataFrame, *join_keys: Column | str) -> DataFrame:
        """Drop rows that belong to superseded file versions.

        ``join_keys`` are the ledger's file and run columns, aliased to match their names in ``df``.
        """
        if not self._any_replaced:
            return df
        superseded = self._versions.where(col("replaced")).select(
            "uploaded_at", *join_keys
        )
        return df.join(superseded, superseded.columns, "left_anti")


def _filter_validated(entries: DataFrame) -> DataFrame:
    return entries.where(col("status") == VALIDATED).select(_ENTRY_COLUMNS)
