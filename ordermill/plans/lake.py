"""Data lake layout: all job outputs under a single root folder."""

from __future__ import annotations

import json
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import ArrayType

from ordermill.datasets import INTEGER, TEXT, TIME, build_schema
from ordermill.functions import paths
from ordermill.history.zones import (
    ACCEPTED_FILE_KEY,
    Archive,
    Zone,
    verbatim_files_table,
)
from ordermill.ingest.headers import LOAD_ERROR_MESSAGE
from ordermill.ingest.records import quarantine_table
from ordermill.kpis.export import KpiExport
from ordermill.kpis.sales import Basis
from ordermill.kpis.store import CATEGORY_KPIS, ORDER_KPIS, KpiLayout, KpiTable
from ordermill.logs.audit import AuditLog
from ordermill.plans.pending import PendingFiles
from ordermill.sources.pieces import FILE_KEY
from ordermill.storage.folder import Folder
from ordermill.storage.table import Table

_RULES_FILE = "rules.json"
_VALIDATION_LEDGER_SCHEMA = build_schema(
    path=TEXT,
    dataset=TEXT,
    uploaded_at=TIME,
    size_bytes=INTEGER,
    status=TEXT,
    target=TEXT,
    record_count=INTEGER,
    missing_columns=ArrayType(TEXT),
    extra_columns=ArrayType(TEXT),
    error=TEXT,
)


class Corrections(StrEnum):
    """Controls when new rows for an id supersede its earlier rows instead of adding to them."""

    LATER_RUN = "run"
    LATER_UPLOAD = "upload"

    @property
    def version_column(self) -> str:
        return "run_no" if self is Corrections.LATER_RUN else "uploaded_at"


class Lake:
    """The zones, KPI tables and logs of one shop.

    Uploads are never moved or deleted. Their content is copied to the next zone and the ledgers
    track each file's progress, so an interrupted job cannot duplicate or lose a file.
    """

    def __init__(
        self,
        root: Folder,
        basis: Basis = Basis.ORDER,
        corrections: Corrections = Corrections.LATER_RUN,
    ):
        self.root = root
        self.spark = root.spark
        self.basis = basis
        self.corrections = corrections
        self.raw = Zone(root / paths.RAW, _VALIDATION_LEDGER_SCHEMA)
        self.quarantine = quarantine_table(root / paths.REJECTED / "lines")
        self.archive = Archive(root / paths.ARCHIVE)
        self.audit = AuditLog(root / "logs")
        self.export = KpiExport(root / "kpi")

    @classmethod
    def open(cls, root: Folder) -> Lake:
        """Open the lake at ``root`` with its stored KPI rules, or the defaults if there are none."""
        tables_dir = root / "tables"
        if not (tables_dir / _RULES_FILE).exists():
            return cls(root)
        rules = json.loads(tables_dir.read_text(_RULES_FILE))
        return cls(root, Basis(rules["basis"]), Corrections(rules["corrections"]))

    def fix_rules(self) -> None:
        """Persist the rules before the first KPI write, and raise if a later run's rules differ."""
        tables_dir = self.root / "tables"
        rules = {"basis": self.basis, "corrections": self.corrections}
        if not (tables_dir / _RULES_FILE).exists():
            tables_dir.publish_text(_RULES_FILE, json.dumps(rules))
        elif (stored_rules := json.loads(tables_dir.read_text(_RULES_FILE))) != rules:
            raise ValueError(
                f"The KPI tables in {tables_dir.path} follow other rules: {stored_rules}"
            )

    def kpi_table(self, layout: KpiLayout) -> KpiTable:
        return KpiTable(
            self.root / "tables" / layout.name, layout.keys, layout.schema(self.basis)
        )

    def stored_kpis(self) -> DataFrame:
        """Return the union of both KPI tables, filling missing columns with nulls."""
        category_kpis = self.kpi_table(CATEGORY_KPIS).read()
        order_kpis = self.kpi_table(ORDER_KPIS).read()
        return category_kpis.select(
            lit("category").alias("kpi_table"),
            "order_date",
            col("category").alias("row_key"),
            col("daily_revenue").alias("revenue"),
            "avg_order_value",
            col("avg_return_rate").alias("return_rate"),
        ).unionByName(
            order_kpis.withColumn("kpi_table", lit("order")).withColumnsRenamed(
                {"summary": "row_key", "total_revenue": "revenue"}
            ),
            allowMissingColumns=True,
        )

    @property
    def rejected_files(self) -> Table:
        """Verbatim copies of the files rejected by completed validation runs."""
        return verbatim_files_table(self.root / paths.REJECTED).at_step(
            self.raw.next_run
        )

    def settled_files(self) -> DataFrame:
        """Return the keys of processed uploads, excluding load failures so they are retried."""
        return (
            self.raw.ledger.read()
            .where(~col("error").eqNullSafe(LOAD_ERROR_MESSAGE))
            .select(FILE_KEY)
        )

    def pending(self) -> PendingFiles:
        """Return the valid files not yet archived. A transformation consumes all of them or none."""
        (last_archived_run,) = (
            self.archive.ledger.read().agg(F.max("judged_in")).first()
        )
        return PendingFiles(self.raw, first_run=(last_archived_run or 0) + 1)

    def locate(self, listing: DataFrame) -> DataFrame:
        """Return the zone, location and archived row count of each file in a staging listing."""
        ledger_entries = (
            self.raw.ledger.read()
            .where(col("target").isNotNull())
            .withColumnsRenamed({"target": "source_file", "run_no": "judged_in"})
            .join(self.archive.ledger.read(), [*ACCEPTED_FILE_KEY, "judged_in"], "left")
        )
        current_path = coalesce("destination", "source_file")
        return listing.join(ledger_entries, FILE_KEY, "left").select(
            "path",
            coalesce(substring_index(current_path, "/", 1), lit(paths.STAGING)).alias(
                "zone"
            ),
            coalesce(current_path, "path").alias("location"),
            coalesce("row_count", lit(0)).alias("history_rows"),
        )
