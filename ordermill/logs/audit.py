"""Build a run's audit events as DataFrames and store them as JSON Lines files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import ArrayType

from ordermill.datasets import INTEGER, TEXT, build_schema
from ordermill.ingest.headers import VALIDATED
from ordermill.operators.frames import union_all
from ordermill.storage.folder import Folder

VALIDATION = "validation"
TRANSFORMATION = "transformation"
# A stage's logs are named logs/<stage>/<prefix>_<timestamp>.json.
LOG_PREFIXES = {VALIDATION: "validate", TRANSFORMATION: "transform"}
_TIMESTAMP_FORMAT = "%Y-%m-%dT%H-%M-%SZ"

# All possible event fields. Null fields are omitted from the JSON output.
EVENT_SCHEMA = build_schema(
    event=TEXT,
    level=TEXT,
    dataset=TEXT,
    file=TEXT,
    status=TEXT,
    missing_columns=ArrayType(TEXT),
    extra_columns=ArrayType(TEXT),
    error=TEXT,
    reference=TEXT,
    invalid_count=INTEGER,
    source=TEXT,
    target=TEXT,
    destination=TEXT,
    missing_datasets=ArrayType(TEXT),
    table=TEXT,
    row_count=INTEGER,
)


class AuditLog:
    """An append-only audit trail with one log per run and stage."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def write(self, stage: str, events: Iterable[DataFrame]) -> None:
        """Write events to a folder of JSON Lines part files named with the current UTC time."""
        name = f"{LOG_PREFIXES[stage]}_{datetime.now(UTC):{_TIMESTAMP_FORMAT}}.json"
        events_df = union_all(df.to(EVENT_SCHEMA) for df in events).hint("rebalance")
        events_df.write.json(
            (self._folder / stage / name).path, mode="append", ignoreNullFields=True
        )

    def read(self, stage: str) -> DataFrame:
        """Read the events from all runs of a stage."""
        path = (self._folder / stage).path
        return self._folder.spark.read.json(
            path, EVENT_SCHEMA, recursiveFileLookup=True
        )


def build_events(
    df: DataFrame, event: object, level: object = "info", **fields: object
) -> DataFrame:
    """Build one event per row. Each field value is a column of ``df`` or a literal."""
    values = {"event": event, "level": level, **fields}
    return df.select(*(lit(value).alias(name) for name, value in values.items()))


def note(
    spark: SparkSession, event: str, level: str = "info", **fields: object
) -> DataFrame:
    """Build a single run-level event."""
    return build_events(spark.range(1, numPartitions=1), event, level, **fields)


def build_validation_events(
    files: DataFrame, summary: DataFrame, orphans: DataFrame
) -> list[DataFrame]:
    """Build events for validation results, file moves, datasets with no files and orphan counts."""
    status = col("status")
    dataset = col("dataset")
    path = col("path")
    reasons = {
        name: col(name) for name in ("missing_columns", "extra_columns", "error")
    }
    level = when(status == VALIDATED, "info").otherwise("error")
    moved_files = files.dropna(subset="target")
    missing_datasets = summary.where(col("no_files_found"))
    return [
        build_events(
            files, status, level, dataset=dataset, file=path, status=status, **reasons
        ),
        build_events(
            moved_files,
            "moved",
            dataset=dataset,
            file=path,
            source=path,
            target=col("target"),
        ),
        build_events(
            missing_datasets, "no_files_found", dataset=dataset, status="no_files_found"
        ),
        build_events(
            orphans, status, "error", **{name: col(name) for name in orphans.columns}
        ),
    ]


def build_archive_events(ledger_entries: DataFrame) -> DataFrame:
    fields = {name: col(name) for name in ("dataset", "destination")}
    return build_events(ledger_entries, "archived", source=col("source_file"), **fields)
