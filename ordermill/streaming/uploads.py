"""Streaming jobs for uploads: workflow triggering, row deduplication and file failure rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType

from ordermill.datasets import INTEGER, ORDER_ITEMS, TEXT, build_schema
from ordermill.logs.analysis import rejection_rates
from ordermill.operators.keys import filter_by_ids
from ordermill.plans.lake import Lake
from ordermill.plans.workflow import has_work, run_workflow
from ordermill.sources.staging import Staging, StagingTable
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace, create_scratch_folder
from ordermill.storage.table import Partitioning, Table
from ordermill.streaming.job import MergingJob, StreamJob

_REJECTION_RATE_SCHEMA = build_schema(
    window_start=DateType(),
    dataset=TEXT,
    validated_files=INTEGER,
    rejected_files=INTEGER,
    error_files=INTEGER,
    failure_rate=DoubleType(),
)


class UploadWorkflow(StreamJob):
    """Runs the workflow for every micro-batch that contains uploads.

    The lake's ledgers track each file, so a micro-batch retried after a restart only completes
    unfinished work. When corrections are resolved by upload time, the output does not depend on
    how files are grouped into micro-batches.
    """

    def __init__(
        self, lake: Lake, staging_factory: Callable[[DataFrame], Staging] = StagingTable
    ):
        super().__init__(lake.root / "stream")
        self._lake = lake
        self._staging_of = staging_factory

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream of ``staging_factory`` input rows (whole files by default)."""
        return self._checkpointed(uploads).foreachBatch(self._on_rows)

    def folder_writer(self) -> DataStreamWriter:
        """Build a writer that polls the lake's staging folder for files.

        The rate source only acts as a timer. Each trigger lists the folder directly, because Spark's
        file source would miss empty and overwritten files and names that start with ``_`` or ``.``.
        """
        rate_stream = self._lake.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        # The lake's ledgers track all progress, so each run can start from a new checkpoint.
        checkpoint_path = create_scratch_folder(self._lake.spark).path
        return rate_stream.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).foreachBatch(self._on_tick)

    def result(self) -> DataFrame:
        return self._lake.stored_kpis()

    def _on_rows(self, uploads: DataFrame, batch_id: int) -> None:
        run_workflow(self._lake, self._staging_of(uploads))

    def _on_tick(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_work(self._lake):
            run_workflow(self._lake)


class ReplayFilter(MergingJob):
    """Deduplicates item rows, however late a duplicate arrives. Corrected rows are kept.

    The output table doubles as the deduplication state. Duplicates share a creation month and id,
    so each micro-batch is compared only with stored rows that have the same months and ids.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        partitioning = Partitioning.monthly("created_at")
        self._table = Table(folder / "items", ORDER_ITEMS.schema, partitioning)

    def writer(self, items: DataFrame) -> DataStreamWriter:
        return self._merging(items.select(ORDER_ITEMS.columns))

    def result(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        table = self._table.at_step(step)
        stored_df = table.read(table.partitions_of(batch_df))
        id_matches = filter_by_ids(stored_df, batch_df.select("id"))
        candidates = id_matches.unionByName(stored_df.where(col("id").isNull()))
        table.append(
            batch_df.withColumn("is_stored", lit(False))
            .unionByName(candidates.withColumn("is_stored", lit(True)))
            .groupBy(ORDER_ITEMS.columns)
            .agg(bool_or("is_stored").alias("is_stored"))
            .where(~col("is_stored"))
        )


class RejectionRates(MergingJob):
    """Computes each dataset's file failure rate over a seven-day sliding window of log lines."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = Table(
            folder / "rates",
            _REJECTION_RATE_SCHEMA,
            Partitioning.monthly("window_start"),
        )

    def writer(self, log_lines: DataFrame) -> DataStreamWriter:
        return self._merging(rejection_rates(log_lines)).outputMode("update")

    def result(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        updates = scratch.keep(batch_df)
        self._table.at_step(step).replace(
            updates.select("window_start", "dataset"), updates
        )
