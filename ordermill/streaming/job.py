"""Base classes for Structured Streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace


class StreamJob(ABC):
    """Base class for a streaming query that persists its output.

    Start it with ``job.writer(stream).trigger(...).start()``. A job restarted on the same folder
    resumes from its checkpoint with exactly-once semantics.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams. The caller sets the trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )


class MergingJob(StreamJob):
    """Base class for jobs that merge each micro-batch into stored tables.

    Spark reprocesses an interrupted micro-batch on restart, so ``_merge`` must be idempotent. It
    must access its tables through ``Table.at_step``, which makes a retry replace the first attempt.
    """

    @abstractmethod
    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None: ...

    def _merging(self, stream: DataFrame) -> DataStreamWriter:
        return self._checkpointed(stream).foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.folder.spark) as scratch:
            self._merge(batch_df, batch_id + 1, scratch)
