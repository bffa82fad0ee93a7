"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.storage.folder import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = get_checkpoint_folder(spark) / f"ordermill-{uuid.uuid4().hex}"
    folder.create()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


class ScratchSpace:
    """A per-job scratch folder. Long-running jobs must use a ``with`` block to delete it early."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def keep(
        self, df: DataFrame, *partition_by: str, compression: str | None = None
    ) -> DataFrame:
        """Write ``df`` to Parquet and read it back, to truncate lineage and get size statistics."""
        path = (self._folder / uuid.uuid4().hex).path
        df.write.partitionBy(*partition_by).parquet(path, compression=compression)
        return self._folder.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` until the application exits, for results that callers evaluate lazily."""
    return ScratchSpace(df.sparkSession).keep(df)
