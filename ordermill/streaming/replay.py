"""Backfill a streaming job's tables from historical data before it goes live."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame

from ordermill.history.loads import DEFAULT_LOADS, build_upload_period_filters
from ordermill.session import run_concurrently
from ordermill.streaming.job import StreamJob


def replay(
    job: StreamJob,
    *tables: DataFrame,
    num_loads: int = DEFAULT_LOADS,
    arrival: Column | None = None,
) -> None:
    """Replay ``tables`` through the job's inbox folders as incremental loads in arrival order.

    The job is stopped after each load and resumed from its checkpoint for the next. Parquet files
    added to those folders later are read as part of the same streams.
    """
    spark = job.folder.spark
    inputs_by_path = {
        (job.folder / f"inbox/{i}").path: df for i, df in enumerate(tables)
    }
    for period_filter in build_upload_period_filters(tables, num_loads, arrival):
        run_concurrently(
            spark,
            (
                partial(df.where(period_filter).write.parquet, path, mode="append")
                for path, df in inputs_by_path.items()
            ),
        )
        streams = [
            spark.readStream.schema(df.schema).parquet(path)
            for path, df in inputs_by_path.items()
        ]
        job.writer(*streams).trigger(availableNow=True).start().awaitTermination()
