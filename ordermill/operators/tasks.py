"""Run Python on the executors for steps that open files, where each row is costly to process."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.storage.shipping import ship_package

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 512


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Fields missing from an output row are null."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + sum(
                len(v) for v in row.values() if isinstance(v, bytes)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores, since Spark sizes tasks by bytes, not by processing cost."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
