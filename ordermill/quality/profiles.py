"""Duplicate key detection and column profiling for all three datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType

from ordermill.datasets import (
    DATASETS,
    INTEGER,
    MONEY,
    TEXT,
    TIME,
    Dataset,
    ShopTables,
    build_schema,
)
from ordermill.functions.times import month_start
from ordermill.operators.frames import union_all
from ordermill.operators.keys import build_lookup_table
from ordermill.operators.sizing import repartition_by_hash

# Use one value column per data type to avoid casting every value to a string.
_VALUE_COLUMN_TYPES = {"integer": INTEGER, "money": MONEY, "time": TIME, "text": TEXT}
_CELL_FIELDS = {"upload_month": DateType(), "column_name": TEXT, **_VALUE_COLUMN_TYPES}


def find_duplicate_keys(shop: ShopTables) -> DataFrame:
    """Return the ids that appear in multiple rows and therefore inflate KPIs.

    ``version_count`` distinguishes corrections from exact duplicates. ``conflict_in_latest`` flags
    ids with conflicting rows in their latest upload, which last-write-wins cannot resolve.
    """
    return union_all(
        _find_dataset_duplicate_keys(shop[dataset], dataset) for dataset in DATASETS
    )


def column_profile(shop: ShopTables) -> DataFrame:
    """Return row, null and exact distinct counts for each source column, per upload month."""
    return union_all(_profile_columns(shop[dataset], dataset) for dataset in DATASETS)


def _find_dataset_duplicate_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    df = df.withColumnRenamed(dataset.id_column, "id")
    # Duplicate ids are rare, so find them from the id column alone before comparing full rows.
    duplicate_ids = build_lookup_table(df, ["id"], count("*").alias("rows")).where(
        col("rows") > 1
    )
    data_columns = ["id", *dataset.columns[1:]]
    is_first_upload = col("uploaded_at") == F.min("uploaded_at").over(
        Window.partitionBy(data_columns)
    )
    batch_stats = (
        df.join(duplicate_ids, "id", "left_semi")
        .groupBy(*data_columns, "uploaded_at")
        .count()
        .withColumn("is_new", is_first_upload)
        .groupBy("id", "uploaded_at")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("versions"),
            count_if("is_new").alias("new_versions"),
        )
    )
    return batch_stats.groupBy(lit(dataset.name).alias("dataset"), "id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("batch_count"),
        F.sum("new_versions").alias("version_count"),
        (max_by("versions", "uploaded_at") > 1).alias("conflict_in_latest"),
    )


def _profile_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    value_counts = repartition_by_hash(
        _count_values_per_batch(df, dataset),
        df.count() * len(dataset.columns),
        *_CELL_FIELDS,
    )
    is_null = coalesce(
        *(when(col(name).isNotNull(), 1) for name in _VALUE_COLUMN_TYPES)
    ).isNull()
    return (
        value_counts.groupBy(*_CELL_FIELDS)
        .agg(F.sum("count").alias("count"))
        .groupBy(lit(dataset.name).alias("dataset"), "upload_month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def _count_values_per_batch(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows by month, column and value within each Arrow batch of ``df``.

    This pre-aggregates frequent values before the shuffle. Spark's own partial aggregation would do
    the same, but would hold every distinct value of every column in an input partition at once.
    """
    schema = build_schema(**_CELL_FIELDS, count=INTEGER)
    arrow_schema = to_arrow_schema(schema)
    value_column_by_type = {
        data_type: name for name, data_type in _VALUE_COLUMN_TYPES.items()
    }
    value_columns = {
        field.name: value_column_by_type[field.dataType] for field in dataset.schema
    }

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for name, value_column in value_columns.items():
                groups = table.group_by(["upload_month", name], use_threads=False)
                counts = groups.aggregate([([], "count_all")])
                columns = {
                    field.name: pa.nulls(len(counts), field.type)
                    for field in arrow_schema
                } | {
                    "upload_month": counts["upload_month"],
                    "column_name": pa.repeat(name, len(counts)),
                    value_column: counts[name],
                    "count": counts["count_all"],
                }
                yield from pa.table(columns, arrow_schema).to_batches()

    with_upload_month = df.select(
        month_start("uploaded_at").alias("upload_month"), *dataset.columns
    )
    return with_upload_month.mapInArrow(count_values, schema)
