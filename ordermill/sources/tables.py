"""Readers for the tables in a data folder, each stored as ``<folder>/<table>.parquet``.

A data lake root is also a valid data folder: rows are read from its archive and log lines from its
``logs`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.datasets import (
    INTEGER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT,
    TIME,
    Dataset,
    ShopTables,
    build_schema,
)
from ordermill.functions.paths import ARCHIVE
from ordermill.history.zones import Archive
from ordermill.sources.logs import read_log_folder
from ordermill.storage.folder import Folder

STAGED_FILES = build_schema(path=TEXT, uploaded_at=TIME, content=TEXT)
RUN_LOGS = build_schema(log_path=TEXT, line_no=INTEGER, line_text=TEXT)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_accepted(spark, data_dir, PRODUCTS)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_accepted(spark, data_dir, ORDERS)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_accepted(spark, data_dir, ORDER_ITEMS)


def read_shop(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the accepted rows of all three datasets."""
    return ShopTables.build(lambda dataset: _read_accepted(spark, data_dir, dataset))


def read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of staged uploads, one complete file per row."""
    return _read_table(spark, data_dir, "staged_files", STAGED_FILES)


def read_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logs of previous runs, one line per row."""
    root = Folder(spark, data_dir)
    if should_read_from_lake(root, "logs", "run_logs"):
        return read_log_folder(root)
    return _read_table(spark, data_dir, "run_logs", RUN_LOGS)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read a table's Parquet folder as a streaming file source."""
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def should_read_from_lake(root: Folder, lake_folder: str, table: str) -> bool:
    """Return whether ``root`` lacks ``table`` but has the equivalent ``lake_folder``."""
    return not (root / f"{table}.parquet").exists() and (root / lake_folder).exists()


def _read_accepted(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    root = Folder(spark, data_dir)
    if should_read_from_lake(root, ARCHIVE, dataset.table):
        return (
            Archive(root / ARCHIVE)
            .rows()[dataset]
            .select(dataset.accepted_schema.fieldNames())
        )
    return _read_table(spark, data_dir, dataset.table, dataset.accepted_schema)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
