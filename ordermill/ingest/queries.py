"""Queries over a folder's uploads: CSV files in ``staging`` or a ``staged_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, substring_index

from ordermill.datasets import ORDER_ITEMS, PRODUCTS
from ordermill.ingest import diagnostics, files, records, summary
from ordermill.ingest.headers import (
    REJECTED,
    validate_headers,
    build_validation_results,
)
from ordermill.sources.staging import open_staging
from ordermill.storage.scratch import materialize, create_scratch_folder


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged CSV files with their size and upload time."""
    return files.build_file_inventory(open_staging(spark, data_dir).listing())


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were re-uploaded under a different path and would be double-counted."""
    return files.duplicate_uploads(open_staging(spark, data_dir).digests())


def csv_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's ``|``-delimited column names in header order, or null if unreadable."""
    return _load_validation_results(spark, data_dir).select(
        "path",
        "dataset",
        col("header").isNotNull().alias("readable"),
        array_size("header").alias("column_count"),
        array_join("header", "|").alias("column_names"),
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status (validated, rejected or error) without writing anything."""
    return _load_validation_results(spark, data_dir).select("path", "dataset", "status")


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination zone and path for each readable file."""
    zone = substring_index("target", "/", 1).alias("zone")
    routed_files = _load_validation_results(spark, data_dir).dropna(subset="target")
    return routed_files.select("path", "dataset", zone, "target")


def schema_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected file's missing and extra columns as ``|``-delimited strings."""
    rejected_files = _load_validation_results(spark, data_dir).where(
        col("status") == REJECTED
    )
    diff_columns = (
        array_join(name, "|").alias(name)
        for name in ("missing_columns", "extra_columns")
    )
    return rejected_files.select("path", "dataset", *diff_columns)


def csv_dataset_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all valid product files, each with its source path."""
    return records.parse_dataset_rows(
        _read_and_validate_files(spark, data_dir), PRODUCTS
    ).select("path", *PRODUCTS.columns)


def union_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all valid order item files by column name into one typed DataFrame."""
    return records.parse_dataset_rows(
        _read_and_validate_files(spark, data_dir), ORDER_ITEMS
    ).select(ORDER_ITEMS.columns)


def rejected_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines of rejected files in a quarantine table and return it."""
    quarantine = records.quarantine_table(create_scratch_folder(spark))
    quarantine.append(
        records.extract_rejected_lines(_read_and_validate_files(spark, data_dir))
    )
    return quarantine.read().drop("uploaded_at")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts per dataset and the overall result, also written as a JSON marker."""
    counts = materialize(summary.summarize(_load_validation_results(spark, data_dir)))
    summary.ValidationResult.of(counts).write(
        create_scratch_folder(spark) / "validation"
    )
    return counts


def workflow_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workflow outcome that each upload batch would have produced."""
    listing = open_staging(spark, data_dir).listing()
    return summary.compute_run_outcomes(
        listing, _read_and_validate_files(spark, data_dir)
    )


def csv_bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed records and unparseable values in files that passed header validation."""
    return diagnostics.find_bad_values(_read_and_validate_files(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each valid file from all of its values."""
    return diagnostics.infer_column_types(_read_and_validate_files(spark, data_dir))


def _load_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_validation_results(
        validate_headers(open_staging(spark, data_dir).headers())
    )


def _read_and_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_headers(open_staging(spark, data_dir).read_all())
