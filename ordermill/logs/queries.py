"""Queries over the lines in a data folder's ``run_logs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.logs import analysis
from ordermill.sources.tables import read_run_logs


def run_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines as a typed event table."""
    return analysis.build_event_table(read_run_logs(spark, data_dir))


def run_log_file_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted file's archive state and the time from acceptance to archiving."""
    return analysis.trace_files(read_run_logs(spark, data_dir))


def run_log_rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of rejected files by missing or extra column."""
    return analysis.count_rejection_causes(read_run_logs(spark, data_dir))
