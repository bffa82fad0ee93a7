"""Operational reports over the logs of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    struct,
    to_date,
    when,
    window,
)

from ordermill.functions.paths import RAW
from ordermill.functions.times import month_start, whole_seconds
from ordermill.ingest.headers import ERROR, REJECTED, VALIDATED
from ordermill.logs.parsing import parse_events
from ordermill.operators.frames import explode_structs, make_struct


def build_event_table(lines: DataFrame) -> DataFrame:
    """Deduplicate the log lines and parse each into a typed event."""
    return parse_events(lines.distinct()).select(
        "log_path",
        "line_no",
        "stage",
        "run_ts",
        "kind",
        "dataset",
        coalesce("file", "source").alias("file"),
        coalesce("target", "destination").alias("target"),
        "reference",
        "invalid_count",
        "attempt",
    )


def trace_files(lines: DataFrame) -> DataFrame:
    """Return the state of each accepted file: archived, replaced by a new upload, or pending."""
    accepted_path = when(col("target").startswith(f"{RAW}/"), col("target"))
    archived_path = when(col("destination").isNotNull(), col("source"))
    transitions = explode_structs(
        [
            make_struct(raw_path=accepted_path, archiving=False),
            make_struct(raw_path=archived_path, archiving=True),
        ]
    )
    timeline = parse_events(lines).select("run_ts", transitions).dropna().distinct()
    # A path has at most two transitions per run. Within a run, acceptance precedes archiving.
    path_window = Window.partitionBy("raw_path").orderBy("run_ts", "archiving")
    is_archived = col("next.archiving")
    archived_at = when(is_archived, col("next.run_ts"))
    state = (
        when(is_archived, "archived")
        .when(~is_archived, "replaced")
        .otherwise("pending")
    )
    return (
        timeline.withColumn(
            "next", lead(struct("run_ts", "archiving")).over(path_window)
        )
        .where(~col("archiving"))
        .select(
            "raw_path",
            col("run_ts").alias("accepted_at"),
            archived_at.alias("archived_at"),
            whole_seconds(col("run_ts"), archived_at).alias("wait_seconds"),
            state.alias("state"),
        )
    )


def count_rejection_causes(lines: DataFrame) -> DataFrame:
    """Count rejected files by month, dataset and missing or extra column."""
    causes = explode_structs(
        make_struct(cause=cause, names=col(f"{cause}_columns"))
        for cause in ("missing", "extra")
    )
    return (
        parse_events(lines)
        .where(col("status") == REJECTED)
        .dropna(subset=["run_ts", "dataset", "file"])
        .select("run_ts", "dataset", "file", causes)
        .withColumn("column_name", explode("names"))
        .groupBy(
            month_start("run_ts").alias("log_month"), "dataset", "cause", "column_name"
        )
        .agg(count_distinct("file").alias("files"), F.max("run_ts").alias("last_seen"))
    )


def rejection_rates(lines: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute file counts by validation status and the failure rate per dataset and window.

    Sliding windows span ``window_days`` and start every midnight. On a stream this is a stateful
    aggregation with one small row of state per day and dataset.
    """
    status = col("status")
    statuses = (VALIDATED, REJECTED, ERROR)
    counts = (
        parse_events(lines)
        .where(status.isin(*statuses))
        .dropna(subset=["run_ts", "dataset"])
        .groupBy(window("run_ts", f"{window_days} days", "1 day"), "dataset")
        .agg(
            *(count_if(status == name).alias(f"{name}_files") for name in statuses),
            (count_if(status != VALIDATED) / count("*")).alias("failure_rate"),
        )
    )
    return counts.select(
        to_date("window.start").alias("window_start"), *counts.columns[1:]
    )
