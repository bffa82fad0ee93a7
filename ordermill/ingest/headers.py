"""CSV header validation. Each file's status depends only on its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from ordermill.datasets import DATASETS
from ordermill.functions import paths
from ordermill.functions.csv_text import has_balanced_quotes, split_fields
from ordermill.operators.frames import prevent_inlining

# File validation statuses.
VALIDATED = "validated"
REJECTED = "rejected"
ERROR = "error"

LOAD_ERROR_MESSAGE = "the file could not be loaded"


def validate_headers(df: DataFrame) -> DataFrame:
    """Add ``header``, ``status``, ``error`` and ``target`` columns to file headers or chunks.

    A file is validated if its header has exactly its dataset's columns, in any order (case- and
    whitespace-sensitive). It is rejected on a mismatch, and an error if it has no readable header.
    ``target`` is its destination path in the raw or rejected zone; unreadable files are not moved.
    """
    header_record = col("header_record")
    path = col("path")
    status = col("status")
    error = (
        when(header_record.isNull(), LOAD_ERROR_MESSAGE)
        .when(header_record == "", "the file has no header")
        .when(~has_balanced_quotes(header_record), "a quote in the header never closes")
    )
    header = when(col("error").isNull(), split_fields(header_record))
    status_expr = (
        when(col("header").isNull(), ERROR)
        .when(sort_array("header") == _expected_columns(), VALIDATED)
        .otherwise(REJECTED)
    )
    target = when(
        status == VALIDATED, paths.change_zone(path, paths.STAGING, paths.RAW)
    ).when(status == REJECTED, paths.change_zone(path, paths.STAGING, paths.REJECTED))
    return (
        df.withColumn("error", error)
        .withColumn("header", prevent_inlining(header))
        .withColumn("status", status_expr)
        .withColumn("target", target)
        .drop("header_record")
    )


def build_validation_results(headers_with_status: DataFrame) -> DataFrame:
    """Return one result per header, with ``missing_columns`` and ``extra_columns`` if rejected.

    Duplicate column names are suffixed (``<name>.1`` for the second occurrence, ``<name>.2`` for
    the third) so that they are reported as extra columns.
    """
    sorted_names = col("names")
    group_starts = col("starts")
    group_starts_expr = array_compact(
        transform(
            sorted_names,
            lambda name, i: when(~name.eqNullSafe(get(sorted_names, i - 1)), i),
        )
    )

    def suffix_duplicate_names(start: Column, group_index: Column) -> Column:
        end = coalesce(get(group_starts, group_index + 1), size(sorted_names))
        return transform(
            array_repeat(sorted_names[start], end - start),
            lambda name, i: when(i == 0, name).otherwise(concat_ws(".", name, i)),
        )

    is_rejected = col("status") == REJECTED
    missing_columns = array_except(_expected_columns(), sorted_names)
    extra_columns = array_except(
        flatten(transform(group_starts, suffix_duplicate_names)), _expected_columns()
    )
    return (
        headers_with_status.withColumn("names", sort_array("header"))
        .withColumn("starts", group_starts_expr)
        .select(
            "path",
            "dataset",
            "uploaded_at",
            "size_bytes",
            "header",
            "status",
            "target",
            "error",
            when(is_rejected, missing_columns).alias("missing_columns"),
            when(is_rejected, sort_array(extra_columns)).alias("extra_columns"),
        )
    )


def _expected_columns() -> Column:
    """Return the sorted column names expected for the row's dataset."""
    return coalesce(
        *(
            when(col("dataset") == dataset.name, lit(sorted(dataset.columns)))
            for dataset in DATASETS
        )
    )
