"""Diagnostics for issues that header validation misses: unparseable values and type drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, get, lit, posexplode, size, when
from pyspark.sql.types import DataType

from ordermill.datasets import DATASETS, INTEGER, MONEY, TIME
from ordermill.functions.values import parse_as, parse_text
from ordermill.ingest.records import records
from ordermill.operators.frames import explode_structs, make_struct

# Ordered from narrowest to widest: inference picks the first type that fits all values.
_TYPE_NAMES = {INTEGER: "integer", MONEY: "money", TIME: "time"}


def find_bad_values(chunks_with_status: DataFrame) -> DataFrame:
    """Return one row per record with the wrong field count and one per unparseable value."""
    column_name = col("column_name")
    value = col("value")
    field_count_diff = col("surplus_fields")
    is_unparseable = coalesce(
        *(
            when(_has_declared_type(data_type), parse_as(value, data_type).isNull())
            for data_type in _TYPE_NAMES
        )
    )
    field_count_error = when(field_count_diff < 0, "too_few_fields").when(
        field_count_diff > 0, "too_many_fields"
    )
    has_invalid_utf8 = ~col("utf8") & value.contains("\N{REPLACEMENT CHARACTER}")
    value_error = when(has_invalid_utf8, "not_utf8").when(
        value.isNotNull() & is_unparseable, "bad_value"
    )
    checked_cells = _cells(chunks_with_status).withColumns(
        {
            "record_problem": when(col("position") == 0, field_count_error),
            "value_problem": value_error,
        }
    )
    problems = explode_structs(
        [
            make_struct(
                column_name=column_name, problem=col("value_problem"), raw_value=value
            ),
            make_struct(
                column_name=None, problem=col("record_problem"), raw_value=None
            ),
        ]
    )
    return checked_cells.select("path", "record_no", problems).dropna(subset="problem")


def infer_column_types(chunks_with_status: DataFrame) -> DataFrame:
    """Infer each column's type per file, and flag columns with values that violate the schema."""
    value = col("value")
    column_stats = (
        _cells(chunks_with_status)
        .groupBy("path", "column_name")
        .agg(
            count(value).alias("value_count"),
            *(
                (count(parse_as(value, data_type)) == count(value)).alias(type_name)
                for data_type, type_name in _TYPE_NAMES.items()
            ),
        )
    )
    inferred_type = when(col("value_count") == 0, "empty")
    has_drift = lit(False)
    for data_type, type_name in _TYPE_NAMES.items():
        inferred_type = inferred_type.when(col(type_name), type_name)
        has_drift |= _has_declared_type(data_type) & ~col(type_name)
    return column_stats.select(
        "path",
        "column_name",
        "value_count",
        inferred_type.otherwise("text").alias("inferred_type"),
        has_drift.alias("drifted"),
    )


def _cells(chunks_with_status: DataFrame) -> DataFrame:
    """Explode each record into one row per header column. The header record yields null values."""
    field = get("fields", col("position"))
    return (
        records(chunks_with_status)
        .select("*", posexplode("header").alias("position", "column_name"))
        .select(
            "path",
            "record_no",
            "position",
            "utf8",
            "column_name",
            when(col("record_no") > 0, parse_text(field)).alias("value"),
            (size("fields") - size("header")).alias("surplus_fields"),
        )
    )


def _has_declared_type(data_type: DataType) -> Column:
    """Check if ``column_name`` has this type. A column name has the same type in every dataset."""
    fields = (field for dataset in DATASETS for field in dataset.schema)
    return col("column_name").isin(
        sorted({f.name for f in fields if f.dataType == data_type})
    )
