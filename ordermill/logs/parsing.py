"""Parse mixed-schema and possibly malformed log lines into a typed event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    split_part,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from ordermill.datasets import TIME
from ordermill.logs.audit import LOG_PREFIXES
from ordermill.operators.frames import prevent_inlining

_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\dT\d\d)-(\d\d)-(\d\d)Z"
_STAGE_PATTERN = "|".join(f"{stage}/{prefix}" for stage, prefix in LOG_PREFIXES.items())
_LOG_PATH_PATTERN = rf"\Alogs/(?:{_STAGE_PATTERN})_{_TIMESTAMP_PATTERN}\.json\z"

_TEXT_FIELDS = (
    "status",
    "dataset",
    "file",
    "source",
    "target",
    "destination",
    "reference",
)
_INTEGER_FIELDS = ("invalid_count", "attempt")
_LIST_FIELDS = ("missing_columns", "extra_columns")


def parse_run_timestamp(log_path: Column) -> Column:
    """Extract the run timestamp from a log path, or null if the path or timestamp is invalid."""
    timestamp = regexp_replace(log_path, _LOG_PATH_PATTERN, "$1:$2:$3")
    return when(log_path.rlike(_LOG_PATH_PATTERN), timestamp.try_cast(TIME))


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into an event with its stage, run timestamp and typed fields.

    Fields that are missing or have the wrong JSON type are null. A line that is not exactly one
    JSON object gets the kind ``malformed`` and no fields. Duplicate keys keep the last value.
    Streaming DataFrames are supported.
    """
    # Spark's variant parser reads this setting from the session config; it has no per-call option.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = lines.where(col("line_text") != "").select(
        "log_path",
        "line_no",
        parse_run_timestamp(col("log_path")).alias("run_ts"),
        prevent_inlining(_parse_json_object(col("line_text"))).alias("fields"),
    )
    kind = (
        when(col("fields").isNull(), "malformed")
        .when(col("status").isNotNull(), col("status"))
        .when(_has_field("target"), "moved")
        .when(_has_field("destination"), "archived")
        .when(_has_field("missing_datasets"), "datasets_missing")
        .otherwise("note")
    )
    stage = when(col("run_ts").isNotNull(), split_part("log_path", lit("/"), lit(2)))
    typed = parsed.select(
        "*",
        *(_get_text_field(name).alias(name) for name in _TEXT_FIELDS),
        *(_get_integer_field(name).alias(name) for name in _INTEGER_FIELDS),
        *(_get_list_field(name).alias(name) for name in _LIST_FIELDS),
    )
    return typed.withColumns({"stage": stage, "kind": kind}).drop("fields")


def _parse_json_object(line: Column) -> Column:
    """Parse a line into a map of field name to variant, or null if it is not a JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed
    as the first element of an array whose second element is a sentinel that must parse intact.
    """
    sentinel = xxhash64(line)
    wrapped = try_parse_json(concat(lit("["), line, lit(","), sentinel, lit("]")))

    def unwrap_if_valid(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (get(pair, 1).try_cast("long") == sentinel)
        return when(is_valid, get(pair, 0).try_cast("map<string,variant>"))

    return transform(array(wrapped.try_cast("array<variant>")), unwrap_if_valid)[0]


def _cast_if_type(value: Column, data_type: str) -> Column:
    return when(schema_of_variant(value) == data_type, value.try_cast(data_type))


def _has_field(name: str) -> Column:
    return schema_of_variant(col("fields")[name]) != "VOID"


def _get_text_field(name: str) -> Column:
    return _cast_if_type(col("fields")[name], "STRING")


def _get_integer_field(name: str) -> Column:
    return _cast_if_type(col("fields")[name], "BIGINT")


def _get_list_field(name: str) -> Column:
    elements = col("fields")[name].try_cast("array<variant>")
    return array_compact(
        transform(elements, lambda element: _cast_if_type(element, "STRING"))
    )
