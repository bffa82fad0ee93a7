"""Evaluate each URL capture against the block and allow rules in effect at its fetch time.

The rule list is a change log. Each entry assigns an ``action`` (``block`` or ``allow``) to a
``pattern`` from ``effective_at`` until the rule's next change or the entry's optional
``expires_at``. Any other action removes the rule. A pattern is a host with an optional path, such
as ``example.com/ads``. It also matches subdomains and slash-delimited subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
)

from ordermill.llm.joins import broadcast_if_small, unique_column_name
from ordermill.operators.frames import prevent_inlining, alias_columns
from ordermill.storage.scratch import materialize

BLOCK, ALLOW = "block", "allow"
# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)"
)
_MICROS_PER_DAY = 86_400_000_000


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log into ``rule``, ``action``, ``valid_from`` and ``valid_to`` rows.

    ``valid_to`` is exclusive, or null for an open-ended interval. Times are epoch microseconds, and
    timestamps without a time zone are treated as UTC. Entries without a host or an ``effective_at``
    are ignored. Entries with the same rule and time are deduplicated by preferring block, then
    allow, then the later expiry, so duplicate rows have no effect.
    """
    expiry = (
        _to_epoch_micros(entries, "expires_at")
        if "expires_at" in entries.columns
        else lit(None)
    )
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    action = lower(trim("action"))
    changes = materialize(
        entries.where(
            (size(labels) > 0) & _to_epoch_micros(entries, "effective_at").isNotNull()
        )
        .select(
            _build_rule_key(labels, segments).alias("rule"),
            _to_epoch_micros(entries, "effective_at").alias("valid_from"),
            when(action.isin(BLOCK, ALLOW), action).alias("action"),
            expiry.cast("long").alias("expiry"),
        )
        .groupBy("rule", "valid_from")
        .agg(F.max(struct("action", col("expiry").isNull(), "expiry")).alias("winner"))
        .select("rule", "valid_from", "winner.action", "winner.expiry")
        .withColumn("day", expr(f"valid_from div {_MICROS_PER_DAY}"))
    )

    # Partition by rule and day to limit skew, so a frequently changed rule is not sorted in one task.
    next_day_change = (
        lead("opens").over(Window.partitionBy("rule").orderBy("day")).alias("next_day")
    )
    daily_first_changes = changes.groupBy("rule", "day").agg(
        F.min("valid_from").alias("opens")
    )
    same_day_change = lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    return (
        changes.join(
            daily_first_changes.select("rule", "day", next_day_change), ["rule", "day"]
        )
        .withColumn("valid_to", least(coalesce(same_day_change, "next_day"), "expiry"))
        .where(col("action").isNotNull() & _is_before_valid_to(col("valid_from")))
        .select("rule", "action", "valid_from", "valid_to")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all ``captures`` with ``blocked`` and the matched ``rule`` added or replaced.

    Among the rules that match ``url`` and are in effect at ``fetched_at``, the longest host takes
    precedence, then the longest path. Hosts are case-insensitive; scheme, user, port, query and
    fragment are ignored. Percent-encoding and the ``.`` and ``..`` segments are normalized, so an
    equivalent path cannot bypass a rule. Captures with no matching rule, or with a null URL or
    fetch time, are not blocked.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetch_key = struct(
        col("url").cast("string").alias("url"),
        _to_epoch_micros(captures, "fetched_at").alias("at"),
    )
    fetches = captures.select(fetch_key.alias("fetch")).where(
        col("fetch.at").isNotNull()
    )
    active_matches = _as_of_join(
        _explode_candidate_rules(fetches, intervals), intervals
    )
    best_matches = active_matches.groupBy("fetch").agg(
        F.max(struct("labels", "segments", "rule", "action")).alias("verdict")
    )

    key_col = unique_column_name(captures, "fetch")
    match_col = unique_column_name(captures, "verdict")
    row_bytes = octet_length(f"{key_col}.url") + octet_length(f"{match_col}.rule") + 96
    lookup_df = broadcast_if_small(
        materialize(best_matches).toDF(key_col, match_col), row_bytes
    )
    result_columns = {
        "blocked": col(f"{match_col}.action").eqNullSafe(BLOCK),
        "rule": col(f"{match_col}.rule"),
    }
    return (
        captures.join(lookup_df, fetch_key == col(key_col), "left")
        .withColumns(result_columns)
        .drop(key_col, match_col)
    )


def _explode_candidate_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into the rule keys that could match it.

    Host and path depth are capped at the maximum depths found in ``intervals``.
    """
    max_depths = (
        F.max(size(split_fn("rule"))) for split_fn in (_host_labels, _path_segments)
    )
    max_labels, max_segments = (
        depth or 0 for depth in intervals.agg(*max_depths).first()
    )

    def explode_depths(min_depth: int, array_col: str, max_depth: int) -> Column:
        upper_bound = greatest(least(size(array_col), lit(max_depth)), lit(min_depth))
        return explode(sequence(lit(min_depth), upper_bound))

    num_labels = col("labels")
    num_segments = col("segments")
    rule_key = _build_rule_key(
        F.slice("host", -num_labels, num_labels), F.slice("path", 1, num_segments)
    )
    return (
        fetches.withColumn("host", prevent_inlining(_host_labels("fetch.url")))
        .where(size("host") > 0)
        .withColumn("path", _path_segments("fetch.url"))
        .withColumn("labels", explode_depths(1, "host", max_labels))
        .withColumn("segments", explode_depths(0, "path", max_segments))
        .select("fetch", "labels", "segments", rule_key.alias("rule"))
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join each candidate to the validity interval of its rule that contains its fetch time.

    A rule's history is split into as many equal-width time buckets as it has intervals, and the
    join key is rule and bucket (``period``). Each candidate is therefore compared with two
    intervals on average, however often its rule has changed.
    """
    first = F.min("valid_from")
    last = F.max("valid_from")
    bucket_width = floor((last - first) / count("*")) + 1
    bucket_aggs = alias_columns(first=first, last=last, length=bucket_width)
    bucket_specs = materialize(intervals.groupBy("rule").agg(*bucket_aggs))

    def get_bucket(time_expr: str) -> Column:
        return expr(f"(least({time_expr}, last) - first) div length")

    bucket_ids = explode(sequence(get_bucket("valid_from"), get_bucket("valid_to - 1")))
    bucketed_intervals = intervals.join(bucket_specs, "rule").select(
        *intervals.columns, bucket_ids.alias("period")
    )
    fetched_at = col("fetch.at")
    return (
        candidates.join(
            broadcast_if_small(bucket_specs, octet_length("rule") + 32), "rule"
        )
        .where(fetched_at >= col("first"))
        .withColumn("period", get_bucket("fetch.at"))
        .join(bucketed_intervals, ["rule", "period"])
        .where((fetched_at >= col("valid_from")) & _is_before_valid_to(fetched_at))
    )


def _is_before_valid_to(time: Column) -> Column:
    return col("valid_to").isNull() | (time < col("valid_to"))


def _host_labels(url: str) -> Column:
    labels = split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\.")
    return array_remove(array_remove(labels, ""), "*")


def _path_segments(url: str) -> Column:
    raw_segments = split(regexp_extract(url, _URL_PATTERN, 2), r"[/\\]")
    segments = transform(array_remove(raw_segments, ""), _normalize_percent_encoding)
    return _resolve_parent_segments(array_remove(segments, "."))


def _normalize_percent_encoding(segment: Column) -> Column:
    """Decode and re-encode a segment, leaving it unchanged if its escapes are not valid UTF-8."""
    # Spark's URL functions use form encoding, in which "+" represents a space.
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    valid_decoded = when(~decoded.contains("\N{REPLACEMENT CHARACTER}"), decoded)
    return coalesce(replace(url_encode(valid_decoded), lit("+"), lit("%20")), segment)


def _resolve_parent_segments(segments: Column) -> Column:
    """Resolve ``..`` by scanning right to left and dropping the next remaining segment for each."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count = acc["owed"]
        path = acc["path"]
        is_parent_ref = segment == ".."
        next_skip_count = when(is_parent_ref, skip_count + 1).otherwise(
            greatest(skip_count - 1, lit(0))
        )
        next_path = when(is_parent_ref | (skip_count > 0), path).otherwise(
            concat_ws("/", segment, path)
        )
        return struct(next_skip_count.alias("owed"), next_path.alias("path"))

    initial = struct(lit(0).alias("owed"), lit("").alias("path"))
    return array_remove(
        split(aggregate(reverse(segments), initial, merge_segment)["path"], "/"), ""
    )


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    if dict(df.dtypes)[col_name] == "timestamp":
        return unix_micros(col_name)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    seconds = (col(col_name).try_cast("timestamp_ntz") - epoch).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")
