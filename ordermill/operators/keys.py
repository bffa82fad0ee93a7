"""Key-based lookups, semi and anti joins, and latest-version selection."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, width_bucket

_RANGE_CELLS = 1024
_MAX_RANGES = 48


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table with skewed keys.

    Adaptive execution splits a skewed partition only if both sides are shuffled for the join
    itself. The join would reuse the shuffle of a plain ``groupBy(keys)`` and pin a hot key to one
    task, so the grouping includes a redundant hash: the same groups, but in a separate shuffle.
    """
    grouped = df.groupBy(*keys, F.hash(*keys).alias("_hash"))
    return grouped.agg(count("*").alias("_rows"), *aggregates).drop("_hash", "_rows")


def null_safe_semi_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return rows matching one of the distinct rows of ``other`` on its columns. Nulls match."""
    return _null_safe_join(df, other, "left_semi")


def null_safe_anti_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows that ``null_safe_semi_join`` would drop."""
    return _null_safe_join(df, other, "left_anti")


def _null_safe_join(df: DataFrame, other: DataFrame, how: str) -> DataFrame:
    conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in other.columns]
    return df.join(
        other.toDF(*(f"_other_{name}" for name in other.columns)), conditions, how
    )


def build_id_range_filter(ids: DataFrame) -> Column:
    """Build a predicate from a few id ranges that cover ``ids``, a single-column DataFrame.

    The predicate is pushed down to the Parquet scan. Ids mostly increase over time, so looking up
    a recent batch skips the older files of a long history. The widest gaps between the ids are
    excluded, so one old id does not force a scan of everything after it.
    """
    (name,) = ids.columns
    column = col(name)
    id_as_double = col(name).cast("double")
    min_id, max_id = (
        ids.agg(agg_func(id_as_double)).scalar() for agg_func in (F.min, F.max)
    )
    bucket = width_bucket(id_as_double, min_id, max_id, lit(_RANGE_CELLS)).alias("cell")
    buckets = (
        ids.dropna()
        .select(column, bucket)
        .groupBy("cell")
        .agg(F.min(column), F.max(column))
    )
    spans = sorted((first, last) for _, first, last in buckets.collect())
    if not spans:
        return lit(False)
    gaps = [
        (before, after)
        for (_, before), (after, _) in pairwise(spans)
        if after > before + 1
    ]
    widest_gaps = sorted(
        heapq.nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [spans[0][0], *chain.from_iterable(widest_gaps), spans[-1][1]]
    ranges = (
        f"`{name}` >= {a}L AND `{name}` <= {b}L"
        for a, b in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges))


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the stored rows with an id in the single-column ``ids``. Nulls never match."""
    in_range = df.where(build_id_range_filter(ids))
    return in_range.join(build_lookup_table(ids, ids.columns), ids.columns, "left_semi")


def get_latest_rows(
    df: DataFrame,
    id_column: str,
    version_column: str = "uploaded_at",
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Return all rows of the latest version of each id. Rows with a null id are always kept.

    If ``df`` is only part of the history, ``rivals`` holds the rows that may supersede its rows.
    Only ids with multiple versions are joined back, and unlike a window partitioned by id, this
    never forces all rows of a hot id into one task.
    """
    history = df if rivals is None else rivals
    versions = build_lookup_table(
        history.select(col(id_column).alias("_id"), version_column),
        ["_id"],
        F.min(version_column).alias("_first"),
        F.max(version_column).alias("_last"),
    )
    is_superseded = (col(id_column) == col("_id")) & (
        col(version_column) < col("_last")
    )
    return df.join(
        versions.where(col("_first") < col("_last")), is_superseded, "left_anti"
    )


def max_in_latest_version(column: str, version_column: str = "uploaded_at") -> Column:
    """Aggregate to a column's maximum in the group's latest version; null if it has no value."""
    return F.max(struct(version_column, column))[column]
