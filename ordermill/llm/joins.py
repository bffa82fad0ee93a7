"""Join helpers that filter documents by key, avoiding a shuffle of the text where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    col,
    lit,
    octet_length,
    shiftright,
)
from pyspark.sql.types import IntegralType, StringType

from ordermill.operators.keys import build_lookup_table

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 32


def broadcast_if_small(
    rows: DataFrame, payload_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is at most ``BROADCAST_BYTES``.

    Larger inputs are shuffled. ``payload_bytes`` is the per-row size of variable-width columns.
    """
    row_bytes = lit(_ROW_BYTES) if payload_bytes is None else _ROW_BYTES + payload_bytes
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if total_bytes <= BROADCAST_BYTES else rows


def among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on ``key`` to the single column of ``keys``. Nulls never match.

    Integer keys are packed into bitmaps of 64 consecutive values, so a broadcast can hold any
    subset of 50 million consecutive ids, compared with at most a million keys of other types.
    """
    return _filter(rows, key, keys, "left_semi")


def not_among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys``, returning the complement of ``among``."""
    return _filter(rows, key, keys, "left_anti")


def deduplicate_keys(rows: DataFrame, key: Column, repeated: DataFrame) -> DataFrame:
    """Keep one row per key in ``repeated``. All other rows bypass the deduplication shuffle."""
    if repeated.isEmpty():
        return rows
    name = unique_column_name(rows, "key")
    deduped = (
        among(rows, key, repeated)
        .withColumn(name, key)
        .dropDuplicates([name])
        .drop(name)
    )
    return not_among(rows, key, repeated).union(deduped)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _filter(rows: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_type = keys.schema[0].dataType
    if isinstance(key_type, IntegralType):
        return _filter_by_bitmaps(rows, key.cast("long"), keys, how)
    key_col = unique_column_name(rows, "listed")
    key_bytes = octet_length(key_col) if isinstance(key_type, StringType) else None
    return rows.join(
        broadcast_if_small(keys.toDF(key_col), key_bytes), key == col(key_col), how
    )


def _filter_by_bitmaps(
    rows: DataFrame, key: Column, ids: DataFrame, how: str
) -> DataFrame:
    slot = unique_column_name(rows, "slot")
    bits = unique_column_name(rows, "bits")
    bitmasks = ids.toDF("id").selectExpr(
        "bigint(id) >> 6 AS slot", "1L << int(id & 63) AS bit"
    )
    bitmaps = build_lookup_table(bitmasks, ["slot"], bit_or("bit")).toDF(slot, bits)
    condition = (shiftright(key, 6) == col(slot)) & (
        bit_get(bits, key.bitwiseAND(63)) == 1
    )
    return rows.join(broadcast_if_small(bitmaps, lit(8)), condition, how)
