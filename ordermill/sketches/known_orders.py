"""A Bloom filter of order IDs, for detecting orphan items without scanning the orders.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: each ID hashes
to one row and sets one bit in each of that row's eight words. Building is an aggregation and
probing is a join, so the filter never has to fit on a single machine.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ordermill.datasets import INTEGER, build_schema
from ordermill.storage.folder import Folder
from ordermill.storage.table import Table

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# About 20 bits per ID, for a false positive rate of roughly 2 in 10,000.
_IDS_PER_BLOCK = 25
_METADATA_FILE = "shape.json"


class OrderBloomFilter:
    """A persistent Bloom filter of order IDs, with no false negatives."""

    def __init__(self, folder: Folder):
        self._blocks = json.loads(folder.read_text(_METADATA_FILE))["blocks"]
        schema = build_schema(block=INTEGER, **dict.fromkeys(_WORD_COLUMNS, INTEGER))
        self._table = Table(folder / "blocks", schema)

    @classmethod
    def create(cls, folder: Folder, capacity: int) -> OrderBloomFilter:
        """Create an empty filter. False positives gradually increase beyond ``capacity`` IDs."""
        folder.publish_text(
            _METADATA_FILE, json.dumps({"blocks": capacity // _IDS_PER_BLOCK + 1})
        )
        return cls(folder)

    def add(self, orders: DataFrame) -> None:
        """Add the IDs in ``orders`` to the filter. This operation is idempotent."""
        masks_df = orders.dropna(subset="order_id").select(
            self._block(), *(mask.alias(word) for word, mask in _bit_masks().items())
        )
        blocks = self._table.read().unionByName(masks_df).groupBy("block")
        self._table.overwrite(
            blocks.agg(*(bit_or(word).alias(word) for word in _WORD_COLUMNS))
        )

    def screen(self, items: DataFrame) -> DataFrame:
        """Return order IDs in ``items`` that are definitely absent, with ``item_rows`` counts."""
        all_bits_set = least(
            *(col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items())
        )
        return (
            items.dropna(subset="order_id")
            .groupBy("order_id")
            .agg(count("*").alias("item_rows"))
            .withColumn("block", self._block())
            .join(self._table.read(), "block", "left")
            .where(~all_bits_set.eqNullSafe(True))
            .select("order_id", "item_rows")
        )

    def _block(self) -> Column:
        return pmod(xxhash64("order_id"), self._blocks).alias("block")


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word, each from six bits of a second ``order_id`` hash."""
    id_hash = xxhash64(lit("bits"), "order_id")
    one = lit(1).cast("long")
    shifts = (
        shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    return {
        word: call_function("shiftleft", one, shift)
        for word, shift in zip(_WORD_COLUMNS, shifts)
    }
