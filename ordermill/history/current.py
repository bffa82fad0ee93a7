"""The rows that are in force, given that a later upload of an id replaces its earlier rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ordermill.datasets import (
    LINEAGE_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TIME,
    Dataset,
    ShopTables,
)
from ordermill.history.zones import Archive
from ordermill.kpis.sales import Basis
from ordermill.operators.frames import union_all
from ordermill.operators.keys import (
    get_latest_rows,
    build_lookup_table,
    null_safe_semi_join,
    build_id_range_filter,
)
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace
from ordermill.storage.table import Partitioning, Table

# Beyond this share of the history, picking rows by id costs more than versioning all of them.
_MAX_PRUNING_FRACTION = 0.5


def get_current_snapshot(
    history: ShopTables, version: str = "uploaded_at"
) -> ShopTables:
    """Per dataset and id, all rows of the greatest ``version``. Rows without an id all stay."""
    return ShopTables.build(
        lambda dataset: get_latest_rows(history[dataset], dataset.id_column, version)
    )


@dataclass(frozen=True)
class History:
    """All versions of all rows: an ``archive``, and ``recent`` rows shaped as if stored."""

    archive: Archive | None = None
    recent: ShopTables | None = None

    def rows(self, dataset: Dataset) -> DataFrame:
        return self._both(
            lambda archive: archive.all_rows(dataset), lambda shop: shop[dataset]
        )

    def row_count(self, dataset: Dataset) -> int:
        archived = self.archive.row_count(dataset) if self.archive else 0
        return archived + (self.recent[dataset].count() if self.recent else 0)

    def rows_on(self, dataset: Dataset, dates: DataFrame) -> DataFrame:
        return self._both(
            lambda archive: archive.rows_on(dataset, dates),
            lambda shop: null_safe_semi_join(shop[dataset], dates),
        )

    def rows_with(self, dataset: Dataset, ids: DataFrame) -> DataFrame:
        near = self._both(
            lambda archive: archive.rows_near(dataset, ids), lambda shop: shop[dataset]
        )
        return near.join(build_lookup_table(ids, ids.columns), ids.columns, "left_semi")

    def _both(self, archived: Callable, recent: Callable) -> DataFrame:
        parts = [(archived, self.archive), (recent, self.recent)]
        return union_all(rows_of(part) for rows_of, part in parts if part is not None)


def get_current_snapshot_for_dates(
    history: History,
    dates: DataFrame,
    basis: Basis,
    version: str,
    scratch: ScratchSpace,
) -> ShopTables:
    """As much of ``current_shop`` as the KPIs of ``dates`` need.

    The dates give the orders and those give the items, so nothing else is versioned or joined.
    If the dates hold most of the history, only the dated dataset is cut down to them, and the join
    with it drops what the other has to spare.
    """
    dated = ORDERS if basis is Basis.ORDER else ORDER_ITEMS
    on_dates = history.rows_on(dated, dates)
    # With its size known, a small catalogue is broadcast instead of shuffling the items to it.
    products = scratch.keep(get_latest_rows(history.rows(PRODUCTS), "id", version))
    if on_dates.count() > _MAX_PRUNING_FRACTION * history.row_count(dated):

        def current(dataset: Dataset) -> DataFrame:
            rows = history.rows(dataset)
            wanted = on_dates if dataset is dated else rows
            return get_latest_rows(wanted, dataset.id_column, version, rivals=rows)

        return ShopTables(products, current(ORDERS), current(ORDER_ITEMS))

    on_dates = scratch.keep(on_dates)
    orders = history.rows_with(ORDERS, on_dates.select("order_id"))
    if dated is ORDERS:
        wanted_orders = on_dates
        items = scratch.keep(
            history.rows_with(ORDER_ITEMS, on_dates.select("order_id"))
        )
    else:
        wanted_orders, items = orders, on_dates
    item_rivals = history.rows_with(ORDER_ITEMS, items.select("id"))
    return ShopTables(
        products=products,
        orders=get_latest_rows(wanted_orders, "order_id", version, rivals=orders),
        order_items=get_latest_rows(items, "id", version, rivals=item_rivals),
    )


class CurrentStateTable:
    """A stored table of one dataset's rows in force, each with its id's ``first_uploaded_at``.

    Loads must consist of whole files. They may come in any order and more than once. The table is
    partitioned by upload month and id, so a correction rewrites a small part of one month.
    """

    def __init__(self, folder: Folder, dataset: Dataset):
        self._id = dataset.id_column
        schema = dataset.accepted_schema.add("first_uploaded_at", TIME)
        self._table = Table(
            folder, schema, Partitioning.monthly_by_id("uploaded_at", self._id)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, load: DataFrame) -> None:
        stored = self._table.read()
        with ScratchSpace(load.sparkSession) as scratch:
            unseen = load.join(
                build_lookup_table(stored, LINEAGE_SCHEMA.names),
                LINEAGE_SCHEMA.names,
                "left_anti",
            )
            new = scratch.keep(
                unseen.withColumn("first_uploaded_at", col("uploaded_at"))
            )
            ids = new.select(self._id).dropna().distinct()
            in_range = build_id_range_filter(new.select(self._id))
            contenders = new.unionByName(
                null_safe_semi_join(stored.where(in_range), ids)
            )
            self._table.replace(ids, self._winners(contenders), within=in_range)

    def _winners(self, rows: DataFrame) -> DataFrame:
        spans = build_lookup_table(
            rows,
            [self._id],
            F.min("first_uploaded_at").alias("first"),
            F.max("uploaded_at").alias("last"),
        ).where(col("first") < col("last"))
        return (
            rows.join(spans, self._id, "left")
            .where(col("last").isNull() | (col("uploaded_at") == col("last")))
            .withColumn("first_uploaded_at", coalesce("first", "first_uploaded_at"))
        )
