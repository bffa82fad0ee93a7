"""Storage zones for the files and rows of the three datasets, tracked in a file ledger."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, lit
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ordermill.datasets import (
    DATASETS,
    INTEGER,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    TIME,
    Dataset,
    ShopTables,
    build_schema,
)
from ordermill.functions.paths import ARCHIVE, RAW, change_zone
from ordermill.functions.times import epoch_micros, from_epoch_micros, month_start
from ordermill.kpis.sales import order_date
from ordermill.operators.frames import union_all
from ordermill.operators.keys import (
    build_lookup_table,
    null_safe_semi_join,
    build_id_range_filter,
)
from ordermill.operators.sizing import repartition_by_hash
from ordermill.session import run_concurrently
from ordermill.sources.pieces import CHUNK_SCHEMA
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace
from ordermill.storage.table import Partitioning, Table

# Re-uploading the same path counts as a new file.
ACCEPTED_FILE_KEY = ["dataset", "source_file", "uploaded_at"]

_RUN_NO_FIELD = StructField("run_no", IntegerType())
_VALIDATION_RUN_FIELD = StructField("judged_in", IntegerType())
# Spark's Parquet min/max data skipping works on date columns, but not on TIMESTAMP_NTZ columns.
_ORDER_DATE_FIELD = StructField("order_date", DateType())
_INDEXED_COLUMNS = {
    ORDERS.name: ["order_id"],
    ORDER_ITEMS.name: ["id", "order_id", "product_id"],
}
_ID_COUNT_THRESHOLD = 100_000


@dataclass(frozen=True)
class Batch:
    """Accepted files that are not archived yet, each with its ``row_count``, and their rows.

    Files from the raw zone also include their content chunks (``pieces``) and validation run
    number (``judged_in``).
    """

    files: DataFrame
    rows: ShopTables
    pieces: DataFrame | None = None


def verbatim_files_table(zone_folder: Folder) -> Table:
    """Return a zone's table of byte-exact file chunks, tagged by validation run (``judged_in``)."""
    partitioning = Partitioning("dataset", col("dataset"), gather=False)
    return Table(
        zone_folder / "files",
        StructType([*CHUNK_SCHEMA, _VALIDATION_RUN_FIELD]),
        partitioning,
    )


class Zone:
    """Verbatim files, one row table per dataset and a ledger, all appended to in numbered runs.

    The ledger is written last and commits the run. A run that is interrupted before the commit
    can be retried without duplicating data.
    """

    def __init__(self, folder: Folder, ledger_schema: StructType):
        self._folder = folder
        self.ledger = Table(
            folder / "ledger", StructType([*ledger_schema, _RUN_NO_FIELD])
        )

    @property
    def next_run(self) -> int:
        return self.ledger.version + 1

    @property
    def files(self) -> Table:
        """The table of verbatim files from committed runs, which the next run can append to."""
        return verbatim_files_table(self._folder).at_step(self.next_run)

    def rows(self, since_run: int = 1) -> ShopTables:
        """Return the rows of committed runs, starting at ``since_run``."""
        run_no = self.next_run
        tables = ShopTables.build(
            lambda dataset: self._table(dataset).at_step(run_no).read_since(since_run)
        )
        return tables.where(col(_RUN_NO_FIELD.name) >= since_run)

    def as_stored(self, tables: ShopTables) -> ShopTables:
        """Add the metadata columns that ``tables`` would get if written by the next run."""
        metadata_columns = {
            _RUN_NO_FIELD.name: lit(self.next_run),
            _ORDER_DATE_FIELD.name: order_date(),
        }
        return ShopTables.build(
            lambda d: tables[d].withColumns(
                {f.name: metadata_columns[f.name] for f in _metadata_fields(d)}
            )
        )

    def begin_run(
        self, tables: ShopTables, row_counts: Counter[str] | None = None
    ) -> ShopTables:
        """Write the next run's rows and return them as stored. ``row_counts`` is per dataset."""
        run_no, tables, row_counts = (
            self.next_run,
            self.as_stored(tables),
            row_counts or Counter(),
        )
        append_tasks = (
            partial(
                self._table(d).at_step(run_no).append, tables[d], row_counts[d.name]
            )
            for d in DATASETS
        )
        return ShopTables(*run_concurrently(self._folder.spark, append_tasks))

    def finish_run(self, files: DataFrame) -> DataFrame:
        """Commit the run by appending its files to the ledger, and return the new entries."""
        return self.ledger.append(
            files.withColumn(_RUN_NO_FIELD.name, lit(self.next_run))
        )

    def _table(self, dataset: Dataset) -> Table:
        schema = StructType([*dataset.accepted_schema, *_metadata_fields(dataset)])
        return Table(self._folder / dataset.name, schema)


class Archive(Zone):
    """The full version history of all processed rows, from which the KPI tables are derived.

    Orders and items are partitioned by creation month. An index maps each id to the months it
    occurs in, so lookups by either date or id can prune partitions.
    """

    def __init__(self, folder: Folder):
        ledger_schema = build_schema(
            dataset=TEXT,
            source_file=TEXT,
            uploaded_at=TIME,
            destination=TEXT,
            row_count=INTEGER,
        )
        super().__init__(folder, ledger_schema.add(_VALIDATION_RUN_FIELD))

    def rows_on(self, dataset: Dataset, dates: DataFrame) -> DataFrame:
        """Return the orders or items whose ``order_date`` is in ``dates`` (null-safe match)."""
        table = self._table(dataset).at_step(self.next_run)
        return null_safe_semi_join(table.read(table.partitions_of(dates)), dates)

    def rows_with(self, dataset: Dataset, ids: DataFrame) -> DataFrame:
        """Return the orders or items matching ``ids``, a DataFrame of one of their id columns."""
        id_lookup = build_lookup_table(ids, ids.columns)
        return self.rows_near(dataset, ids).join(id_lookup, ids.columns, "left_semi")

    def rows_near(self, dataset: Dataset, ids: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``ids``, pruned by month partition and id range.

        Joining a large id set to the index costs as much as joining it to the data, so in that case
        partitions are selected by id range alone.
        """
        run_no, (id_column,) = self.next_run, ids.columns
        range_filter = build_id_range_filter(ids)
        index = (
            self._index().at_step(run_no).read({_index_name(dataset.name, id_column)})
        )
        index_entries = index.withColumnRenamed("id", id_column).where(range_filter)
        if ids.count() < _ID_COUNT_THRESHOLD:
            index_entries = index_entries.join(
                broadcast(ids.distinct()), id_column, "left_semi"
            )
        months = {
            month for (month,) in index_entries.select("month").distinct().collect()
        }
        return self._table(dataset).at_step(run_no).read(months).where(range_filter)

    def all_rows(self, dataset: Dataset) -> DataFrame:
        """Read all committed rows of one dataset without listing the other datasets' files."""
        return self._table(dataset).at_step(self.next_run).read()

    def row_count(self, dataset: Dataset) -> int:
        return _row_counts(self.ledger.read())[dataset.name]

    def pending(self, incoming: ShopTables, scratch: ScratchSpace) -> Batch:
        """Return a batch of the files in ``incoming`` that are not in the ledger yet."""
        archived_files = self.ledger.read().select(ACCEPTED_FILE_KEY)
        new_files = scratch.keep(
            count_rows_per_file(incoming).join(
                archived_files, ACCEPTED_FILE_KEY, "left_anti"
            )
        )
        (min_upload_micros,) = new_files.agg(epoch_micros(F.min("uploaded_at"))).first()
        is_recent = col("uploaded_at") >= from_epoch_micros(min_upload_micros)
        overlapping_files = archived_files.where(is_recent)
        recent_rows = incoming.where(is_recent)
        if overlapping_files.isEmpty():
            # Common case: all new files were uploaded after all archived ones, so skip the anti join.
            return Batch(new_files, recent_rows)

        def exclude_archived_rows(dataset: Dataset) -> DataFrame:
            archived_keys = overlapping_files.where(
                col("dataset") == dataset.name
            ).drop("dataset")
            return recent_rows[dataset].join(
                archived_keys, archived_keys.columns, "left_anti"
            )

        return Batch(new_files, ShopTables.build(exclude_archived_rows))

    def missing_datasets(self, batch: Batch) -> list[str]:
        """Return the names of datasets with no rows in either the archive or ``batch``."""
        files = batch.files.unionByName(self.ledger.read().select(batch.files.columns))
        (present_datasets,) = (
            files.where(col("row_count") > 0).agg(collect_set("dataset")).first()
        )
        return [
            dataset.name for dataset in DATASETS if dataset.name not in present_datasets
        ]

    def stage(self, batch: Batch) -> DataFrame:
        """Write a batch without committing it, and return the ledger entries for ``finish_run``."""
        index = self._index().at_step(self.next_run)
        row_counts = _row_counts(batch.files)
        index_entries = union_all(
            _build_index_entries(
                batch.rows[dataset], row_counts[dataset.name], dataset, column
            )
            for dataset in DATASETS
            for column in _INDEXED_COLUMNS.get(dataset.name, [])
        )
        write_tasks = [
            partial(self.begin_run, batch.rows, row_counts),
            partial(index.append, index_entries),
        ]
        if batch.pieces is not None:
            write_tasks.append(partial(self.files.append, batch.pieces))
        stored_tables, *_ = run_concurrently(self._folder.spark, write_tasks)
        return (
            batch.files.drop("row_count")
            .join(count_rows_per_file(stored_tables), ACCEPTED_FILE_KEY, "left")
            .fillna({"row_count": 0})
            .withColumn("destination", change_zone(col("source_file"), RAW, ARCHIVE))
            .to(self.ledger.schema)
        )

    def store(self, incoming: ShopTables) -> None:
        """Archive the files in ``incoming`` as the next run, skipping any already archived."""
        with ScratchSpace(self._folder.spark) as scratch:
            self.finish_run(self.stage(self.pending(incoming, scratch)))

    def _table(self, dataset: Dataset) -> Table:
        table = super()._table(dataset)
        if dataset.name not in _INDEXED_COLUMNS:
            return table
        return Table(
            table.folder,
            table.schema,
            Partitioning.monthly(_ORDER_DATE_FIELD.name, "order_id"),
        )

    def _index(self) -> Table:
        partitioning = Partitioning("name", col("name"), sort_by="id", gather=False)
        return Table(
            self._folder / "index",
            build_schema(name=TEXT, id=INTEGER, month=TEXT),
            partitioning,
        )


def count_rows_per_file(tables: ShopTables) -> DataFrame:
    """Return the ``row_count`` of every source file that has rows in ``tables``."""
    lineage = union_all(
        tables[dataset].select(
            lit(dataset.name).alias("dataset"), "source_file", "uploaded_at"
        )
        for dataset in DATASETS
    )
    return lineage.groupBy(ACCEPTED_FILE_KEY).agg(count("*").alias("row_count"))


def _row_counts(files: DataFrame) -> Counter[str]:
    totals = files.groupBy("dataset").agg(F.sum("row_count")).dropna()
    return Counter(dict(totals.collect()))


def _build_index_entries(
    df: DataFrame, row_count: int, dataset: Dataset, column: str
) -> DataFrame:
    """Map each value of an id column to the months it occurs in. Entries may contain duplicates.

    A dataset's own ids rarely repeat, so only foreign keys are deduplicated.
    """
    entries = df.select(
        col(column).alias("id"), month_start("created_at").alias("start")
    )
    if column != dataset.id_column:
        entries = repartition_by_hash(entries.distinct(), row_count, "id")
    index_name = lit(_index_name(dataset.name, column))
    month = Partitioning.monthly("start").value
    return entries.select(index_name.alias("name"), "id", month.alias("month"))


def _index_name(dataset_name: str, column: str) -> str:
    return f"{dataset_name}.{column}"


def _metadata_fields(dataset: Dataset) -> list[StructField]:
    return (
        [_RUN_NO_FIELD, _ORDER_DATE_FIELD]
        if "created_at" in dataset.columns
        else [_RUN_NO_FIELD]
    )
