"""Parse valid files into records and typed rows, and extract raw lines from rejected files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    sequence,
    size,
)

from ordermill.datasets import INTEGER, TEXT, TIME, Dataset, ShopTables, build_schema
from ordermill.functions.csv_text import split_fields, split_lines, split_records
from ordermill.functions.values import parse_as
from ordermill.ingest.headers import REJECTED, VALIDATED
from ordermill.operators.frames import prevent_inlining
from ordermill.sources.pieces import decode_chunk
from ordermill.storage.folder import Folder
from ordermill.storage.table import Partitioning, Table

_RECORDS_PER_CHUNK = 1024
_FILE_COLUMNS = ("path", "uploaded_at", "target", "header", "utf8")
_QUARANTINE_SCHEMA = build_schema(
    path=TEXT,
    line_no=INTEGER,
    dataset=TEXT,
    target=TEXT,
    line_text=TEXT,
    uploaded_at=TIME,
)


def records(chunks_with_status: DataFrame) -> DataFrame:
    """Split every record in valid files into ``fields``. ``record_no`` is 0 for the header.

    Finding record boundaries is cheap, but parsing fields is expensive. Records are repartitioned
    in batches between the two steps so that a single large file is parsed in parallel.
    """
    raw_records = col("texts")
    start = col("start")
    last_index = size(raw_records) - 1
    record_batches = (
        chunks_with_status.where(col("status") == VALIDATED)
        .withColumn("utf8", is_valid_utf8(col("content").cast("string")))
        .withColumn("texts", prevent_inlining(split_records(decode_chunk())))
        .where(last_index >= 0)
        .withColumn(
            "start", explode(sequence(lit(0), last_index, lit(_RECORDS_PER_CHUNK)))
        )
        .select(
            *_FILE_COLUMNS,
            (col("records_before") + start).alias("first_no"),
            F.slice(raw_records, start + 1, _RECORDS_PER_CHUNK).alias("bundle"),
        )
        .repartition("path", "first_no")
    )
    return record_batches.select(
        "*", posexplode("bundle").alias("offset", "record")
    ).select(
        *_FILE_COLUMNS,
        (col("first_no") + col("offset")).alias("record_no"),
        split_fields(col("record")).alias("fields"),
    )


def parse_dataset_rows(chunks_with_status: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the data records of a dataset's valid files using its declared schema.

    Fields are mapped to columns by each file's own header. Empty, missing and invalid values become
    null and extra fields are ignored; no record is dropped. Rows also include the file's ``path``,
    its raw zone path as ``source_file``, and ``uploaded_at``.
    """
    data_records = records(
        chunks_with_status.where(col("dataset") == dataset.name)
    ).where(col("record_no") > 0)
    untyped_rows = data_records.select(
        "path",
        *(
            get("fields", array_position("header", name).cast("int") - 1).alias(name)
            for name in dataset.columns
        ),
        col("target").alias("source_file"),
        "uploaded_at",
    )
    return untyped_rows.withColumns(
        {
            field.name: parse_as(col(field.name), field.dataType)
            for field in dataset.schema
        }
    )


def parse_accepted_files(chunks_with_status: DataFrame) -> ShopTables:
    """Parse all valid files into one typed DataFrame per dataset."""
    return ShopTables.build(
        lambda dataset: parse_dataset_rows(chunks_with_status, dataset).drop("path")
    )


def extract_rejected_lines(chunks_with_status: DataFrame) -> DataFrame:
    """Return the non-empty lines of rejected files verbatim, with 1-based source line numbers."""
    lines = posexplode(split_lines(decode_chunk())).alias("offset", "line_text")
    return (
        chunks_with_status.where(col("status") == REJECTED)
        .select("*", lines)
        .where(col("line_text") != "")
        .withColumn("line_no", col("lines_before") + col("offset") + 1)
        .select(_QUARANTINE_SCHEMA.fieldNames())
    )


def quarantine_table(folder: Folder) -> Table:
    """Return the table, partitioned by dataset, that holds rejected lines until files are fixed."""
    return Table(folder, _QUARANTINE_SCHEMA, Partitioning("dataset", col("dataset")))
