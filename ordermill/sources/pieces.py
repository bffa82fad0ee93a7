"""Uploaded files as *chunks*: record-aligned byte ranges that concatenate to the original file.

Most files are a single chunk; large files are split into several. Each chunk has its file's
``FILE_KEY``, ``dataset`` and ``header_record`` (empty if missing), its byte, line and record
offsets within the file, and its ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length, when
from pyspark.sql.types import BinaryType, StructType

from ordermill.datasets import INTEGER, TEXT, TIME, build_schema
from ordermill.functions.csv_text import first_record, strip_byte_order_mark
from ordermill.functions.paths import extract_dataset, is_staged_csv
from ordermill.operators.frames import prevent_inlining

# A path re-uploaded with a different timestamp or size is treated as a new file.
LISTING_SCHEMA = build_schema(path=TEXT, uploaded_at=TIME, size_bytes=INTEGER)
FILE_KEY = LISTING_SCHEMA.fieldNames()

POSITION_SCHEMA = build_schema(
    bytes_before=INTEGER, lines_before=INTEGER, records_before=INTEGER
)
CHUNK_SCHEMA = StructType(
    [
        *LISTING_SCHEMA,
        *build_schema(dataset=TEXT, header_record=TEXT, content=BinaryType()),
        *POSITION_SCHEMA,
    ]
)


def decode_chunk() -> Column:
    """Decode a chunk as UTF-8, stripping the file's BOM and replacing invalid bytes with U+FFFD."""
    text = make_valid_utf8(col("content").cast("string"))
    return when(col("bytes_before") == 0, strip_byte_order_mark(text)).otherwise(text)


def files_to_chunks(files: DataFrame) -> DataFrame:
    """Convert each staged CSV file (``path``, ``uploaded_at``, ``content``) to a single chunk."""
    path = col("path")
    chunk_cols = {
        "size_bytes": octet_length("content").cast("long"),
        "dataset": extract_dataset(path),
        "content": col("content").cast("binary"),
        **dict.fromkeys(POSITION_SCHEMA.names, lit(0).cast("long")),
    }
    return (
        files.where(is_staged_csv(path))
        .withColumns(chunk_cols)
        .withColumn("header_record", prevent_inlining(first_record(decode_chunk())))
        .select(CHUNK_SCHEMA.names)
    )
