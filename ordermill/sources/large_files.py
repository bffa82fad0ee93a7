"""Parallel reading of CSV files that are too large for one task.

A newline inside quotes does not end a record, so Spark reads multiline CSV with one task per file.
This module summarizes each block independently for both possible starting states (inside or
outside quotes). Chaining the summaries in order resolves each block's actual state, and therefore
a valid record boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    replace,
    sequence,
    size,
    when,
)
from pyspark.sql.types import BinaryType, BooleanType, StructType

from ordermill.datasets import INTEGER, build_schema
from ordermill.functions.csv_text import first_record, split_records
from ordermill.functions.paths import extract_dataset
from ordermill.operators.frames import prevent_inlining
from ordermill.operators.tasks import map_rows
from ordermill.sources.file_tree import FileTree
from ordermill.sources.pieces import (
    FILE_KEY,
    LISTING_SCHEMA,
    CHUNK_SCHEMA,
    decode_chunk,
)
from ordermill.sources.record_ends import choose_split_offsets, describe_block
from ordermill.storage.scratch import ScratchSpace

_BLOCK_SUMMARY_SCHEMA = build_schema(
    first_line=INTEGER,
    first_record_if_inside=INTEGER,
    opens=BooleanType(),
    stays_open=BooleanType(),
    closes=BooleanType(),
)
_RANGE_SCHEMA = StructType(
    [*LISTING_SCHEMA, *build_schema(bytes_before=INTEGER, length=INTEGER)]
)
_CONTENT_SCHEMA = build_schema(content=BinaryType())


def read_in_chunks(
    tree: FileTree,
    files: DataFrame,
    chunk_bytes: int,
    scratch: ScratchSpace,
    must_load: bool,
) -> DataFrame:
    """Read files in chunks of about ``chunk_bytes``, without shuffling their content.

    Records are never split, so a longer record produces a larger chunk.
    """

    def summarize_block(file: BinaryIO, block: dict) -> dict:
        return describe_block(file, block["start"], block["start"] + chunk_bytes)

    offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(chunk_bytes)))
    blocks = tree.read(
        files.withColumn("start", offsets),
        summarize_block,
        _BLOCK_SUMMARY_SCHEMA,
        must_load,
    )
    sorted_blocks = blocks.repartition("path").sortWithinPartitions("path", "start")
    ranges = map_rows(sorted_blocks, _compute_chunk_ranges, _RANGE_SCHEMA)
    # From here on, read errors fail the job so that a file is never loaded with a missing chunk.
    positions = scratch.keep(
        _compute_chunk_positions(tree.read(ranges, _read_range, _CONTENT_SCHEMA, True))
    )
    chunks = tree.read(positions, _read_range, _CONTENT_SCHEMA, True)
    return chunks.withColumn("dataset", extract_dataset(col("path"))).select(
        CHUNK_SCHEMA.names
    )


def _compute_chunk_ranges(blocks: Iterator[dict]) -> Iterator[dict]:
    for _, file_blocks in groupby(blocks, itemgetter("path")):
        summaries = list(file_blocks)
        if all(block["closes"] is not None for block in summaries):
            file = summaries[0]
            for start, end in pairwise(
                sorted({0, *choose_split_offsets(summaries), file["size_bytes"]})
            ):
                yield file | {"bytes_before": start, "length": end - start}


def _read_range(file: BinaryIO, chunk: dict) -> dict:
    file.seek(chunk["bytes_before"])
    return {"content": file.read(chunk["length"])}


def _compute_chunk_positions(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's file header and the number of preceding lines and records."""
    text = col("text")
    line_count = col("lines")
    record_count = col("records")
    chunk_stats = chunks.withColumn("text", prevent_inlining(decode_chunk())).select(
        *_RANGE_SCHEMA.names,
        (octet_length(text) - octet_length(replace(text, lit("\n")))).alias("lines"),
        size(split_records(text)).alias("records"),
        first_record(text).alias("first"),
    )
    file_window = Window.partitionBy(FILE_KEY)
    running_window = file_window.orderBy("bytes_before")
    header = min_by("first", when(record_count > 0, col("bytes_before"))).over(
        file_window
    )
    return chunk_stats.select(
        *_RANGE_SCHEMA.names,
        (F.sum(line_count).over(running_window) - line_count).alias("lines_before"),
        (F.sum(record_count).over(running_window) - record_count).alias(
            "records_before"
        ),
        coalesce(header, lit("")).alias("header_record"),
    )
