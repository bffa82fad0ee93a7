"""File inventory and duplicate detection for uploads, without parsing their content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ordermill.functions.paths import extract_dataset, file_name, is_staged_csv
from ordermill.operators.keys import build_lookup_table
from ordermill.storage.scratch import materialize


def build_file_inventory(listing: DataFrame) -> DataFrame:
    """List the CSV files under each dataset's staging folder, regardless of their content."""
    path = col("path")
    return listing.where(is_staged_csv(path)).select(
        path,
        extract_dataset(path).alias("dataset"),
        file_name(path).alias("file_name"),
        "size_bytes",
        "uploaded_at",
    )


def duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find non-empty files that are byte-identical to an earlier file in the same dataset.

    The original is the earliest upload, with ties broken by path. Files are compared by their
    ``sha256`` column, so no content is shuffled.
    """
    path = col("path")
    non_empty_files = files.where(col("size_bytes") > 0)
    digests = materialize(non_empty_files.withColumn("dataset", extract_dataset(path)))
    originals = build_lookup_table(
        digests,
        ["dataset", "sha256"],
        F.min(struct("uploaded_at", "path"))["path"].alias("original_path"),
        count("*").alias("copies"),
    ).where(col("copies") > 1)
    return (
        digests.join(originals, ["dataset", "sha256"])
        .where(path != col("original_path"))
        .select("path", "dataset", "uploaded_at", "original_path", "copies")
    )
