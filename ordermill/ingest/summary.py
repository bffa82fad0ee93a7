"""Aggregate file validation results into the summaries and outcomes that drive the workflow."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, size, when

from ordermill.datasets import DATASETS, Dataset
from ordermill.functions.csv_text import split_records
from ordermill.ingest.headers import ERROR, REJECTED, VALIDATED
from ordermill.operators.frames import explode_structs, make_struct
from ordermill.quality.readiness import format_missing_datasets
from ordermill.sources.pieces import decode_chunk
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import materialize


class RunOutcome(StrEnum):
    """The final status of a workflow run. None of these indicates a failure."""

    NO_FILES = "no_files"
    NO_VALID_FILES = "no_valid_files"
    NOT_READY = "not_ready"
    TRANSFORMED = "transformed"


@dataclass(frozen=True)
class ValidationResult:
    """A run's overall result. ``validated`` is true if any file was checked, even if none passed."""

    validated: bool
    has_valid_files: bool

    @classmethod
    def of(cls, summary: DataFrame) -> ValidationResult:
        return cls(*summary.select("validated", "has_valid_files").first())

    def write(self, folder: Folder) -> None:
        """Write the result to ``result.json`` so that a scheduler can branch on it."""
        folder.write_text("result.json", json.dumps(asdict(self)))


def summarize(validation_results: DataFrame) -> DataFrame:
    """Count files by status for each dataset, and include the run's overall validation result."""
    status = col("status")

    def build_dataset_summary(dataset: Dataset) -> Column:
        in_dataset = col("dataset") == dataset.name
        return make_struct(
            dataset=dataset.name,
            files_found=count_if(in_dataset),
            files_validated=count_if(in_dataset & (status == VALIDATED)),
            files_rejected=count_if(in_dataset & (status == REJECTED)),
            files_error=count_if(in_dataset & (status == ERROR)),
            no_files_found=count_if(in_dataset) == 0,
            validated=count("*") > 0,
            has_valid_files=count_if(status == VALIDATED) > 0,
        )

    return validation_results.agg(explode_structs(map(build_dataset_summary, DATASETS)))


def compute_run_outcomes(
    listing: DataFrame, chunks_with_status: DataFrame
) -> DataFrame:
    """Compute the workflow outcome per upload time, assuming each batch triggers its own run.

    Accepted data persists across runs, so a dataset is missing only until its first record arrives.
    """
    is_valid = col("status") == VALIDATED
    is_first_chunk = col("bytes_before") == 0
    has_data = is_valid & (
        col("records_before") + size(split_records(decode_chunk())) > 1
    )
    batches = materialize(
        chunks_with_status.unionByName(
            listing.select("uploaded_at"), allowMissingColumns=True
        )
        .groupBy("uploaded_at")
        .agg(
            count_if(is_first_chunk).alias("listed_files"),
            count_if(is_first_chunk & is_valid).alias("valid_files"),
            *(
                bool_or((col("dataset") == d.name) & has_data).alias(d.name)
                for d in DATASETS
            ),
        )
    )

    def has_arrived(dataset: Dataset) -> Column:
        first_uploaded_at = (
            batches.where(col(dataset.name)).agg(F.min("uploaded_at")).scalar()
        )
        return col("uploaded_at") >= first_uploaded_at

    outcome = (
        when(~col("validated"), RunOutcome.NO_FILES.value)
        .when(col("valid_files") == 0, RunOutcome.NO_VALID_FILES.value)
        .when(col("missing_datasets") != "", RunOutcome.NOT_READY.value)
        .otherwise(RunOutcome.TRANSFORMED.value)
    )
    return batches.select(
        "uploaded_at",
        "listed_files",
        "valid_files",
        (col("listed_files") > 0).alias("validated"),
        format_missing_datasets(has_arrived).alias("missing_datasets"),
    ).withColumn("outcome", outcome)
