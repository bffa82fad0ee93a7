"""Check that queries return the same results from a staging folder as from a staging table."""

import os
from datetime import UTC
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.cli import discover_queries
from ordermill.ingest.sql import DUPLICATE_UPLOADS, FILE_INVENTORY
from ordermill.plans.sql import STAGED_FILES_TO_KPIS
from ordermill.streaming.sql import UPLOAD_TRIGGERED_KPIS
from tests.golden import write_files
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def unpacked(awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("unpacked")
    for upload in pq.read_table(Path(awkward_dir, "staged_files.parquet")).to_pylist():
        write_files(root, {upload["path"]: upload["content"]})
        os.utime(
            root / upload["path"],
            (0, upload["uploaded_at"].replace(tzinfo=UTC).timestamp()),
        )
    return str(root)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("file_inventory", FILE_INVENTORY),
        ("duplicate_uploads", DUPLICATE_UPLOADS),
        ("staged_files_to_kpis", STAGED_FILES_TO_KPIS),
        pytest.param(
            "upload_triggered_kpis", UPLOAD_TRIGGERED_KPIS, marks=pytest.mark.exhaustive
        ),
    ],
    ids=lambda value: value if value.isidentifier() else "",
)
def test_staging_folder_results_match_staging_table(
    spark, awkward_dir, unpacked, name, statement
):
    assert_matches_sql(
        discover_queries()[name](spark, unpacked), statement, awkward_dir
    )
