import csv
import json
from pathlib import Path

import pytest

from ordermill.cli import main, discover_queries
from tests import golden

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def ordermill(capsys):
    def run(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out.strip()

    return run


def test_pipeline_end_to_end_from_staging_to_export(ordermill, tmp_path):
    (products_path, products_csv), *other_files = golden.FILES.items()
    golden.write_files(tmp_path, {products_path: products_csv})
    assert json.loads(ordermill("validate", tmp_path))["validated"] is True
    assert ordermill("transform", tmp_path) == "not_ready"

    golden.write_files(tmp_path, dict(other_files))
    ordermill("watch", tmp_path, "--basis", "item")
    assert json.loads(ordermill("status", tmp_path)) == {"archive": 3}

    export_dir = Path(ordermill("export", tmp_path, "--formats", "csv"))
    kpis_by_date = {
        row["order_date"]: (row["total_revenue"], row["return_rate"])
        for part_file in export_dir.glob("csv/order_kpis/*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    }
    assert kpis_by_date == {
        "2025-03-01": ("70.00", "0.3333"),
        "2025-03-02": ("48.00", "0.3333"),
    }

    assert "|Acme |1         |98.00  |" in ordermill("query", "top_brands", tmp_path)
    assert ordermill("query", "run_log_file_trace", tmp_path).count("|archived|") == 3


def test_query_writes_result_to_parquet(spark, ordermill, data_dir, tmp_path):
    ordermill("query", "top_brands", data_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_lists_all_queries_with_descriptions(ordermill):
    lines = ordermill("queries").splitlines()
    assert len(lines) == len(discover_queries())
    assert all(line.endswith(".") for line in lines)
