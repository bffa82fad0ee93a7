"""End-to-end tests for the pipeline jobs. All uploads, including invalid ones, are synthetic."""

import json
import os
from datetime import date

import pytest
from pyspark.sql.functions import col, dayofmonth

from ordermill.datasets import DATASETS, ORDERS
from ordermill.history.current import CurrentStateTable
from ordermill.history.loads import build_upload_period_filters
from ordermill.history.sql import ORDER_HISTORY_MERGE, latest_records_sql
from ordermill.ingest.summary import RunOutcome
from ordermill.kpis.sales import Basis
from ordermill.kpis.sql import ROUNDED_RETURN_RATE
from ordermill.kpis.store import CATEGORY_KPIS
from ordermill.logs.analysis import trace_files
from ordermill.logs.audit import TRANSFORMATION, VALIDATION
from ordermill.plans.backfill import backfill
from ordermill.plans.drill import stop_between_kpi_writes
from ordermill.plans.lake import Corrections, Lake
from ordermill.plans.restore import restore
from ordermill.plans.sql import build_sales_sql, build_kpi_tables_sql
from ordermill.plans.transformation import transform
from ordermill.plans.validation import validate
from ordermill.plans.workflow import run_workflow
from ordermill.sources.logs import read_log_folder
from ordermill.sources.staging import StagingFolder, StagingTable
from ordermill.sources.tables import read_orders, read_shop
from tests import golden
from tests.golden import write_files
from tests.support import (
    assert_matches_sql,
    crash_before_commit,
    create_df,
    make_shop,
    rows,
)

INVALID_FILES = {
    "staging/orders/short.csv": "order_id,colour\n\n1,red\n",
    "staging/orders/empty.csv": "",
    "staging/orders/notes.txt": "not an upload",
}


@pytest.fixture
def lake(folder):
    return Lake(folder)


def get_file_zones(lake):
    locations_df = lake.locate(StagingFolder(lake.root).listing())
    return {
        path.removeprefix("staging/"): (zone, count)
        for path, zone, _, count in rows(locations_df)
    }


def read_audit_events(lake, stage, event, *fields):
    return rows(lake.audit.read(stage).where(col("event") == event), *fields)


def test_only_valid_files_are_processed(lake, tmp_path):
    write_files(tmp_path, golden.FILES | INVALID_FILES)
    assert run_workflow(lake) is RunOutcome.TRANSFORMED

    assert rows(lake.stored_kpis()) == golden.EXPECTED_KPIS_BY_ORDER
    assert get_file_zones(lake) == {
        "products/a.csv": ("archive", 3),
        "orders/a.csv": ("archive", 5),
        "order_items/a.csv": ("archive", 8),
        "orders/short.csv": ("rejected", 0),
        "orders/empty.csv": ("staging", 0),
        "orders/notes.txt": ("staging", 0),
    }
    quarantined = rows(lake.quarantine.read(), "line_no", "line_text")
    assert quarantined == [(1, "order_id,colour"), (3, "1,red")]
    assert read_audit_events(lake, VALIDATION, "rejected", "extra_columns") == [
        (["colour"],)
    ]
    assert read_audit_events(lake, VALIDATION, "error", "error") == [
        ("the file has no header",)
    ]
    orphan_counts = read_audit_events(
        lake, VALIDATION, "invalid_references", "reference", "invalid_count"
    )
    assert orphan_counts == [("orders", 1), ("products", 1)]
    assert rows(trace_files(read_log_folder(lake.root)), "state") == [("archived",)] * 3

    stored_files = lake.stored_kpis().inputFiles()
    assert run_workflow(lake) is RunOutcome.NO_FILES
    assert lake.stored_kpis().inputFiles() == stored_files
    assert len(read_audit_events(lake, VALIDATION, "validated")) == 3


def test_run_without_uploads_ends_cleanly(lake, tmp_path):
    assert run_workflow(lake) is RunOutcome.NO_FILES
    assert (
        json.loads((tmp_path / "validation/result.json").read_text())["validated"]
        is False
    )
    assert len(read_audit_events(lake, VALIDATION, "no_files_found")) == 3
    assert lake.stored_kpis().isEmpty()


def test_run_with_only_invalid_uploads_stores_no_kpis(lake, tmp_path):
    write_files(tmp_path, INVALID_FILES)
    assert run_workflow(lake) is RunOutcome.NO_VALID_FILES
    assert not (tmp_path / "tables").exists()


def test_files_stay_pending_until_every_dataset_has_rows(lake, tmp_path):
    products_path = "staging/products/a.csv"
    write_files(tmp_path, golden.FILES | {products_path: golden.PRODUCT_HEADER})
    os.utime(tmp_path / products_path, (0, 0))
    assert run_workflow(lake) is RunOutcome.NOT_READY
    assert read_audit_events(
        lake, TRANSFORMATION, "datasets_missing", "missing_datasets"
    ) == [(["products"],)]
    assert set(get_file_zones(lake).values()) == {("raw", 0)}
    assert lake.stored_kpis().isEmpty()

    write_files(tmp_path, {products_path: golden.FILES[products_path]})
    assert run_workflow(lake) is RunOutcome.TRANSFORMED
    assert rows(lake.stored_kpis()) == golden.EXPECTED_KPIS_BY_ORDER
    assert get_file_zones(lake)["products/a.csv"] == ("archive", 3)


def test_new_upload_replaces_pending_file_with_same_path(lake, tmp_path):
    products_path, orders_path, items_path = golden.FILES
    write_files(
        tmp_path,
        {
            orders_path: golden.FILES[orders_path] + "999,5\n",
            items_path: golden.FILES[items_path],
        },
    )
    os.utime(tmp_path / orders_path, (1000, 1000))
    assert run_workflow(lake) is RunOutcome.NOT_READY

    # Reuse the mtime so the change to the orders file is detectable only by its size.
    write_files(
        tmp_path, {path: golden.FILES[path] for path in (products_path, orders_path)}
    )
    os.utime(tmp_path / orders_path, (1000, 1000))
    write_files(tmp_path, {items_path: "a rejected version replaces nothing"})
    assert run_workflow(lake) is RunOutcome.TRANSFORMED
    assert rows(lake.stored_kpis()) == golden.EXPECTED_KPIS_BY_ORDER
    assert read_audit_events(lake, VALIDATION, "replaced", "file") == [(orders_path,)]
    orphan_counts = read_audit_events(
        lake, VALIDATION, "invalid_references", "reference", "invalid_count"
    )
    assert orphan_counts == [("orders", 1), ("products", 1)]
    archived = rows(lake.archive.files.read(), "path", "content")
    assert archived == sorted(
        (path, text.encode()) for path, text in golden.FILES.items()
    )


def test_uploads_are_restored_byte_for_byte_from_lake(folder, tmp_path):
    lake = Lake(folder / "lake")
    source = StagingFolder(folder / "source", piece_bytes=200)
    edge_case_csv = (
        b"\xef\xbb\xbf\r\n"
        + golden.PRODUCT_HEADER.encode()
        + b"x,caf\xe9,,,,,,,surplus\r\n\n"
    )
    expected_files = {path: text.encode() for path, text in golden.FILES.items()}
    expected_files |= {
        "staging/products/_odd/a.csv": edge_case_csv,
        "staging/orders/short.csv": b"order_id\n1",
    }
    write_files(tmp_path / "source", expected_files | {"staging/orders/empty.csv": ""})

    def restore_and_read():
        zones = sorted(
            zone for (zone,) in rows(restore(lake, folder / "target"), "zone")
        )
        files = (path for path in (tmp_path / "target").rglob("*") if path.is_file())
        return zones, {
            str(f.relative_to(tmp_path / "target")): f.read_bytes() for f in files
        }

    validate(lake, source)
    assert restore_and_read() == ([*["raw"] * 4, "rejected"], expected_files)
    rejected_file = tmp_path / "target/staging/orders/short.csv"
    original_mtime = rejected_file.stat().st_mtime_ns
    transform(lake)
    assert restore_and_read() == ([*["archive"] * 4, "rejected"], expected_files)
    assert rejected_file.stat().st_mtime_ns == original_mtime
    rejected_file.write_text("edited since")
    with pytest.raises(Exception, match="exists with other content"):
        restore_and_read()


def test_product_update_without_kpi_impact_skips_rewrite(spark, lake):
    sale = {
        "id": 1,
        "order_id": 1,
        "product_id": 1,
        "created_at": "2025-01-01",
        "sale_price": 5,
    }
    product = {"id": 1, "category": "Toys"}
    transform(
        lake, make_shop(spark, products=[product], orders=[sale], order_items=[sale])
    )
    kpi_table = lake.kpi_table(CATEGORY_KPIS)
    transform(lake, make_shop(spark, "2025-04-01", products=[product | {"cost": 3}]))
    assert kpi_table.table.version == 1
    transform(lake, make_shop(spark, "2025-04-02", products=[product, product]))
    assert rows(kpi_table.read(), "daily_revenue") == [(10,)]


@pytest.mark.parametrize(
    "order_ids, orphans", [((102, 102, 555, 556), 2), ((555, 556, ""), 3)]
)
def test_new_items_are_checked_against_archived_orders(spark, lake, order_ids, orphans):
    lake.archive.store(
        make_shop(spark, products=[{"id": 1}], orders=[{"order_id": 102}])
    )
    items_csv = golden.ITEM_HEADER + "".join(
        f"900,{order_id},7,1\n" for order_id in order_ids
    )
    validate(
        lake,
        StagingTable(golden.uploads(spark, {"staging/order_items/b.csv": items_csv})),
    )
    orphan_counts = read_audit_events(
        lake, VALIDATION, "invalid_references", "reference", "invalid_count"
    )
    assert orphan_counts == [("orders", orphans)]


def test_late_arriving_products_and_order_corrections_restate_daily_kpis(spark, lake):
    run_workflow(lake, StagingTable(golden.uploads(spark, golden.FILES)))
    late_files = {
        "staging/products/b.csv": f"{golden.PRODUCT_HEADER}99,,,,,,,",
        "staging/orders/b.csv": f"{golden.ORDER_HEADER}102,7,returned,2025-04-01T10:05:00,,,,2",
    }
    run_workflow(lake, StagingTable(golden.uploads(spark, late_files, "2025-04-05")))

    first_day_kpis = [
        row for row in golden.EXPECTED_KPIS_BY_ORDER if row[1] == "2025-03-01"
    ]
    assert set(rows(lake.stored_kpis())) == {
        *first_day_kpis,
        ("order", "2025-03-02", "daily_summary", 50, None, 0, 1, 1, 1),
        ("category", "2025-04-01", "Toys", 36, 36, 1, None, None, None),
        ("order", "2025-04-01", "daily_summary", 36, None, 1, 1, 2, 1),
    }
    assert read_audit_events(
        lake, TRANSFORMATION, "set_aside", "table", "row_count"
    ) == [("category_kpis", 1)]


@pytest.mark.parametrize(
    "table",
    [
        "raw/ledger",
        "tables/order_kpis",
        "archive/ledger",
        *(
            pytest.param(table, marks=pytest.mark.exhaustive)
            for table in ("rejected/lines", "raw/files", "raw/orders", "archive/index")
        ),
    ],
)
def test_restart_after_crash_matches_uninterrupted_run(lake, tmp_path, table):
    write_files(tmp_path, golden.FILES | INVALID_FILES)
    with crash_before_commit(table):
        run_workflow(lake)
    assert lake.archive.rows().products.isEmpty()

    assert run_workflow(Lake.open(lake.root)) is RunOutcome.TRANSFORMED
    assert rows(lake.stored_kpis()) == golden.EXPECTED_KPIS_BY_ORDER
    assert [lake.archive.rows()[dataset].count() for dataset in DATASETS] == [3, 5, 8]
    assert lake.quarantine.read().count() == 2
    assert (lake.archive.files.read().count(), lake.rejected_files.read().count()) == (
        3,
        1,
    )


def test_simulated_crash_writes_only_category_kpi_table(spark, lake):
    stop_between_kpi_writes(
        lake.root, StagingTable(golden.uploads(spark, golden.FILES))
    )
    assert lake.kpi_table(CATEGORY_KPIS).read().count() == 3
    assert (
        not (lake.root / "tables/order_kpis").exists()
        and not (lake.root / "archive").exists()
    )


def test_failed_file_load_is_retried(spark, lake):
    class FailingStagingTable(StagingTable):
        def read(self, files, scratch):
            return super().read(files, scratch).where(col("dataset") != "orders")

    uploads_df = golden.uploads(spark, golden.FILES)
    validate(lake, FailingStagingTable(uploads_df))
    validate(lake, StagingTable(uploads_df))
    assert rows(lake.raw.ledger.read(), "run_no", "dataset", "status") == [
        (1, "order_items", "validated"),
        (1, "orders", "error"),
        (1, "products", "validated"),
        (2, "orders", "validated"),
    ]


def test_uploads_with_same_path_in_one_batch_are_tracked_separately(spark, lake):
    path = "staging/products/a.csv"
    invalid_df = golden.uploads(spark, {path: "id,colour\n1,red"}, "2025-03-01")
    corrected_df = golden.uploads(spark, {path: golden.FILES[path]}, "2025-03-02")
    validate(lake, StagingTable(invalid_df.union(corrected_df)))
    ledger_rows = rows(lake.raw.ledger.read(), "status", "record_count")
    assert ledger_rows == [("rejected", None), ("validated", 3)]
    assert rows(lake.locate(StagingTable(corrected_df).listing()), "zone") == [("raw",)]


def test_out_of_order_and_replayed_batches_match_single_run(spark, folder, awkward_dir):
    shop = read_shop(spark, awkward_dir)
    lake = Lake(folder, Basis.ITEM, Corrections.LATER_UPLOAD)
    assert (
        transform(lake, shop.where(dayofmonth("uploaded_at") % 2 == 1))
        is RunOutcome.TRANSFORMED
    )
    assert transform(lake, shop) is RunOutcome.TRANSFORMED
    assert transform(lake, shop) is RunOutcome.NO_FILES

    latest_subqueries = (
        latest_records_sql(d.table, d.id_column) for d in reversed(DATASETS)
    )
    expected_sql = f"WITH sales AS {build_sales_sql(*latest_subqueries, basis='i')} {build_kpi_tables_sql(ROUNDED_RETURN_RATE)}"
    assert_matches_sql(lake.stored_kpis(), expected_sql, awkward_dir)


def test_item_reassigned_to_order_in_another_month_is_removed_from_old_date(
    spark, lake
):
    item = {"id": 1, "product_id": 1, "sale_price": 5}
    initial_batch = make_shop(
        spark,
        products=[{"id": 1, "category": "Toys"}],
        orders=[{"order_id": n, "created_at": f"2025-0{n}-01"} for n in (1, 2, 3)],
        order_items=[{**item, "order_id": 1}, {**item, "id": 2, "order_id": 2}],
    )
    transform(lake, initial_batch)
    kpi_table = lake.kpi_table(CATEGORY_KPIS)
    february_files = kpi_table.table.read({"2025-02"}).inputFiles()

    transform(
        lake, make_shop(spark, "2025-04-01", order_items=[{**item, "order_id": 3}])
    )
    assert rows(kpi_table.read(), "order_date") == [("2025-02-01",), ("2025-03-01",)]
    assert kpi_table.table.read({"2025-02"}).inputFiles() == february_files

    stale_rows = [("Toys", day, 1, 1.0, 0.0) for day in ("2024-12-31", "2025-01-01")]
    kpi_table.upsert(create_df(spark, CATEGORY_KPIS.schema(), stale_rows))
    for _ in range(2):
        backfill(lake, date(2025, 1, 1), date(2025, 1, 31), layouts=[CATEGORY_KPIS])
        dates = rows(kpi_table.read(), "order_date")
        assert dates == [("2024-12-31",), ("2025-02-01",), ("2025-03-01",)]


def test_lake_rejects_conflicting_rules(folder):
    Lake(folder, Basis.ITEM).fix_rules()
    assert Lake.open(folder).basis is Basis.ITEM
    with pytest.raises(ValueError, match="other rules"):
        Lake(folder).fix_rules()


def test_current_state_merge_is_idempotent_and_independent_of_load_order(
    spark, folder, awkward_dir
):
    orders_df = read_orders(spark, awkward_dir)
    state_table = CurrentStateTable(folder, ORDERS)
    early_filter, late_filter = build_upload_period_filters([orders_df], 2)
    for batch_df in (
        orders_df.where(late_filter),
        orders_df.where(early_filter),
        orders_df,
    ):
        state_table.merge(batch_df)
    assert_matches_sql(
        state_table.read().drop("source_file"), ORDER_HISTORY_MERGE, awkward_dir
    )


def test_single_order_correction_rewrites_only_affected_files(spark, folder):
    state_table = CurrentStateTable(folder, ORDERS)
    state_table.merge(
        make_shop(spark, orders=[{"order_id": n} for n in range(16_000)]).orders
    )
    files_before = set(state_table.read().inputFiles())
    state_table.merge(make_shop(spark, "2025-03-06", orders=[{"order_id": 5}]).orders)
    rewritten_files = set(state_table.read().inputFiles()) - files_before
    assert (
        spark.read.parquet(*rewritten_files).count(),
        state_table.read().count(),
    ) == (1024, 16_000)
