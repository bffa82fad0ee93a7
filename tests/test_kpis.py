import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, explode, expr

from ordermill.datasets import ShopTables
from ordermill.functions.money import rounded_ratio
from ordermill.ingest.headers import validate_headers
from ordermill.ingest.records import parse_accepted_files
from ordermill.kpis import daily, totals
from ordermill.kpis.export import FORMATS, KpiExport
from ordermill.kpis.sales import Basis
from ordermill.kpis.store import CATEGORY_KPIS, KpiTable
from ordermill.quality.integrity import build_integrity_report
from ordermill.sources.pieces import files_to_chunks
from ordermill.storage.scratch import materialize
from tests import golden
from tests.support import create_df, make_shop, rows

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture(scope="module")
def shop(spark):
    parsed = parse_accepted_files(
        validate_headers(files_to_chunks(golden.uploads(spark, golden.FILES)))
    )
    return ShopTables.build(lambda dataset: materialize(parsed[dataset]))


def test_kpis_with_order_attribution(shop):
    assert rows(daily.category_kpis(shop)) == [
        ("Books", FIRST, 42, 14, 1 / 3),
        ("Toys", FIRST, 40, 40, 0),
        ("Toys", SECOND, 36, 36, 0),
    ]
    assert rows(daily.order_kpis(shop)) == [
        (FIRST, "daily_summary", 2, 82, 4, 1 / 4, 2),
        (SECOND, "daily_summary", 1, 36, 2, 0, 1),
    ]


def test_kpis_with_item_attribution(shop):
    assert rows(daily.category_kpis(shop, Basis.ITEM)) == [
        ("Books", FIRST, 30, 15, 1 / 2),
        ("Books", SECOND, 12, 12, 1),
        ("Toys", FIRST, 40, 40, 0),
        ("Toys", SECOND, 36, 36, 0),
    ]
    assert rows(daily.order_kpis(shop, Basis.ITEM)) == [
        (FIRST, "daily_summary", 1, 70, 3, 1 / 3, 1),
        (SECOND, "daily_summary", 2, 48, 3, 1 / 3, 3),
    ]


def test_hourly_and_all_time_totals(shop):
    hours = [
        datetime(2025, 3, 1, 9),
        datetime(2025, 3, 1, 23),
        datetime(2025, 3, 2, 10),
    ]
    assert rows(totals.hourly_revenue(shop)) == list(zip(hours, [70, 12, 36]))
    assert rows(totals.orders_per_hour(shop)) == [(hour, 1) for hour in hours]
    assert rows(totals.top_brands(shop)) == [("Acme", 1, 98, 5), ("Birch", 2, 20, 1)]
    assert rows(totals.category_revenue(shop)) == [("Books", 3, 42), ("Toys", 3, 76)]


def test_orphans_are_reported_unless_a_dataset_is_empty(shop):
    report = rows(build_integrity_report(shop), "reference", "invalid_count")
    assert report == [("orders", 1), ("products", 1)]
    shop_without_products = ShopTables(
        shop.products.where("id < 0"), shop.orders, shop.order_items
    )
    assert build_integrity_report(shop_without_products).isEmpty()


def test_kpis_count_duplicates_without_materializing_join_fanout(spark):
    base_shop = make_shop(
        spark,
        products=[{"id": 1, "category": "Toys"}],
        orders=[{"order_id": 1, "user_id": 1, "created_at": "2025-03-01"}],
        order_items=[{"id": 1, "order_id": 1, "product_id": 1, "sale_price": 2}],
    )
    duplicated_shop = ShopTables.build(
        lambda dataset: base_shop[dataset].withColumn(
            "n", explode(expr("sequence(1, 100000)"))
        )
    )
    assert rows(daily.category_kpis(duplicated_shop)) == [
        ("Toys", FIRST, 2 * 10**15, 2, 0)
    ]
    assert rows(daily.order_kpis(duplicated_shop)) == [
        (FIRST, "daily_summary", 1, 2 * 10**15, 10**15, 0, 1)
    ]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    cases = [("3", 160), ("-3", 160), ("-0.01", 201), ("9999999999999999.99", 1)]
    just_below_tie = ("249999999999999.99", 5 * 10**18)
    amounts_df = create_df(
        spark, "amount decimal(28,2), count long", [*cases, just_below_tie]
    )
    ratio_col = rounded_ratio(col("amount"), col("count"), daily.ROUNDED_PRICE)
    with localcontext(prec=60):
        for amount, count, rounded in amounts_df.select("*", ratio_col).collect():
            assert rounded == (amount / count).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )


def test_upsert_replaces_whole_rows_and_quarantines_null_keys(spark, folder):
    schema = CATEGORY_KPIS.schema()
    table = KpiTable(folder, CATEGORY_KPIS.keys, schema)
    unchanged_rows = [
        ("Books", "2025-02-01", 1, 1.0, 0.0),
        ("Toys", "2025-03-01", 2, 2.0, 0.0),
    ]
    updated_row = ("Books", "2025-03-01", None, None, 1.0)
    null_key_row = (None, "2025-03-01", 9, 9.0, 0.0)
    assert (
        table.upsert(
            create_df(
                spark, schema, [*unchanged_rows, ("Books", "2025-03-01", 3, 3.0, 0.0)]
            )
        )
        == 0
    )
    february_files = table.table.read({"2025-02"}).inputFiles()

    for _ in range(2):
        assert table.upsert(create_df(spark, schema, [updated_row, null_key_row])) == 1
        assert rows(table.read()) == [unchanged_rows[0], updated_row, unchanged_rows[1]]
        assert rows(table.set_aside()) == [null_key_row]
    assert table.table.read({"2025-02"}).inputFiles() == february_files


def test_export_preserves_values_and_replaces_previous_version(spark, folder):
    names = [None, "", " a ", 'b,"c"', "d\ne", "f\r\ng", "h\\", "\\N", "#i", "é", '""']
    kpis_df = create_df(
        spark, "name string, rate double", [(n, 1 / 3) for n in names] + [(None, None)]
    )
    export = KpiExport(folder)
    export.write({"kpis": kpis_df.limit(1)})
    export.write({"kpis": kpis_df})
    assert json.loads(folder.read_text("current.json")) == {"folder": "000002"}
    for file_format in FORMATS:
        assert rows(export.read("kpis", file_format)) == rows(kpis_df), file_format
