"""Check each query's boundary cases against hand-computed results. All data is synthetic.

Product 1 has two versions (cost 4, then 6 from 10 January), so its sales match twice in the join.
Product 2 arrives after its sale. Order 1 is uploaded twice, the second time as returned, so item 1
fans out to four joined rows and item 2 to two.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from ordermill.cli import discover_queries
from ordermill.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sources.tables import RUN_LOGS, STAGED_FILES
from tests.golden import ORDER_HEADER
from tests.support import create_arrow_table, rows


def jan(day, *time):
    return datetime(2025, 1, day, *time)


MONTH = date(2025, 1, 1)
MONDAY = date(2025, 1, 6)
NEXT_MONDAY = date(2025, 1, 13)
TOY_PRODUCT = {"id": 1, "category": "Toys", "brand": "Acme", "department": "Kids"}
FIRST_ORDER = {"order_id": 1, "user_id": 7, "created_at": jan(6), "num_of_item": 2}
ROWS_BY_DATASET = {
    PRODUCTS: [
        (jan(1), TOY_PRODUCT | {"cost": 4}),
        (jan(10), TOY_PRODUCT | {"cost": 6}),
        (
            jan(7, 0, 0, 1),
            {"id": 2, "category": "Toys", "cost": 1, "department": "Kids"},
        ),
    ],
    ORDERS: [
        (jan(6), FIRST_ORDER | {"status": "shipped"}),
        (
            jan(9),
            FIRST_ORDER
            | {"status": "returned", "shipped_at": jan(6, 0, 0, 1, 999_999)}
            | {"delivered_at": jan(9), "returned_at": jan(8)},
        ),
        (
            jan(13),
            {"order_id": 2, "user_id": 7, "created_at": jan(13), "num_of_item": 3},
        ),
        (
            jan(13),
            {"order_id": 3, "user_id": 7, "created_at": "2025-03-01", "num_of_item": 0},
        ),
    ],
    ORDER_ITEMS: [
        (
            jan(day),
            {"id": item_id, "order_id": order_id, "product_id": product_id}
            | extra_fields,
        )
        for day, item_id, order_id, product_id, extra_fields in [
            (6, 1, 1, 1, {"sale_price": 10, "created_at": jan(6), "user_id": 7}),
            (6, 2, 1, 2, {"sale_price": 5, "created_at": jan(6), "user_id": 8}),
            (13, 3, 2, 1, {"sale_price": 20, "created_at": jan(10), "user_id": 9}),
            (13, 4, 2, 99, {"sale_price": 3, "created_at": jan(13)}),
            (13, 5, 99, 99, {"sale_price": 2}),
        ]
    ],
}
LOG_LINES = [
    (6, '{"status": "error", "status": "validated", "nested": {"a": 1, "a": 2}}'),
    (6, '{"source": "staging/a.csv", "target": "raw/a.csv", "status": null}'),
    (6, '{"status": "validated"} trailing'),
    (
        7,
        '{"status": "rejected", "dataset": "orders", "file": "b", "extra_columns": ["x", "x"]}',
    ),
    (7, '{"source": "staging/a.csv", "target": "raw/a.csv"}'),
    (8, '{"source": "raw/a.csv", "destination": "archive/a.csv"}'),
]

# Each case is (query name, row filter, selected columns, expected rows).
CASES = [
    (
        "category_margin_as_of",
        "true",
        "item_rows revenue margin",
        [(3, 35, 6 + 4 + 14)],
    ),
    (
        "revenue_bridge",
        "true",
        "*",
        [(jan(6), 15, 0, 0, 35, 50), (jan(13), 25, 2, 3, 20, 40)],
    ),
    (
        "fulfilment_times",
        "true",
        "stage p50_seconds",
        [("deliver", 259_198), ("ship", 1)],
    ),
    (
        "daily_kpi_restatements",
        "order_date = '2025-01-06'",
        "known_at added_revenue orders_so_far share_of_final",
        [
            (jan(6), 10, 1, 0.2),
            (jan(7, 0, 0, 1), 5, 1, 0.3),
            (jan(9), 15, 1, 0.6),
            (jan(10), 20, 1, 1.0),
        ],
    ),
    (
        "daily_net_revenue",
        "true",
        "booking_date net_revenue",
        [(MONDAY, 50), (date(2025, 1, 8), -25), (NEXT_MONDAY, 40)],
    ),
    (
        "rolling_order_kpis",
        "order_date = '2025-01-13'",
        "window_days revenue total_orders unique_customers return_rate",
        [(7, 40, 1, 1, 0), (28, 90, 2, 1, 3 / 8)],
    ),
    (
        "kpi_rollup",
        "level = 'total'",
        "grain revenue total_orders unique_customers",
        [
            ("month", 90, 2, 1),
            ("quarter", 90, 2, 1),
            ("week", 40, 1, 1),
            ("week", 50, 1, 1),
        ],
    ),
    ("top_brands_per_category", "true", "*", [(MONTH, "Toys", 1, "Acme", 80, 80 / 90)]),
    (
        "product_revenue_pareto",
        "true",
        "*",
        [(1, 1, 80, 80, 80 / 90), (2, 2, 10, 90, 1)],
    ),
    ("order_value_distribution", "true", "*", [(MONTH, 2, 45, 40, 50, 50)]),
    (
        "customer_cohort_retention",
        "true",
        "*",
        [(MONTH, 0, 1, 1, 1), (MONTH, 2, 1, 1, 1)],
    ),
    (
        "linked_customer_accounts",
        "true",
        "*",
        [(7, 7, 3, 2), (8, 7, 3, 1), (9, 7, 3, 1)],
    ),
    (
        "order_item_count_check",
        "true",
        "*",
        [(2, 3, 2, "too_few"), (3, 0, 0, "no_items")],
    ),
    (
        "order_timeline_violations",
        "true",
        "dataset id faulty_columns",
        [("order_items", 5, "created_at"), ("orders", 1, "returned_at")],
    ),
    (
        "orphan_wait_times",
        "reference = 'products'",
        "state wait_days item_rows",
        [("late", 2, 1), ("never", None, 2), ("present", 0, 2)],
    ),
    (
        "duplicate_key_report",
        "true",
        "*",
        [("orders", 1, 2, 2, 2, False), ("products", 1, 2, 2, 2, False)],
    ),
    (
        "kpi_basis_reconciliation",
        "kpi_date = '2025-01-06'",
        "*",
        [(MONDAY, 50, 50, 3, 0, 1, 2, True)],
    ),
    (
        "column_profile",
        "column_name = 'brand'",
        "*",
        [("products", MONTH, "brand", 3, 1, 1)],
    ),
    (
        "dataset_readiness",
        "order_rows = 1",
        "item_rows missing_datasets",
        [(0, "products,order_items"), (2, "products")],
    ),
    (
        "product_version_history",
        "id = 1",
        "version_no cost valid_from valid_to",
        [(1, 4, jan(1), jan(10)), (2, 6, jan(10), None)],
    ),
    (
        "batch_touched_dates",
        "order_date = '2025-01-06'",
        "uploaded_at",
        [(jan(6),), (jan(7, 0, 0, 1),), (jan(9),), (jan(10),)],
    ),
    (
        "run_log_events",
        "line_no <= 3",
        "kind",
        [("malformed",), ("moved",), ("validated",)],
    ),
    (
        "run_log_file_trace",
        "true",
        "state wait_seconds",
        [("archived", 86400), ("replaced", None)],
    ),
    (
        "run_log_rejection_causes",
        "true",
        "*",
        [(MONTH, "orders", "extra", "x", 1, jan(7))],
    ),
    (
        "csv_type_inference",
        "value_count > 0",
        "column_name inferred_type drifted",
        [
            ("order_id", "integer", False),
            ("status", "integer", False),
            ("user_id", "money", True),
        ],
    ),
    (
        "workflow_run_outcomes",
        "true",
        "valid_files outcome",
        [(0, "no_files"), (1, "not_ready")],
    ),
]


def write_shop(folder, rows_by_dataset):
    for dataset, uploads in rows_by_dataset.items():
        records = [
            row | {"source_file": "raw/a.csv", "uploaded_at": ts} for ts, row in uploads
        ]
        write_table(folder, dataset.table, dataset.accepted_schema, records)


def write_table(folder, name, schema, records):
    pq.write_table(create_arrow_table(schema, records), folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    write_shop(folder, ROWS_BY_DATASET)
    log_rows = [
        (f"logs/validation/validate_2025-01-0{day}T00-00-00Z.json", line_no, text)
        for line_no, (day, text) in enumerate(LOG_LINES, start=1)
    ]
    write_table(folder, "run_logs", RUN_LOGS, log_rows)
    orders_file = ("staging/orders/a.csv", jan(2), f"{ORDER_HEADER}1,7,0\n2,7.5,0\n")
    write_table(
        folder, "staged_files", STAGED_FILES, [("notes.txt", jan(1), ""), orders_file]
    )
    return str(folder)


@pytest.mark.parametrize(
    ("name", "where", "columns", "answer"), CASES, ids=[c[0] for c in CASES]
)
def test_query_matches_hand_computed_result(
    spark, tables, name, where, columns, answer
):
    assert (
        rows(discover_queries()[name](spark, tables).where(where), *columns.split())
        == answer
    )


def test_daily_revenue_at_exactly_half_or_twice_baseline_is_flagged(spark, tmp_path):
    mondays = ["01-06", "01-13", "01-20", "01-27", "02-03", "02-10", "02-17"]
    sales = [
        (
            jan(1),
            {
                "order_id": n,
                "product_id": 1,
                "created_at": f"2025-{day}",
                "sale_price": price,
            },
        )
        for n, (day, price) in enumerate(zip(mondays, [8, 9, 11, 12, 5, 18, "19.99"]))
    ]
    write_shop(
        tmp_path, {PRODUCTS: [(jan(1), TOY_PRODUCT)], ORDERS: sales, ORDER_ITEMS: sales}
    )
    result_df = discover_queries()["daily_revenue_anomalies"](spark, str(tmp_path))
    assert [
        row[1:] for row in rows(result_df, "order_date", "baseline", "verdict")
    ] == [
        *[(None, "unknown")] * 4,
        (10, "low"),
        (9, "high"),
        (10, "normal"),
    ]
