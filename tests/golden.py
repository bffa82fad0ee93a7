"""Golden dataset of eight synthetic order items whose KPIs can be verified by hand.

Items 2, 4 and 6 differ from their orders in status, date and customer respectively. Item 6 has no
price, item 7 no matching product and item 8 no matching order. Order 102's capitalised status does
not count as a return.
"""

from ordermill.sources.tables import STAGED_FILES
from tests.support import create_df

PRODUCT_HEADER = "id,sku,cost,category,name,brand,retail_price,department\n"
ORDER_HEADER = "order_id,user_id,status,created_at,returned_at,shipped_at,delivered_at,num_of_item\n"
ITEM_HEADER = (
    "id,order_id,user_id,product_id,status,created_at,shipped_at,delivered_at,returned_at,"
    "sale_price\n"
)

FILES = {
    "staging/products/a.csv": f"""{PRODUCT_HEADER}\
1,SKU-1,4.00,Books,Atlas,Acme,10.00,Media
2,SKU-2,9.00,Books,"The ""Big"" Guide, 2nd ed.",Birch,20.00,Media
3,SKU-3,15.00,Toys,Kite,Acme,40.00,Kids
""",
    "staging/orders/a.csv": f"""{ORDER_HEADER}\
100,7,delivered,2025-03-01T09:15:00,,2025-03-02T08:00:00,2025-03-03T12:00:00,3
101,8,returned,2025-03-01T23:50:00,2025-03-06T10:00:00,,,1
102,7,Returned,2025-03-02T10:05:00,,,,2
103,9,delivered,2025-03-02T11:00:00,,,,1
104,9,delivered,2025-03-02T12:00:00,,,,0
""",
    "staging/order_items/a.csv": f"""{ITEM_HEADER}\
1,100,7,1,delivered,2025-03-01T09:15:00,,,,10.00
2,100,7,2,returned,2025-03-01T09:15:00,,,,20.00
3,100,7,3,delivered,2025-03-01T09:15:00,,,,40.00
4,101,8,1,returned,2025-03-02T00:05:00,,,,12.00
5,102,7,3,delivered,2025-03-02T10:05:00,,,,36.00
6,102,6,3,delivered,2025-03-02T10:05:00,,,,
7,103,9,99,delivered,2025-03-02T11:00:00,,,,50.00
8,999,5,1,delivered,2025-03-02T12:00:00,,,,70.00
""",
}

EXPECTED_KPIS_BY_ORDER = [
    ("category", "2025-03-01", "Books", 42, 14, 1 / 3, None, None, None),
    ("category", "2025-03-01", "Toys", 40, 40, 0, None, None, None),
    ("category", "2025-03-02", "Toys", 36, 36, 0, None, None, None),
    ("order", "2025-03-01", "daily_summary", 82, None, 1 / 4, 2, 4, 2),
    ("order", "2025-03-02", "daily_summary", 36, None, 0, 1, 2, 1),
]


def uploads(spark, files, uploaded_at="2025-03-05"):
    """Create a DataFrame of staged files from a mapping of path to content."""
    return create_df(
        spark, STAGED_FILES, [(path, uploaded_at, text) for path, text in files.items()]
    )


def write_files(root, files):
    """Write files under ``root`` from a mapping of path to text or bytes."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
