"""Generators for small synthetic test tables with a high density of edge cases.

Ids, timestamps and prices have low cardinality, so duplicates, conflicts, ties and orphans are common.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from ordermill.datasets import DATASETS, INTEGER, MONEY, TIME
from ordermill.sources.tables import RUN_LOGS, STAGED_FILES
from tests.support import create_arrow_table

EDGE_CASE_NAMES = [
    "Tops",
    "tops",
    " Tops ",
    "",
    'Say "hi", Bob',
    "Décor",
    "De\u0301cor",
    "Ａ",
    "😀",
    "NA",
]
TEXT_VALUES_BY_COLUMN = {
    "status": [
        "returned",
        "returned",
        "Returned",
        " returned",
        "shipped",
        "delivered",
        "",
    ],
    "category": [*EDGE_CASE_NAMES, "two\nlines", "two\r\nlines", "back\\slash"],
    "brand": [*EDGE_CASE_NAMES, "Acme", "Birch", "Cedar"],
    "department": ["Home", "Apparel"],
}
PRICES = ["0.00", "0.01", "-5.00", "5.00", "5.00", "19.99", "12345678901.23"]
ID_RANGES = {"order_id": 45, "user_id": 40, "product_id": 16, "num_of_item": 6}
# Cover a daylight-saving transition, a year end, a quarter end and one weekday over consecutive weeks.
DAYS = [
    *(datetime(2024, 3, 3) + timedelta(days=n) for n in (0, 5, 7, 9, 14)),
    *(
        datetime(2024, 12, 24) + timedelta(days=n)
        for n in (0, 1, 7, 8, 14, 21, 28, 35, 42)
    ),
    datetime(2025, 3, 31),
    datetime(2025, 4, 1),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(days=1, microseconds=-1),
]
BAD_VALUES = [
    "NA",
    "12,50",
    "$19.99",
    "2025-02-30T10:00:00",
    "9223372036854775808",
    "1" * 17,
]
ROW_COUNTS = {"products": 40, "orders": 90, "order_items": 400}


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    for dataset in DATASETS:
        rows = [
            _generate_accepted_row(rng, dataset)
            for _ in range(ROW_COUNTS[dataset.name])
        ]
        _write(
            folder, dataset.table, dataset.accepted_schema, rows + rng.sample(rows, 12)
        )
    _write(folder, "staged_files", STAGED_FILES, _generate_staged_files(rng))
    _write(folder, "run_logs", RUN_LOGS, _generate_run_logs(rng))


def write_empty_tables(folder):
    for dataset in DATASETS:
        _write(folder, dataset.table, dataset.accepted_schema, [])
    _write(folder, "staged_files", STAGED_FILES, [])
    _write(folder, "run_logs", RUN_LOGS, [])


def _write(folder, name, schema, rows):
    pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")


def _value(rng, dataset, field):
    if rng.random() < 0.08:
        return None
    if field.dataType == INTEGER:
        return rng.randrange(
            -1, ID_RANGES.get(field.name) or ROW_COUNTS[dataset.name] // 3
        )
    if field.dataType == MONEY:
        return rng.choice(PRICES)
    if field.dataType == TIME:
        return rng.choice(DAYS) + rng.choice(TIMES_OF_DAY)
    return rng.choice(TEXT_VALUES_BY_COLUMN.get(field.name, EDGE_CASE_NAMES))


def _generate_accepted_row(rng, dataset):
    row = {field.name: _value(rng, dataset, field) for field in dataset.schema}
    path = rng.choice(
        [f"raw/{dataset.name}/a.csv", f"raw/{dataset.name}/raw/b.csv", "RAW/c.csv"]
    )
    return {
        **row,
        "source_file": path,
        "uploaded_at": rng.choice(DAYS) + rng.choice(TIMES_OF_DAY),
    }


def _generate_csv_content(rng, dataset, records):
    fields = rng.sample(dataset.schema.fields, len(dataset.columns))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer, lineterminator=line_ending, quoting=rng.choice([0, 0, csv.QUOTE_ALL])
    )
    buffer.write(rng.choice(["", "", "\ufeff", line_ending, f"\ufeff{line_ending}"]))
    writer.writerow(field.name for field in fields)
    for _ in range(records):
        record = [
            _format_csv_value(rng, _value(rng, dataset, field)) for field in fields
        ]
        writer.writerow(rng.choice([record] * 10 + [record[:-3], [*record, "surplus"]]))
        buffer.write(line_ending * (rng.random() < 0.1))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _format_csv_value(rng, value):
    if rng.random() < 0.04:
        return rng.choice(BAD_VALUES)
    if isinstance(value, datetime):
        return value.isoformat(rng.choice("T ")) + rng.choice(
            ["", "", "Z", "+02:00", "-07:30"]
        )
    return value


def _generate_staged_files(rng):
    files = {}
    for dataset in DATASETS:
        folder = f"staging/{dataset.name}"
        header = ",".join(dataset.columns)
        for n in range(6):
            content = _generate_csv_content(
                rng, dataset, records=n * ROW_COUNTS[dataset.name] // 20
            )
            files[f"{folder}/{rng.choice(['', 'sub dir/', 'staging/'])}{n}.csv"] = (
                content
            )
        files |= {
            f"{folder}/copy/5.csv": content,
            f"{folder}/_copy+%20.csv": content,
            f"{folder}/upper.CSV": content,
            f"{folder}_old/1.csv": content,
            f"{folder}/empty.csv": "",
            f"{folder}/also empty.csv": "",
            f"{folder}/blank.csv": "\ufeff\r\n\n",
            f"{folder}/cut.csv": '"id","ord',
            f"{folder}/semicolons.csv": header.replace(",", ";") + "\n\n1;2\r\n1;2",
            f"{folder}/repeats.csv": f'{header},status,status,,id.1,id,"a\nb"\n1,2\n',
            f"{folder}/spaces.csv": f"\ufeff {header.upper()}\n",
        }
    uploads = [(path, rng.choice(DAYS[:9]), content) for path, content in files.items()]
    return [*uploads, ("elsewhere/notes.csv", DAYS[-1], "unlisted")]


def _generate_run_logs(rng):
    def generate_log_line():
        dataset = rng.choice(["orders", "Orders", None])
        file = f"orders/{rng.randrange(4)}é.csv"
        missing_columns = rng.choice([["id", "id", None, " ID"], [], None, ["cost"]])
        file_fields = {"dataset": dataset, "file": f"staging/{file}"}
        event = rng.choice(
            [
                {
                    **file_fields,
                    "status": rng.choice(["validated", "error", "Error", None]),
                },
                {
                    **file_fields,
                    "status": "rejected",
                    "missing_columns": missing_columns,
                    "extra_columns": ["x"],
                },
                {
                    "status": "invalid_references",
                    "invalid_count": rng.choice([3, -3, "3", 3.5]),
                },
                {
                    "source": f"staging/{file}",
                    "target": rng.choice(["raw/", "rejected/"]) + file,
                },
                {
                    "source": f"raw/{file}",
                    "destination": rng.choice([f"archive/{file}", None]),
                },
                {
                    "missing_datasets": [],
                    "attempt": rng.choice([1, True]),
                    "dataset": 7,
                },
                {"Status": "validated", "message": 'a "quoted"\tword'},
            ]
        )
        text = json.dumps(event)
        malformed_lines = ["", " ", text[:-1], f"{text}]", f"{text},{text}", "[1]", "7"]
        return rng.choice([text] * 12 + malformed_lines)

    paths = [
        f"logs/{stage}_{day + TIMES_OF_DAY[1]:%Y-%m-%dT%H-%M-%SZ}.json"
        for day in DAYS[:8]
        for stage in (
            "validation/validate",
            "transformation/transform",
            "validation/transform",
        )
    ]
    paths += ["logs/validation/validate_2024-02-30T10-00-00Z.json", "notes.json"]
    lines = [
        (path, line_number, generate_log_line())
        for path in paths
        for line_number in range(1, 15)
    ]
    return lines + rng.sample(lines, 40)
