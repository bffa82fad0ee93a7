"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from ordermill.datasets import TIME, ShopTables
from ordermill.storage.folder import Folder

TABLES = ("products", "shop_orders", "order_items", "staged_files", "run_logs")


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Timestamps and decimals may be given as strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = {
        field.name: [
            _coerce_value(record.get(field.name), field.dataType) for record in records
        ]
        for field in schema
    }
    return pa.table(columns, to_arrow_schema(schema))


def _coerce_value(value, data_type):
    if isinstance(value, str) and data_type == TIME:
        return datetime.fromisoformat(value)
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return value


def make_shop(spark, uploaded_at="2025-03-05", **rows_by_dataset):
    """Build ShopTables from row dicts per dataset. Each dataset defaults to one source file."""

    def build_dataset_df(dataset):
        lineage = {
            "source_file": f"raw/{dataset.name}/a.csv",
            "uploaded_at": uploaded_at,
        }
        rows = [{**lineage, **row} for row in rows_by_dataset.get(dataset.name, [])]
        return create_df(spark, dataset.accepted_schema, rows)

    return ShopTables.build(build_dataset_df)


def rows(df, *columns):
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_shuffle_metrics(df):
    """Execute ``df`` and return (records written, partition count) for each shuffle in its plan."""
    df.collect()
    metrics = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append((records_written, node.numPartitions()))
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return metrics


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared to 12 significant digits.
    """
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _columns(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_row_multiset(table):
    def normalize_column(column):
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            return [
                None if value is None else float(f"{value:.12g}") for value in values
            ]
        return values

    return Counter(zip(*map(normalize_column, table.columns)))


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_before_commit(table):
    """Simulate a crash after the data files of ``table`` are written but before the commit."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table}/_versions"):
            raise RuntimeError("simulated crash")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
