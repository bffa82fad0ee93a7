"""Run the jobs and queries from the command line."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordermill.datasets import ORDER_ITEMS, ORDERS
from ordermill.kpis.export import FORMATS
from ordermill.kpis.sales import Basis
from ordermill.kpis.store import KPI_LAYOUTS
from ordermill.plans.backfill import backfill
from ordermill.plans.lake import Corrections, Lake
from ordermill.plans.restore import restore
from ordermill.plans.transformation import transform
from ordermill.plans.validation import validate
from ordermill.plans.workflow import run_workflow
from ordermill.session import build_session
from ordermill.sources.staging import StagingFolder
from ordermill.sources.tables import RUN_LOGS, read_products, read_shop, stream_table
from ordermill.storage.folder import Folder
from ordermill.streaming.orders import ItemsWithOrders, OrderStatuses, OrphanAlerts
from ordermill.streaming.sales import BrandLeaderboard, HourlyKpis
from ordermill.streaming.uploads import RejectionRates, ReplayFilter, UploadWorkflow

_QUERY_PACKAGES = (
    "kpis",
    "plans",
    "ingest",
    "quality",
    "history",
    "reports",
    "logs",
    "streaming",
    "sketches",
    "models",
)

_ITEMS = (ORDER_ITEMS.table, ORDER_ITEMS.accepted_schema)
_ORDERS = (ORDERS.table, ORDERS.accepted_schema)
_STREAM_JOBS = {
    "hourly-kpis": (HourlyKpis, [_ITEMS]),
    "top-brands": (BrandLeaderboard, [_ITEMS]),
    "replay-filter": (ReplayFilter, [_ITEMS]),
    "order-status": (OrderStatuses, [_ORDERS]),
    "items-with-orders": (ItemsWithOrders, [_ITEMS, _ORDERS]),
    "orphan-alerts": (OrphanAlerts, [_ITEMS, _ORDERS]),
    "rejection-rates": (RejectionRates, [("run_logs", RUN_LOGS)]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function that answers a question about a data folder, by name."""
    modules = [
        import_module(f"ordermill.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _validate(args: Namespace) -> None:
    """judge the new CSV files in ROOT/staging and route them to raw or rejected"""
    print(json.dumps(asdict(validate(_lake(args)))))


def _transform(args: Namespace) -> None:
    """update both KPI tables with the accepted files, then archive those"""
    lake = _lake(args)
    print(transform(lake, read_shop(lake.spark, args.data) if args.data else None))


def _run(args: Namespace) -> None:
    """validate and transform in one go; also resumes a run that was stopped"""
    print(run_workflow(_lake(args)))


def _watch(args: Namespace) -> None:
    """validate and transform whenever files appear in ROOT/staging"""
    _run_streaming_query(UploadWorkflow(_lake(args)).folder_writer(), args.every)


def _backfill(args: Namespace) -> None:
    """recompute a range of order dates from the archive"""
    backfill(_lake(args), args.first, args.last)


def _export(args: Namespace) -> None:
    """save both KPI tables as files under ROOT/kpi"""
    lake = _lake(args)
    tables = {layout.name: lake.kpi_table(layout).read() for layout in KPI_LAYOUTS}
    print(lake.export.write(tables, args.formats).path)


def _restore(args: Namespace) -> None:
    """write the kept uploads, byte for byte, to a new staging folder under TARGET"""
    lake = _lake(args)
    zones = restore(lake, Folder(lake.spark, args.target)).groupBy("zone").count()
    print(json.dumps(dict(zones.collect()), sort_keys=True))


def _status(args: Namespace) -> None:
    """count the uploaded files by the zone they have reached"""
    lake = _lake(args)
    zones = lake.locate(StagingFolder(lake.root).listing()).groupBy("zone").count()
    print(json.dumps(dict(zones.collect()), sort_keys=True))


def _stream(args: Namespace) -> None:
    """run a streaming job on the Parquet files that appear in a data folder's tables"""
    spark = _get_spark_session()
    job_class, inputs = _STREAM_JOBS[args.job]
    fixed = [read_products(spark, args.data)] if job_class is BrandLeaderboard else []
    job = job_class(Folder(spark, args.folder), *fixed)
    _run_streaming_query(
        job.writer(*(stream_table(spark, args.data, *table) for table in inputs)),
        args.every,
    )
    job.result().show(truncate=False)


def _query(args: Namespace) -> None:
    """answer a question about a lake or a data folder"""
    result = discover_queries()[args.name](_get_spark_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _queries(args: Namespace) -> None:
    """list the queries"""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        options.set_defaults(command=command)
        return options

    lake, rules, trigger = (ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("root", metavar="ROOT", help="the folder that holds staging/")
    lake.set_defaults(basis=None, corrections=None)
    rules.add_argument(
        "--basis",
        type=Basis,
        choices=list(Basis),
        help="whose date and status a sale takes",
    )
    rules.add_argument(
        "--corrections",
        type=Corrections,
        choices=list(Corrections),
        help="whether a later run or a later upload replaces an id's rows",
    )
    trigger.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )

    add(_validate, lake)
    add(_transform, lake, rules).add_argument(
        "--data", help="take accepted rows from this folder"
    )
    add(_run, lake, rules)
    add(_watch, lake, rules, trigger)
    options = add(_backfill, lake)
    options.add_argument(
        "first", type=date.fromisoformat, help="first order date, as yyyy-mm-dd"
    )
    options.add_argument(
        "last", type=date.fromisoformat, help="last order date, inclusive"
    )
    add(_export, lake).add_argument(
        "--formats", nargs="+", choices=FORMATS, default=FORMATS
    )
    add(_restore, lake).add_argument(
        "target", metavar="TARGET", help="the root to restore into"
    )
    add(_status, lake)
    options = add(_stream, trigger)
    options.add_argument("job", choices=_STREAM_JOBS)
    options.add_argument("data", help="the data folder")
    options.add_argument("folder", help="where the job keeps its checkpoint and tables")
    options = add(_query)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'queries'"
    )
    options.add_argument("data", help="the lake's root or the data folder")
    options.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    add(_queries)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _lake(args: Namespace) -> Lake:
    stored = Lake.open(Folder(_get_spark_session(), args.root))
    return Lake(
        stored.root, args.basis or stored.basis, args.corrections or stored.corrections
    )


def _run_streaming_query(writer: DataStreamWriter, every: int | None) -> None:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer.trigger(**trigger).start().awaitTermination()
