"""Load a shop's clickstream into a store, and query it."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shoptrail.catalog import discover_queries
from shoptrail.plans.exports import LayerExport
from shoptrail.plans.load_log import report_totals
from shoptrail.plans.maintenance import backfill, catch_up, repair_gold, restore
from shoptrail.plans.medallion import run_batch
from shoptrail.plans.metrics import MetricsLayer
from shoptrail.reports.analyst import adhoc_sql
from shoptrail.runtime import build_session
from shoptrail.schemas import DELIVERY
from shoptrail.settings import (
    DEFAULT_SETTINGS,
    LAYERS,
    LOOKBACK_DAYS,
    MICROS_PER_UNIT,
    Settings,
)
from shoptrail.sources.dataset import read_silver
from shoptrail.sources.inbox import read_inbox, read_message_files, stream_inbox
from shoptrail.sources.store import Store
from shoptrail.sources.tables import empty_table
from shoptrail.streaming.medallion import LayerStream
from shoptrail.streaming.running import TRIGGER_INTERVAL, stop_after_batch


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_minutes(text: str) -> timedelta:
    """Parse a positive duration given in minutes."""
    if float(text) <= 0:
        raise ValueError(f"a span must be positive, not {text} minutes")
    return timedelta(minutes=float(text))


# Parsers for the optional parameters of the built-in queries. Durations are given in minutes.
_QUERY_PARAMETERS = {
    **dict.fromkeys(("cutoff", "landed_at"), _parse_timestamp),
    **dict.fromkeys(("start", "end", "as_of"), date.fromisoformat),
    **dict.fromkeys(("lookback_days", "recent_days", "batches"), int),
    **dict.fromkeys(("epoch_unit", "compression", "output"), str),
    **dict.fromkeys(("gap", "period"), _parse_minutes),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in ``argv``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        args.run(args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"shoptrail: {error}") from error


def _run_load(args: argparse.Namespace) -> None:
    store = _build_store(args)
    settings = _build_settings(args, export=args.export, compression=args.compression)
    deliveries = (
        read_inbox(store.spark, args.inbox, args.format)
        if args.inbox
        else empty_table(store.spark, DELIVERY)
    )
    report_totals(store, run_batch(store, deliveries, settings))


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session()
    stop_requested = threading.Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_requested.set())

    deliveries = stream_inbox(spark, args.inbox, args.format, args.max_files)
    interval = None if args.once else timedelta(seconds=args.interval_seconds)
    export = (
        LayerExport(spark, args.export_to, args.compression) if args.export_to else None
    )
    query = LayerStream(
        Store(spark, args.store), _build_settings(args), export=export
    ).start(deliveries, interval)
    while not query.awaitTermination(timeout=1):
        if stop_requested.is_set():
            stop_after_batch(query)


def _run_repair(args: argparse.Namespace) -> None:
    log = repair_gold(
        Store(build_session(), args.store), args.gap, recount=args.recount
    )
    log.groupBy("table_name", "action").count().orderBy("table_name", "action").show()


def _run_restore(args: argparse.Namespace) -> None:
    store = _build_store(args)
    store.adopt_gap(args.gap)
    restore(store, LayerExport(store.spark, args.export))
    catch_up(store, _build_settings(args))


def _run_backfill(args: argparse.Namespace) -> None:
    backfill(
        Store(build_session(), args.store), args.start, args.end, _build_settings(args)
    )


def _run_metrics(args: argparse.Namespace) -> None:
    spark = build_session()
    events, items = read_silver(spark, args.store)
    layer = MetricsLayer(spark, f"{args.store}/metrics")
    layer.refresh_lists(events, items, args.received_from)
    layer.refresh_products(events, items, args.as_of, args.lookback_days)


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    accepted = [
        name
        for name in inspect.signature(query).parameters
        if name in _QUERY_PARAMETERS
    ]
    if unknown := [name for name, _ in args.param if name not in accepted]:
        raise ValueError(
            f"{args.name} has no parameter {unknown[0]}; it takes {', '.join(accepted) or 'none'}"
        )
    parameters = {name: _QUERY_PARAMETERS[name](value) for name, value in args.param}
    _output_result(query(build_session(), args.data, **parameters), args)


def _run_sql(args: argparse.Namespace) -> None:
    _output_result(
        adhoc_sql(build_session(), args.data, args.statement, dict(args.param)), args
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_store(args: argparse.Namespace) -> Store:
    spark = build_session()
    files = (
        {"bronze_files": read_message_files(spark, args.message_files)}
        if args.message_files
        else None
    )
    return Store(spark, args.store, files)


def _build_settings(args: argparse.Namespace, **overrides: object) -> Settings:
    return Settings(args.layer, args.gap, args.epoch_unit, **overrides)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument(
        "--store", required=True, help="root folder of the layers"
    )
    store_options.add_argument(
        "--session-gap-minutes",
        dest="gap",
        type=_parse_minutes,
        help="by default the store's, or 30",
    )

    parse_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    parse_options.add_argument(
        "--epoch-unit",
        choices=tuple(MICROS_PER_UNIT),
        default=DEFAULT_SETTINGS.epoch_unit,
    )

    load_options = argparse.ArgumentParser(add_help=False, parents=[parse_options])
    load_options.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="of the inbox files",
    )
    load_options.add_argument(
        "--layer",
        choices=LAYERS,
        default=DEFAULT_SETTINGS.target_layer,
        help="the last layer to write",
    )
    load_options.add_argument(
        "--compression",
        default=DEFAULT_SETTINGS.compression,
        help="Parquet codec of the export",
    )

    query_options = argparse.ArgumentParser(add_help=False)
    query_options.add_argument(
        "--data", required=True, help="a store, or a folder of <table>.parquet"
    )
    query_options.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query_options.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )

    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load_cmd = commands.add_parser(
        "load", parents=[load_options], help="take the inbox through the layers once"
    )
    load_cmd.add_argument(
        "--inbox",
        help="folder with files of deliveries; without one, only finish earlier loads",
    )
    load_cmd.add_argument(
        "--message-files", help="folder of one-message JSON files to load as well"
    )
    load_cmd.add_argument(
        "--export",
        action=argparse.BooleanOptionalAction,
        default=DEFAULT_SETTINGS.export,
    )
    load_cmd.set_defaults(run=_run_load)

    stream_cmd = commands.add_parser(
        "stream",
        parents=[load_options],
        help="keep loading files as they reach the inbox",
    )
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which files of deliveries appear"
    )
    stream_cmd.add_argument(
        "--interval-seconds", type=float, default=TRIGGER_INTERVAL.total_seconds()
    )
    stream_cmd.add_argument("--max-files", type=int, help="most files per micro-batch")
    stream_cmd.add_argument(
        "--once", action="store_true", help="load what is there, then stop"
    )
    stream_cmd.add_argument(
        "--export-to", help="folder of a Parquet export to keep in step with the store"
    )
    stream_cmd.set_defaults(run=_run_stream)

    repair_cmd = commands.add_parser(
        "repair",
        parents=[store_options],
        help="hold gold against all of silver and mend it",
    )
    repair_cmd.add_argument(
        "--recount",
        action="store_true",
        help="count sessions anew; silver must hold all history",
    )
    repair_cmd.set_defaults(run=_run_repair)

    restore_cmd = commands.add_parser(
        "restore",
        parents=[parse_options],
        help="fill a new store from an export, and catch up",
    )
    restore_cmd.add_argument("--export", required=True, help="folder of the exports")
    restore_cmd.add_argument(
        "--message-files", help="folder of one-message JSON files to catch up from"
    )
    restore_cmd.set_defaults(run=_run_restore, layer="gold")

    backfill_cmd = commands.add_parser(
        "backfill",
        parents=[parse_options],
        help="load what is missing from bronze again",
    )
    backfill_cmd.add_argument(
        "--start",
        type=date.fromisoformat,
        help="first arrival day; without one, the earliest",
    )
    backfill_cmd.add_argument(
        "--end",
        type=date.fromisoformat,
        help="last arrival day; without one, the latest",
    )
    backfill_cmd.add_argument(
        "--layer",
        choices=LAYERS[1:],
        default=DEFAULT_SETTINGS.target_layer,
        help="the last layer to write",
    )
    backfill_cmd.set_defaults(run=_run_backfill)

    metrics_cmd = commands.add_parser(
        "metrics", help="refresh a store's list and product metrics"
    )
    metrics_cmd.add_argument("--store", required=True)
    metrics_cmd.add_argument(
        "--received-from",
        type=_parse_timestamp,
        help="only list days changed since then",
    )
    metrics_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="last day of the product metrics"
    )
    metrics_cmd.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    metrics_cmd.set_defaults(run=_run_metrics)

    query_cmd = commands.add_parser(
        "query", parents=[query_options], help="run a ready-made query"
    )
    query_cmd.add_argument("name", choices=tuple(discover_queries()), metavar="NAME")
    query_cmd.set_defaults(run=_run_query)

    sql_cmd = commands.add_parser(
        "sql", parents=[query_options], help="run SQL on the silver and gold tables"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.set_defaults(run=_run_sql)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
