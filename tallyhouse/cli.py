"""Load and query a retail sales, cost and stock warehouse."""

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import queries
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.dates import date_literal
from tallyhouse.operators import facts
from tallyhouse.plans import (
    audit,
    backfill,
    compaction,
    daily,
    inspection,
    marts,
    replay,
)
from tallyhouse.policy import Period, Policy
from tallyhouse.runtime import build_session, use_local_scratch
from tallyhouse.schema import feeds, tables
from tallyhouse.sources import arrival
from tallyhouse.sources.arrival import Patience
from tallyhouse.sources.extracts import ExtractFiles
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse
from tallyhouse.streaming import loads, monitors

log = logging.getLogger(__name__)

Options = argparse.Namespace
_FACT_STREAMS = {spec.feed.name: spec for spec in facts.ALL_SPECS}
_STREAMS = (*_FACT_STREAMS, "costs", "margin", "stock", "readiness", "unmatched")
_UPLOAD_FEEDS = {feed.name: feed for feed in tables.UPLOADED}

# How the text of a query's argument is read, by the type that the query declares for it.
_ARGUMENT_PARSERS = {
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    Decimal: Decimal,
    float: float,
    int: int,
    str: str,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The result is the exit status, which a scheduler can act on."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    use_local_scratch(tempfile.gettempdir())
    try:
        options.command(build_session(), options)
    except TallyhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _init(spark: SparkSession, options: Options) -> None:
    """Create a warehouse, or extend its calendar."""
    backfill.initialise(_open_warehouse(spark, options))


def _daily(spark: SparkSession, options: Options) -> None:
    """Run the daily load for one landed drop or a range. Fails unless every run ends well."""
    warehouse = _open_warehouse(spark, options)
    source = LandedFeeds(spark, options.feeds)
    first = options.drop or options.first
    last = options.drop or options.last
    if options.drop and options.wait:
        arrival.wait_for_drop(source, options.drop, Patience(timeout=options.wait))
    daily.run_drops(
        warehouse, source, first, last, options.stop_after, options.drops_per_pass
    )
    in_range = col("drop_date").between(date_literal(first), date_literal(last))
    _report_runs(daily.run_report(warehouse.snapshot()).filter(in_range))


def _extracts(spark: SparkSession, options: Options) -> None:
    """Run the daily load on CSV and JSON extract files, waiting for those of a single day."""
    warehouse = _open_warehouse(spark, options)
    files = ExtractFiles(spark, options.files, options.drop)
    daily.run_extracts(warehouse, files, Patience(timeout=options.wait), options.rerun)
    _report_runs(daily.extract_report(warehouse.snapshot(), files))


def _rerun(spark: SparkSession, options: Options) -> None:
    """Run blocked or failed drops again, once their landed feeds have been repaired."""
    warehouse = _open_warehouse(spark, options)
    source = LandedFeeds(spark, options.feeds)
    _report_runs(daily.rerun_drops(warehouse, source, options.drops))


def _replay(spark: SparkSession, options: Options) -> None:
    """Load the quarantined rows whose date, product and site are known by now."""
    _open_published_warehouse(spark, options)
    retried = replay.replay_quarantine(_open_warehouse(spark, options))
    retried.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show(
        truncate=False
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files that loads leave in the facts, marts and logs. No row changes."""
    for done in compaction.compact(
        _open_published_warehouse(spark, options), file_bytes=options.file_mb << 20
    ):
        print(f"{done.table_name}: {done.files_before} files, now {done.files_after}")


def _backfill(spark: SparkSession, options: Options) -> None:
    """Build the whole warehouse from all landed drops at once."""
    warehouse = _open_warehouse(spark, options)
    backfill.backfill(warehouse, LandedFeeds(spark, options.feeds))
    inspection.control_totals(warehouse.snapshot()).show(truncate=False)


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the margin and reconciliation marts from the stored facts."""
    _open_published_warehouse(spark, options)
    with _open_warehouse(spark, options).transaction() as tx:
        marts.rebuild_margin(tx)
        marts.refresh_reconciliation(tx, rebuild=True)


def _stream(spark: SparkSession, options: Options) -> None:
    """Process the drops that have landed since a streaming job last ran."""
    warehouse = _open_warehouse(spark, options)
    every = options.every
    stream = LandedFeeds(spark, options.feeds).stream
    match options.job:
        case "costs":
            loads.stream_costs(warehouse, stream(feeds.COSTS), every)
        case "margin":
            loads.stream_margin(warehouse, stream(feeds.TRANSACTIONS), every)
        case "stock":
            loads.stream_stock(
                warehouse, stream(feeds.MOVEMENTS), stream(feeds.SNAPSHOTS), every
            )
        case "readiness":
            monitors.monitor_readiness(
                warehouse, {feed: stream(feed) for feed in feeds.DAILY}, every
            )
        case "unmatched":
            sales = stream(feeds.TRANSACTIONS)
            movements = stream(feeds.MOVEMENTS)
            monitors.monitor_unmatched_sales(warehouse, sales, movements, every)
        case fact:
            spec = _FACT_STREAMS[fact]
            loads.stream_fact(warehouse, spec, stream(spec.feed), every)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stage the uploads that have appeared in a folder since the last time."""
    feed = _UPLOAD_FEEDS[options.feed]
    loads.ingest_uploads(
        _open_warehouse(spark, options), options.files, feed, options.every
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named report or load. Without a name, list them."""
    available = queries.discover_queries()
    if options.name is None:
        for name, function in available.items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return
    if options.name not in available or options.folder is None:
        raise TallyhouseError(
            "give the name of a query and a folder; 'query' alone lists them"
        )
    function = available[options.name]
    target = {
        name: _parse_query_argument(function, name, text) for name, text in options.arg
    }
    if options.into:
        if "warehouse" not in inspect.signature(function).parameters:
            raise TallyhouseError(f"{options.name} does not load a warehouse")
        target["warehouse"] = Warehouse(spark, options.into)
    _output_result(function(spark, options.folder, **target), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run SQL over the stored tables."""
    state = _open_published_warehouse(spark, options).snapshot()
    _output_result(
        inspection.run_sql(state, options.statement, dict(options.param)), options
    )


def _tables(spark: SparkSession, options: Options) -> None:
    """List the tables by layer, with their control totals."""
    state = _open_published_warehouse(spark, options).snapshot()
    if options.layers:
        totals = inspection.layer_totals(state).orderBy("layer")
    else:
        totals = inspection.control_totals(state, tables.ALL).orderBy(
            "layer", "table_name"
        )
    totals.show(len(tables.ALL), truncate=False)


def _resolve(spark: SparkSession, options: Options) -> None:
    """Mark alerts as resolved."""
    with _open_published_warehouse(spark, options).transaction() as tx:
        if not audit.resolve_alerts(tx, options.alert_ids, options.notes):
            raise TallyhouseError("no open alert has any of these ids")


def _check(spark: SparkSession, options: Options) -> None:
    """Check every stored table against its rules, keys and foreign keys."""
    inspection.validate(
        _open_published_warehouse(spark, options).snapshot(), tables.ALL
    )
    log.info("All constraints hold")


def _unused(spark: SparkSession, options: Options) -> None:
    """List the folders that the published tables no longer use."""
    state = _open_published_warehouse(spark, options).snapshot()
    for table in tables.ALL:
        for folder in state.unused_folders(table):
            print(folder)


def _parse_query_argument(query: Callable, name: str, text: str) -> Any:
    """Read the text of an argument as the type that the query declares for it."""
    parameter = inspect.signature(query).parameters.get(name)
    declared = parameter and parameter.annotation
    read = _ARGUMENT_PARSERS.get(next(iter(get_args(declared)), declared))
    if read is None or name == "folder":
        raise TallyhouseError(
            f"{query.__name__} has no argument {name} that can be given as text"
        )
    try:
        is_list = get_origin(declared) is Sequence
        return [read(part) for part in text.split(",")] if is_list else read(text)
    except (ArithmeticError, KeyError, ValueError) as error:
        raise TallyhouseError(f"cannot read {text!r} as the argument {name}") from error


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the warehouse. Settings that the command does not name stay as they are stored."""
    warehouse = Warehouse(spark, options.warehouse)
    stored = warehouse.snapshot().policy
    policy = Policy(
        options.calendar and Period(*options.calendar),
        stored.thresholds.but(options.alert_units, options.alert_share),
        stored.scope_days if options.scope_days is None else options.scope_days,
    )
    if policy != stored:
        backfill.initialise(Warehouse(spark, options.warehouse, policy))
    return warehouse


def _open_published_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists():
        raise TallyhouseError(f"there is no warehouse in {options.warehouse}")
    return warehouse


def _report_runs(report: DataFrame) -> None:
    runs = sorted(report.collect())
    for run in runs:
        print(*(f"{name}={value}" for name, value in run.asDict().items()))
    if troubled := [
        f"{run.drop_date} {run.status}" for run in runs if run.status != "ok"
    ]:
        raise TallyhouseError(f"runs that need attention: {', '.join(troubled)}")
    if not runs:
        raise TallyhouseError("no drop has landed for these dates")


def _output_result(result: DataFrame, options: Options) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    day = date.fromisoformat

    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument("warehouse", help="the warehouse folder")

    writing = argparse.ArgumentParser(add_help=False, parents=[reading])
    writing.add_argument(
        "--calendar",
        nargs=2,
        type=day,
        metavar=("START", "END"),
        help="days to add to the calendar, on which facts may then be dated",
    )
    writing.add_argument("--alert-units", type=int, help="kept for later commands")
    writing.add_argument("--alert-share", type=Decimal, help="kept for later commands")
    writing.add_argument("--scope-days", type=int, help="kept for later commands")

    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument(
        "--feeds", required=True, help="the folder of landed Parquet feeds"
    )

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--out", help="write the result as Parquet to this new folder")
    output.add_argument(
        "--rows", type=int, default=50, help="otherwise, how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(command=run)
        return sub

    command(_init, writing)
    command(_backfill, writing, landed)
    command(_rebuild, writing)

    sub = command(_daily, writing, landed)
    sub.add_argument("--drop", type=day, help="run only this drop date")
    sub.add_argument(
        "--wait", type=float, help="seconds to wait for all four feeds of --drop"
    )
    sub.add_argument(
        "--drops-per-pass", type=int, help="split a long range into several passes"
    )
    sub.add_argument("--first", type=day, default=date.min)
    sub.add_argument("--last", type=day, default=date.max)
    sub.add_argument(
        "--stop-after", choices=daily.TASK_NAMES, default=daily.TASK_NAMES[-1]
    )

    sub = command(_extracts, writing)
    sub.add_argument("--files", required=True, help="the folder of the extracts")
    sub.add_argument(
        "--drop", type=day, help="their date; without it, folders name the dates"
    )
    sub.add_argument(
        "--rerun", action="store_true", help="run --drop again, from repaired files"
    )
    sub.add_argument(
        "--wait", type=float, default=Patience().timeout, help="at most, in seconds"
    )

    sub = command(_rerun, writing, landed)
    sub.add_argument("drops", nargs="+", type=day)

    command(_replay, writing)

    sub = command(_compact, reading)
    sub.add_argument("--file-mb", type=int, default=compaction.FILE_BYTES >> 20)

    sub = command(_stream, writing, landed, streaming)
    sub.add_argument("job", choices=_STREAMS)

    sub = command(_ingest, writing, streaming)
    sub.add_argument("feed", choices=_UPLOAD_FEEDS)
    sub.add_argument(
        "--files", required=True, help="the folder that branches upload to"
    )

    sub = command(_query, output)
    sub.add_argument("name", nargs="?")
    sub.add_argument(
        "folder", nargs="?", help="a warehouse, or a folder of landed feeds"
    )
    sub.add_argument(
        "--into", help="for a load: the warehouse to write to, instead of a dry run"
    )
    sub.add_argument(
        "--arg",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an argument of the query; commas separate the values of a list",
    )

    sub = command(_sql, reading, output)
    sub.add_argument("statement")
    sub.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    sub = command(_resolve, reading)
    sub.add_argument("alert_ids", nargs="+", type=int)
    sub.add_argument("--notes", required=True, help="what was done about them")

    sub = command(_tables, reading)
    sub.add_argument("--layers", action="store_true", help="show one line per layer")

    command(_check, reading)
    command(_unused, reading)
    return parser
