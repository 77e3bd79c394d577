"""Run a job or a query. Cluster settings come from spark-submit or spark-defaults.conf."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from orderlake import plans
from orderlake.events.encoding import read_feed_events
from orderlake.events.kinds import KINDS
from orderlake.events.reconciliation import reconcile, summarize_reconciliation
from orderlake.events.replay import replay
from orderlake.operators.sampling import shuffled_sample
from orderlake.retention import erase_inactive_customer_pii
from orderlake.sources.brokers import CONNECTORS, create_broker_writer, stream_broker
from orderlake.sources.bus import publish, stream_bus
from orderlake.sources.catalog import Catalog
from orderlake.sources.lake import Lake, open_lake
from orderlake.streaming import runner
from orderlake.streaming.consumer import LIVE_INTERVAL, start_consumer
from orderlake.streaming.deployment import REFRESH_SECONDS, deployed, sync_once
from orderlake.streaming.live import get_live_tables
from orderlake.streaming.recovery import recover_from_archive
from orderlake.streaming.staging import start_staging
from orderlake.views import run_sql
from orderlake.warehouse.refresh import refresh
from orderlake.warehouse.staged import Staged


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"orderlake {args.command}").getOrCreate()
    if args.command == "query":
        _cmd_query(spark, args)
        return
    with open_lake(spark, args.lake) as lake:
        args.job(lake, args)


def _cmd_publish(lake: Lake, args: argparse.Namespace) -> None:
    """Publish the rows of the three CSV feeds as events on the lake's bus."""
    paths = {kind: getattr(args, kind.table) for kind in KINDS}
    events = read_feed_events(
        lake.spark, paths, f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"
    )
    if args.sample:
        publish(
            shuffled_sample(events, args.sample, "send_order"), lake.bus, "send_order"
        )
    else:
        publish(events, lake.bus)


def _cmd_forward(lake: Lake, args: argparse.Namespace) -> None:
    """Forward records from the lake's bus to a message broker."""
    records = stream_bus(lake.spark, args.bus or lake.bus, args.files_per_batch)
    writer = create_broker_writer(records, args.broker, dict(args.option))
    runner.run(runner.start(writer, lake.checkpoint(args.broker), args.every))


def _cmd_consume(lake: Lake, args: argparse.Namespace) -> None:
    """Archive bus records and update the processed order, item and payment tables."""
    runner.run(
        start_consumer(_read_bus_stream(lake, args), lake, args.every, args.shared_read)
    )


def _cmd_stage(lake: Lake, args: argparse.Namespace) -> None:
    """Copy new processed files and landed CSV files into staging."""
    runner.run(start_staging(lake, args.every))


def _cmd_refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Load all dimensions and both fact tables from staging, and publish them together."""
    staged = Staged(lake.spark, lake.staging)
    refresh(
        lake.warehouse, staged, args.date, not args.all_staged_rows, whole_star=True
    )


def _cmd_sync(lake: Lake, args: argparse.Namespace) -> None:
    """Consume, stage, refresh and update the catalog in a single job."""
    bus = _read_bus_stream(lake, args)
    catalog = Catalog(lake, args.database)
    if args.every is None:
        sync_once(bus, lake, catalog)
        return
    with deployed(bus, lake, args.every, args.refresh_seconds, catalog) as deployment:
        deployment.wait()


def _cmd_live(lake: Lake, args: argparse.Namespace) -> None:
    """Update live tables from the bus stream."""
    bus = _read_bus_stream(lake, args)
    tables = get_live_tables(lake.staging)
    runner.run(
        tables[name].start(bus, lake.live(name), args.every) for name in args.tables
    )


def _cmd_replay(lake: Lake, _: argparse.Namespace) -> None:
    """Rebuild the processed tables from the raw archive into the 'replayed' store."""
    replay(lake.read_raw(), lake.store("replayed"))


def _cmd_recover(lake: Lake, _: argparse.Namespace) -> None:
    """Backfill unprocessed archived events through staging into the warehouse."""
    recover_from_archive(lake)


def _cmd_compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact closed purchase-date partitions of the processed orders table."""
    lake.orders.compact(args.before)
    Catalog(lake, args.database).register()


def _cmd_erase(lake: Lake, args: argparse.Namespace) -> None:
    """Erase inactive customers' PII and print the superseded folders that must be deleted."""
    superseded_folders = erase_inactive_customer_pii(lake, args.active_since)
    Catalog(lake, args.database).register()
    print(*superseded_folders, sep="\n")


def _cmd_register(lake: Lake, args: argparse.Namespace) -> None:
    """Register the processed folders in the catalog, or discover their new partitions."""
    Catalog(lake, args.database).register()


def _cmd_reconcile(lake: Lake, args: argparse.Namespace) -> None:
    """Reconcile the raw archive, processed tables and staging by business key."""
    reconciled_df = reconcile(lake)
    _output_result(
        (
            reconciled_df.where("verdict != 'sound'")
            if args.keys
            else summarize_reconciliation(reconciled_df)
        ),
        args,
    )


def _cmd_retired(lake: Lake, args: argparse.Namespace) -> None:
    """Print the folders that a store's latest versions no longer reference."""
    for folder in lake.store(args.store).retired_folders(args.keep_versions):
        print(folder)


def _cmd_sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a SQL statement on the lake's tables, and show or save its result."""
    _output_result(run_sql(lake, args.statement), args)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder, and show or save its result."""
    query = getattr(plans, args.name)
    query_kwargs = {"lake_dir": args.lake} if args.lake else {}
    if args.lake and "lake_dir" not in signature(query).parameters:
        raise SystemExit(f"{args.name} does not take --lake")
    _output_result(query(spark, args.data_dir, **query_kwargs), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _read_bus_stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.broker:
        return stream_broker(lake.spark, args.broker, dict(args.option))
    return stream_bus(lake.spark, args.bus or lake.bus, args.files_per_batch)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    trigger_parser = argparse.ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--every", default=LIVE_INTERVAL, help="time between micro-batches"
    )
    trigger_parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="end when all is worked off",
    )
    bus_parser = argparse.ArgumentParser(add_help=False)
    bus_parser.add_argument(
        "--bus", help="a bus file or folder other than the lake's own"
    )
    bus_parser.add_argument(
        "--files-per-batch", type=int, help="work a backlog off in such steps"
    )
    bus_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="an option of the broker's connector",
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[bus_parser])
    source_parser.add_argument(
        "--broker", choices=CONNECTORS, help="read a message broker instead"
    )
    catalog_parser = argparse.ArgumentParser(add_help=False)
    catalog_parser.add_argument(
        "--database", default="processed", help="the lake's catalog database"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", help="a new folder to write the result to as Parquet"
    )

    def add_job(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.add_argument("--lake", required=True, help="the lake's root folder")
        subparser.set_defaults(job=handler)
        return subparser.add_argument

    add_arg = add_job("publish", _cmd_publish)
    for kind in KINDS:
        add_arg(
            f"--{kind.table}", required=True, help="a CSV file, or a folder of them"
        )
    add_arg("--sample", type=int, help="publish only this many events, drawn at random")

    add_arg = add_job("forward", _cmd_forward, bus_parser, trigger_parser)
    add_arg("broker", choices=CONNECTORS)

    add_arg = add_job("consume", _cmd_consume, source_parser, trigger_parser)
    add_arg(
        "--shared-read",
        action="store_true",
        help="read the bus once for all three tables",
    )

    add_job("stage", _cmd_stage, trigger_parser)

    add_arg = add_job("refresh", _cmd_refresh)
    add_arg(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the run date",
    )
    add_arg(
        "--all-staged-rows",
        action="store_true",
        help="load repeated rows too, which multiply",
    )

    add_arg = add_job("sync", _cmd_sync, source_parser, trigger_parser, catalog_parser)
    add_arg(
        "--refresh-seconds",
        type=float,
        default=REFRESH_SECONDS,
        help="time between refreshes",
    )

    add_arg = add_job("live", _cmd_live, source_parser, trigger_parser)
    add_arg(
        "tables",
        nargs="+",
        choices=get_live_tables(""),
        metavar="table",
        help="%(choices)s",
    )

    add_job("replay", _cmd_replay)
    add_job("recover", _cmd_recover)

    add_arg = add_job("compact", _cmd_compact, catalog_parser)
    add_arg(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first date still open",
    )

    add_arg = add_job("erase", _cmd_erase, catalog_parser)
    add_arg(
        "--active-since",
        type=date.fromisoformat,
        required=True,
        help="spare the customers who bought or were staged on this date or later",
    )

    add_job("register", _cmd_register, catalog_parser)

    add_arg = add_job("reconcile", _cmd_reconcile, output_parser)
    add_arg(
        "--keys",
        action="store_true",
        help="list the keys that disagree instead of counting",
    )

    add_arg = add_job("retired", _cmd_retired)
    add_arg("store", help="such as warehouse, replayed or live/event_counts")
    add_arg(
        "--keep-versions", type=int, default=10, help="how many versions stay readable"
    )

    add_arg = add_job("sql", _cmd_sql, output_parser)
    add_arg("statement")

    add_arg = subparsers.add_parser(
        "query", help=_cmd_query.__doc__, parents=[output_parser]
    ).add_argument
    add_arg("name", choices=plans.__all__, metavar="name", help="one of: %(choices)s")
    add_arg(
        "--data-dir",
        required=True,
        help="a folder of <table>.parquet, such as LAKE/staging",
    )
    add_arg("--lake", help="the lake in which a query that stores tables keeps them")
    return parser
