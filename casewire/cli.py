"""The command line: run the daily job, a single job, a stream or a plan."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from casewire.errors import InputError
from casewire.jobs import daily, delivery, erasure, publishing, snapshots, subscribers
from casewire.jobs.senders import HttpSender, RecordingSender, SenderFactory
from casewire.jobs.store import Store
from casewire.plans.catalog import all_plans
from casewire.session import build_session
from casewire.sources.feed import stream_updates
from casewire.sources.snapshot_files import read_files, stream_text
from casewire.sources.tables import read_table, stream_table
from casewire.storage.registry import DatabaseRegistry, Registry
from casewire.streaming import cases, chats

_OPTIONS = {
    "--store": {"required": True, "help": "folder in which the tables are kept"},
    "--snapshots": {"required": True, "help": "folder below which the CSV files land"},
    "--feed": {"required": True, "help": "folder below which the JSON responses land"},
    "--bundled": {"action": "store_true", "help": "feed files hold one poll per line"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD",
    },
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "default": [],
        "help": "default: all",
    },
    "--registry-table": {
        "help": "keep the registry in this table at $CASEWIRE_JDBC_URL"
    },
    "--record-to": {
        "help": "write messages to this folder instead of to $CASEWIRE_SEND_URL"
    },
    "--senders": {"type": int, "default": 8, "help": "tasks that send side by side"},
    "--per-second": {
        "type": float,
        "default": 30,
        "help": "messages of all tasks together",
    },
    "--every": {
        "help": "such as '1 minute'; default: work off what has landed, then stop"
    },
}
_FEED_OPTIONS = ("--feed", "--bundled", "--store", "--registry-table")
_SENDER_OPTIONS = ("--record-to", "--senders", "--per-second")
_TABLE_STREAMS = {
    stream.name: stream
    for stream in (
        cases.LeaderboardStream,
        cases.AreaGrowthStream,
        cases.IncidenceAlertStream,
        chats.TrafficStream,
        chats.SessionStream,
        chats.DeliveryStatusStream,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid or missing input."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_plans:
        _list_plans()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("casewire").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"casewire: {error}", file=sys.stderr)
        return 1
    return 0


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the report, register new chats, queue the report and deliver it."""
    daily.run_daily(
        args.run_date,
        args.snapshots,
        args.feed,
        Store(spark, args.store),
        _create_sender_factory(spark, args),
        _create_registry(spark, args),
        args.senders,
        args.bundled,
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the messages in the outbox that are still open."""
    store = Store(spark, args.store)
    outbox = store.outbox.read_days(args.days) if args.days else store.outbox.read()
    delivery.deliver(outbox, _create_sender_factory(spark, args), store, args.senders)


def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landed CSV files into the history and refresh the country growth."""
    store = Store(spark, args.store)
    changed_days = snapshots.merge_into_history(
        read_files(spark, args.snapshots, args.days), store
    )
    snapshots.refresh_country_growth(store.history.read(), changed_days, store)


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly landed JSON responses into the update log and register new chats."""
    store = Store(spark, args.store)
    with subscribers.new_responses(
        args.feed, store, args.bundled, "update_log"
    ) as responses:
        subscribers.merge_update_log(responses, store)
    with subscribers.new_responses(args.feed, store, args.bundled) as responses:
        subscribers.sync_subscribers(responses, store, _create_registry(spark, args))


def _prune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow moved chats in the registry, and remove those that block the bot."""
    store = Store(spark, args.store)
    registry = _create_registry(spark, args)
    subscribers.readdress_registry(store.update_log.read(), store, registry)
    subscribers.prune_registry(store.send_attempts.read(), store, registry)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the chats that asked to stop from the store's tables."""
    erasure.erase_stopped_chats(Store(spark, args.store))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild every day's report and exported ranking from the history."""
    store = Store(spark, args.store)
    publishing.backfill_reports(store.history.read(), store)
    publishing.export_rankings(store.history.read(), store.path("rankings"))


def _watch_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the country totals current as CSV files land."""
    stream = cases.CountryTotalsStream(Store(spark, args.store), args.snapshots)
    stream.start(
        stream_text(spark, args.snapshots), every=args.every
    ).awaitTermination()


def _watch_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register new chats as JSON responses land."""
    stream = chats.SubscriberStream(
        Store(spark, args.store), _create_registry(spark, args)
    )
    responses = stream_updates(spark, args.feed, args.bundled)
    stream.start(responses, every=args.every).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as Parquet files land in a subfolder per input table."""
    store = Store(spark, args.store)
    stream_cls = _TABLE_STREAMS[args.name]
    if stream_cls is cases.IncidenceAlertStream:
        stream = stream_cls(store, read_table(spark, args.landing, "areas"))
    else:
        stream = stream_cls(store)
    sources = (
        stream_table(spark, f"{args.landing}/{table}", table) for table in stream.inputs
    )
    stream.start(*sources, every=args.every).awaitTermination()
    stream.read().show(truncate=False)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan over a data folder, and show its first rows or store them all."""
    plan = all_plans()[args.name]
    if args.run_date and "run_date" not in inspect.signature(plan).parameters:
        raise InputError(f"{args.name} does not depend on a run date")
    result = plan(
        spark, args.data, **({"run_date": args.run_date} if args.run_date else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list_plans() -> None:
    """List the plans."""
    for name, plan in all_plans().items():
        print(f"{name:30}{plan.__doc__.splitlines()[0]}")


def _create_sender_factory(
    spark: SparkSession, args: argparse.Namespace
) -> SenderFactory:
    if args.record_to:
        return RecordingSender(spark, args.record_to)
    return HttpSender(per_second=args.per_second / args.senders)


def _create_registry(spark: SparkSession, args: argparse.Namespace) -> Registry | None:
    table = args.registry_table
    return DatabaseRegistry.from_environment(spark, table) if table else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casewire", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command(
        "daily", _daily, "--run-date", "--snapshots", *_FEED_OPTIONS, *_SENDER_OPTIONS
    )
    add_command("deliver", _deliver, "--store", "--days", *_SENDER_OPTIONS)
    add_command("load-snapshots", _load_snapshots, "--snapshots", "--store", "--days")
    add_command("load-feed", _load_feed, *_FEED_OPTIONS)
    add_command("prune", _prune, "--store", "--registry-table")
    add_command("erase", _erase, "--store")
    add_command("backfill", _backfill, "--store")
    add_command(
        "watch-snapshots", _watch_snapshots, "--snapshots", "--store", "--every"
    )
    add_command("watch-feed", _watch_feed, *_FEED_OPTIONS, "--every")
    watch = add_command("watch", _watch, "--store", "--every")
    watch.add_argument("name", choices=_TABLE_STREAMS)
    watch.add_argument(
        "--landing", required=True, help="for alerts, also holds areas.parquet"
    )
    add_command("plans", _list_plans)
    plan = add_command("plan", _run_plan)
    plan.add_argument(
        "name", choices=all_plans(), metavar="name", help="see `casewire plans`"
    )
    plan.add_argument("--data", required=True, help="folder of <table>.parquet")
    plan.add_argument("--run-date", type=date.fromisoformat, help="as YYYY-MM-DD")
    plan.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
