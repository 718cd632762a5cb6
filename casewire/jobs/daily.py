"""End-to-end daily job: load landed files and deliver one report per subscriber."""

from datetime import date

from pyspark.sql import DataFrame

from casewire.analytics.countries import COUNTRY_KEYS
from casewire.analytics.report import daily_report
from casewire.functions.dates import get_report_days
from casewire.jobs.delivery import BatchConfig, deliver
from casewire.jobs.publishing import queue_report
from casewire.jobs.senders import SenderFactory
from casewire.jobs.snapshots import load_files
from casewire.jobs.store import Store
from casewire.jobs.subscribers import new_responses, sync_subscribers
from casewire.sources.snapshot_files import read_files
from casewire.storage.registry import Registry
from casewire.workspace.scratch import materialize


def report_from_files(snapshot_root: str, run_date: date, store: Store) -> DataFrame:
    """Build the run's report from two days of snapshot files. Raise on a missing day or column."""
    days = get_report_days(run_date)
    snapshots = load_files(
        read_files(store.spark, snapshot_root, days), store, days, COUNTRY_KEYS
    )
    return daily_report(snapshots, run_date)


def run_daily(
    run_date: date,
    snapshot_root: str,
    feed_folder: str,
    store: Store,
    sender_factory: SenderFactory,
    registry: Registry | None = None,
    senders: int | None = None,
    bundled_feed: bool = False,
    batching: BatchConfig = BatchConfig(),
) -> None:
    """Build the report, register new chats, queue the report for all subscribers and deliver it.

    The report is built first, so invalid snapshots fail the run before it changes anything. Each
    later step reads the previous step's stored output and skips completed work, so an interrupted
    run can be rerun safely. This is why the date is passed in rather than read from the clock.
    Only unprocessed responses are read, so a pruned chat is re-added only if it writes again.
    """
    registry = registry or store.registry
    with new_responses(feed_folder, store, bundled_feed) as responses:
        report = materialize(report_from_files(snapshot_root, run_date, store))
        sync_subscribers(responses, store, registry)
    queue_report(report, registry.read(), store)
    report_date, _ = get_report_days(run_date)
    deliver(
        store.outbox.read_days([report_date]), sender_factory, store, senders, batching
    )
