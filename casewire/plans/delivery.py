"""Plans for message queueing, delivery and delivery metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casewire.analytics import delivery
from casewire.jobs import publishing
from casewire.jobs.delivery import deliver
from casewire.jobs.senders import RecordingSender
from casewire.jobs.store import Store
from casewire.plans import DEFAULT_RUN_DATE, DRY_RUN_BATCHING
from casewire.sources.tables import read_table, read_tables


def publish_outbox(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Queue the daily report for every subscriber and return the updated outbox."""
    store = Store.scratch(spark)
    store.outbox.replace_days(read_table(spark, data_dir, "outbox"))
    tables = read_tables(spark, data_dir, "case_snapshots", "subscribers")
    publishing.publish_report(*tables, run_date, store)
    return store.outbox.read()


def country_digest_fan_out(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Queue a daily digest for each subscriber's most recently requested country."""
    store = Store.scratch(spark)
    tables = read_tables(spark, data_dir, "case_snapshots", "update_log", "subscribers")
    publishing.queue_digests(*tables, run_date, store)
    return store.digest_outbox.read()


def deliver_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run delivery of every queued message and return the recorded requests."""
    recorded = _dry_run_delivery(
        read_table(spark, data_dir, "outbox"), Store.scratch(spark)
    )
    return recorded.select(*delivery.MESSAGE_KEYS, "request").distinct()


def resume_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume delivery from the logged attempts and return the messages that were still pending."""
    store = Store.scratch(spark)
    store.send_attempts.replace_days(read_table(spark, data_dir, "send_attempts"))
    return (
        _dry_run_delivery(read_table(spark, data_dir, "outbox"), store)
        .drop("request")
        .distinct()
    )


def schedule_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each queued message a send time within the rate limit of 30 messages per second."""
    return delivery.build_send_schedule(read_table(spark, data_dir, "outbox"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivered, duplicated, failed, unattempted and never-queued messages per report."""
    return delivery.reconcile_deliveries(
        *read_tables(spark, data_dir, "outbox", "send_attempts")
    )


def report_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipients who message the bot within a day of receiving each report."""
    return delivery.compute_reply_metrics(
        *read_tables(spark, data_dir, "send_attempts", "update_log")
    )


def approx_send_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail send latency per report and response status."""
    return delivery.estimate_latency_quantiles(
        read_table(spark, data_dir, "send_attempts")
    )


def _dry_run_delivery(outbox: DataFrame, store: Store) -> DataFrame:
    sender = RecordingSender(store.spark, store.path("recorded"))
    deliver(outbox, sender, store, batching=DRY_RUN_BATCHING)
    return sender.recorded(store.spark)
