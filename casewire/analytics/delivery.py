"""Delivery status and metrics for queued messages, derived from the send attempt log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    floor,
    lit,
    make_dt_interval,
    struct,
    when,
)

from casewire.analytics.audience import chat_messages
from casewire.functions.dates import seconds_between
from casewire.operators.compare import where_present
from casewire.operators.ids import distinct_ids
from casewire.operators.ordered import asof_join, number_rows
from casewire.operators.sketches import quantiles

MESSAGE_KEYS = ["report_date", "chat_id"]

# Terminal HTTP statuses. Any other status, or no response, is a transient failure.
DELIVERED, CHAT_MOVED, BLOCKED = 200, 400, 403


def has_status(*statuses: int) -> Column:
    """Return a condition matching attempts with any of the given HTTP statuses."""
    return col("http_status").isin(*statuses)


def aggregate_attempts(attempts: DataFrame) -> DataFrame:
    """Count `attempts`, `deliveries` and `refusals` per message, with the first `delivered_at`."""
    return (
        attempts.select("attempt_id", *MESSAGE_KEYS, "sent_at", "http_status")
        .distinct()
        .groupBy(*MESSAGE_KEYS)
        .agg(
            count("*").alias("attempts"),
            count_if(has_status(DELIVERED)).alias("deliveries"),
            count_if(has_status(CHAT_MOVED, BLOCKED)).alias("refusals"),
            F.min(when(has_status(DELIVERED), col("sent_at"))).alias("delivered_at"),
        )
    )


def get_pending_messages(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return messages neither delivered nor permanently rejected, with their `earlier_attempts`.

    The outbox is deduplicated on the join key, so message text is shuffled only once.
    """
    attempt_summary = aggregate_attempts(attempts)
    return (
        outbox.groupBy(*MESSAGE_KEYS)
        .agg(F.max("text").alias("text"))
        .join(attempt_summary, MESSAGE_KEYS, "left")
        .where("attempts IS NULL OR deliveries + refusals = 0")
        .select(
            *MESSAGE_KEYS,
            "text",
            coalesce("attempts", lit(0)).alias("earlier_attempts")
        )
    )


def reconcile_deliveries(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reconcile the outbox with the attempt log, counting each report's messages by outcome."""
    queued = outbox.select(*MESSAGE_KEYS).distinct().withColumn("is_queued", lit(True))
    outcomes = {
        "queued": "is_queued",
        "delivered": "is_queued AND deliveries > 0",
        "delivered_again": "is_queued AND deliveries > 1",
        "failed": "is_queued AND deliveries = 0",
        "untried": "attempts IS NULL",
        "unqueued": "is_queued IS NULL",
    }
    return (
        queued.join(aggregate_attempts(attempts), MESSAGE_KEYS, "full")
        .groupBy("report_date")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )


def compute_reachability(registry: DataFrame, attempts: DataFrame) -> DataFrame:
    """Flag each subscriber as `kept` unless its latest delivered or blocked attempt was blocked."""
    latest_attempts = (
        attempts.where(has_status(DELIVERED, BLOCKED))
        .groupBy("chat_id")
        .agg(F.max(struct("sent_at", "attempt_id", "http_status")).alias("last"))
    )
    return (
        distinct_ids(registry)
        .join(latest_attempts, "chat_id", "left")
        .select(
            "chat_id",
            (~col("last.http_status").eqNullSafe(BLOCKED)).alias("kept"),
            col("last.sent_at").alias("decided_at"),
        )
    )


def compute_reply_metrics(
    attempts: DataFrame,
    update_log: DataFrame,
    max_delay: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute reached chats, replying chats, reply count and mean reply delay per report.

    A message counts as a reply to its chat's latest prior delivery if sent within `max_delay`.
    """
    deliveries = (
        attempts.where(has_status(DELIVERED))
        .select("attempt_id", *MESSAGE_KEYS, "sent_at")
        .distinct()
    )
    messages = (
        chat_messages(update_log).select("update_id", "chat_id", "sent_at").distinct()
    )
    reply_metrics = (
        asof_join(
            messages, deliveries, ["chat_id"], "sent_at", "attempt_id", "delivery"
        )
        .withColumn("delay", seconds_between(col("delivery.sent_at"), col("sent_at")))
        .where(col("delay") <= max_delay.total_seconds())
        .groupBy("delivery.report_date")
        .agg(
            count("*").alias("replies"),
            count_distinct("chat_id").alias("replying_chats"),
            avg(col("delay").cast("double")).alias("mean_delay_seconds"),
        )
    )
    return (
        attempts.where(has_status(DELIVERED))
        .groupBy("report_date")
        .agg(count_distinct("chat_id").alias("reached_chats"))
        .join(reply_metrics, "report_date", "left")
        .fillna({"replies": 0, "replying_chats": 0})
    )


def estimate_latency_quantiles(attempts: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per report and HTTP status."""
    group_keys = ["report_date", "http_status"]
    responses = where_present(attempts, "http_status", "latency_ms")
    latencies = responses.select(
        "attempt_id", *group_keys, col("latency_ms").cast("bigint")
    ).distinct()
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return quantiles(latencies, group_keys, "latency_ms", probabilities, "attempts")


def build_send_schedule(
    outbox: DataFrame,
    max_per_second: int = 30,
    start: timedelta = timedelta(hours=5, minutes=55),
) -> DataFrame:
    """Assign each message a rate-limited `send_at`, from `start` on the day after its report."""
    queue = number_rows(
        outbox.select(*MESSAGE_KEYS).distinct(), ["chat_id"], ["report_date"]
    )
    start_time = date_add("report_date", 1).cast("timestamp_ntz") + lit(start)
    delay = make_dt_interval(secs=floor(col("position") / max_per_second))
    return queue.select(*MESSAGE_KEYS, (start_time + delay).alias("send_at"))
