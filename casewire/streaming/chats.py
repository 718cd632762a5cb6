"""Streams over the update feed, the update log and the delivery tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from casewire.analytics.audience import chat_messages
from casewire.analytics.delivery import MESSAGE_KEYS, aggregate_attempts
from casewire.functions.dates import floor_minutes
from casewire.functions.numbers import sum_or_zero
from casewire.jobs.store import Store
from casewire.jobs.subscribers import sync_subscribers
from casewire.operators.compare import diff_tables
from casewire.storage.registry import Registry
from casewire.streaming.base import DeduplicationState, Stream, UpsertStream
from casewire.workspace.scratch import materialize


class SubscriberStream(Stream):
    """Registers each chat that appears in a stream of poll responses.

    The registry serves as the stream's state. It includes chats registered before the stream
    started, so replays are idempotent, even from a new checkpoint.
    """

    name = "subscribers"

    def __init__(self, store: Store, registry: Registry | None = None):
        super().__init__(store)
        self.registry = registry or store.registry

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sync_subscribers(batch, self.store, self.registry)

    def read(self) -> DataFrame:
        return self.registry.read()


class TrafficStream(UpsertStream):
    """Counts updates and distinct chats per hour and kind from the update log."""

    name = "traffic"
    inputs = {"update_log": ("update_id", "kind", "chat_id", "sent_at")}
    schema = "hour_start timestamp_ntz, kind string, updates bigint, chats bigint"
    keys = ("hour_start", "kind")

    def __init__(self, store: Store):
        super().__init__(store)
        state_schema = """
            update_id bigint, day date, hour_start timestamp_ntz, kind string, chat_id bigint
        """
        self.seen = DeduplicationState(self, state_schema, key="update_id", day="day")

    def prepare(self, update_log: DataFrame) -> DataFrame:
        sent_at = col("sent_at")
        time_columns = {
            "day": sent_at.cast("date"),
            "hour_start": floor_minutes(sent_at, 60),
        }
        return update_log.where(sent_at.isNotNull()).withColumns(time_columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_updates, days = self.seen.admit(batch, batch_id)
        affected_keys = materialize(new_updates.select(*self.keys).distinct())
        self.result.upsert(
            self.seen.before(batch_id, days)
            .join(affected_keys, list(self.keys), "left_semi")
            .unionByName(new_updates)
            .groupBy(*self.keys)
            .agg(count("*").alias("updates"), count_distinct("chat_id").alias("chats")),
            batch_id,
        )


class SessionStream(UpsertStream):
    """Sessionizes each chat's messages, splitting on gaps longer than `gap_minutes`.

    Spark's session windows emit a session only after the watermark has passed it. This stream
    writes sessions immediately, and a late message can extend a session or merge two.
    """

    name = "sessions"
    inputs = {"update_log": ("update_id", "kind", "chat_id", "sent_at")}
    schema = "chat_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, messages bigint"
    keys = ("started_at", "chat_id")

    def __init__(self, store: Store, gap_minutes: int = 30):
        super().__init__(store)
        self.gap_minutes = gap_minutes
        self._gap = lit(timedelta(minutes=gap_minutes))
        state_schema = (
            "update_id bigint, day date, chat_id bigint, sent_at timestamp_ntz"
        )
        self.seen = DeduplicationState(self, state_schema, key="update_id", day="day")

    def prepare(self, update_log: DataFrame) -> DataFrame:
        return chat_messages(update_log).withColumn("day", col("sent_at").cast("date"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_messages, days = self.seen.admit(batch, batch_id)
        # Messages in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even the busiest chat to a few rows per day.
        partial_sessions = (
            new_messages.groupBy(
                "chat_id", floor_minutes(col("sent_at"), self.gap_minutes)
            )
            .agg(
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                count("*").alias("messages"),
            )
            .select(*self.result.columns)
        )
        # Sessions only grow, so this batch cannot affect any that ended before the cutoff.
        cutoff = lit(min(days, default=None)).cast("timestamp_ntz") - self._gap
        chat_ids = new_messages.select("chat_id").distinct()
        stored = self.result.read(
            batch_id,
            lambda df: df.where(df.ended_at >= cutoff).join(
                chat_ids, "chat_id", "left_semi"
            ),
        )
        changes = diff_tables(
            self._merge(stored.unionByName(partial_sessions)), stored, self.keys
        )
        latest = {
            name: coalesce(f"{name}_x", f"{name}_y")
            for name in ("ended_at", "messages")
        }
        is_deleted = col("change_type") == "delete"
        self.result.upsert(changes.withColumns(latest), batch_id, delete=is_deleted)

    def _merge(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("chat_id").orderBy("started_at", "ended_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_silence", col("started_at") > previous_end + self._gap
            )
            .withColumn("session", count_if("after_silence").over(window))
            .groupBy("chat_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("messages").alias("messages"),
            )
            .drop("session")
        )


class DeliveryStatusStream(UpsertStream):
    """Tracks the outcome of every queued message from the outbox and the send attempt log.

    Both streams update one aggregate per message, so an attempt may arrive before its message.
    """

    name = "delivery_status"
    inputs = {
        "outbox": MESSAGE_KEYS,
        "send_attempts": ("attempt_id", *MESSAGE_KEYS, "sent_at", "http_status"),
    }
    schema = """
        report_date date, chat_id bigint, outcome string, attempts bigint,
        delivered_at timestamp_ntz, refusals bigint, queued boolean
    """
    keys = MESSAGE_KEYS

    def __init__(self, store: Store):
        super().__init__(store)
        state_schema = """
            attempt_id bigint, report_date date, chat_id bigint, sent_at timestamp_ntz,
            http_status int
        """
        self.seen = DeduplicationState(
            self, state_schema, key="attempt_id", day="report_date"
        )

    def prepare(self, outbox: DataFrame, send_attempts: DataFrame) -> DataFrame:
        attempts = send_attempts.select(*self.inputs["send_attempts"])
        return attempts.unionByName(
            outbox.select(*MESSAGE_KEYS), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_attempts, _ = self.seen.admit(
            batch.where("attempt_id IS NOT NULL"), batch_id
        )
        queued = batch.where("attempt_id IS NULL").select(
            *MESSAGE_KEYS, lit(True).alias("queued")
        )
        delta = materialize(
            _merge_delivery_status(aggregate_attempts(new_attempts), queued)
        )
        self.result.upsert(
            _merge_delivery_status(self.stored_for(delta, batch_id), delta), batch_id
        )

    def read(self) -> DataFrame:
        return self.result.read().where("queued").drop("refusals", "queued")


def _merge_delivery_status(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of partial aggregates and derive each message's outcome."""
    outcome = (
        when(col("delivered_at").isNotNull(), "delivered")
        .when(col("refusals") > 0, "refused")
        .when(col("attempts") > 0, "failing")
        .otherwise("waiting")
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEYS)
        .agg(
            sum_or_zero("attempts").alias("attempts"),
            sum_or_zero("refusals").alias("refusals"),
            F.min("delivered_at").alias("delivered_at"),
            bool_or("queued").alias("queued"),
        )
        .withColumn("outcome", outcome)
    )
