"""Deliver queued messages through a sender and log the outcome of each attempt."""

import time
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from casewire.analytics.delivery import get_pending_messages
from casewire.functions.text import encode_query
from casewire.jobs.senders import Message, Sender, SenderFactory
from casewire.jobs.store import Store
from casewire.workspace.folders import Folder
from casewire.workspace.scratch import new_scratch_folder
from casewire.workspace.task_files import TaskFolder

_OUTCOME_TYPE = pa.struct(
    {
        "chat_id": pa.int64(),
        "sent_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "latency_ms": pa.int32(),
        "error_text": pa.string(),
    }
)


class BatchConfig(NamedTuple):
    """Log flush thresholds (messages or seconds) and the approximate message limit per task."""

    chunk_messages: int = 50
    chunk_seconds: float = 5.0
    share_messages: int = 200_000


def with_request(messages: DataFrame) -> DataFrame:
    """Add a `request` column containing the form-encoded chat ID and text."""
    params = {"chat_id": col("chat_id"), "text": col("text")}
    return messages.withColumn("request", encode_query(params))


def deliver(
    outbox: DataFrame,
    sender_factory: SenderFactory,
    store: Store,
    senders: int | None = None,
    batching: BatchConfig = BatchConfig(),
) -> None:
    """Attempt each message still pending according to `send_attempts` once, and log the outcome.

    Rerun to resume after an interruption or to retry transient failures. Delivery is at-least-once:
    tasks log outcomes in small chunks, so a task or application failure resends at most one chunk
    per sender. `senders` tasks run in parallel, for as many rounds as the outbox size requires.
    All reports for a chat are sent by the same task, oldest first.
    """
    senders = senders or store.spark.sparkContext.defaultParallelism
    counts_by_day = dict(outbox.groupBy("report_date").count().collect())
    pending = get_pending_messages(outbox, store.send_attempts.read_days(counts_by_day))
    n_rounds = -(-sum(counts_by_day.values()) // (senders * batching.share_messages))
    log_uri = Folder(store.spark, store.send_attempts.path).uri
    for messages in _split_into_rounds(pending, n_rounds):
        send_partition = partial(
            _send_partition, sender_factory, batching, log_uri, uuid4().hex
        )
        (
            messages.repartition(senders, "chat_id")
            .sortWithinPartitions("report_date")
            .transform(with_request)
            .select(*Message._fields)
            .mapInArrow(send_partition, "nothing int")
            .collect()
        )


def _split_into_rounds(messages: DataFrame, n_rounds: int) -> list[DataFrame]:
    """Split messages by chat ID hash, materializing multiple rounds to avoid recomputation."""
    if n_rounds <= 1:
        return [messages] * n_rounds
    folder = new_scratch_folder(messages.sparkSession, "rounds")
    with_round = messages.withColumn("round", pmod(xxhash64("chat_id"), lit(n_rounds)))
    with_round.write.partitionBy("round").parquet(folder)
    materialized = messages.sparkSession.read.schema(with_round.schema).parquet(folder)
    return [materialized.where(col("round") == index) for index in range(n_rounds)]


class _DailyAttemptLog:
    """One partition's outcomes for one report date, stored as numbered `send_attempts` files.

    File names are deterministic, so a retried task can load already attempted chats into `tried`.
    """

    def __init__(self, log_uri: str, file_prefix: str, day: date):
        self._folder = TaskFolder(f"{log_uri}/report_date={day.isoformat()}")
        self._names = (f"{file_prefix}-{index}.parquet" for index in count())
        self.tried: set[int] = set()
        for name in self._names:
            if not self._folder.holds(name):
                self._names = chain([name], self._names)
                break
            with self._folder.open(name) as chunk:
                self.tried.update(
                    parquet.ParquetFile(chunk).read()["chat_id"].to_pylist()
                )

    def commit(self, outcomes: list[tuple]) -> None:
        attempt_ids = np.random.default_rng().integers(2**63, size=len(outcomes))
        chunk = pa.Table.from_struct_array(pa.array(outcomes, _OUTCOME_TYPE))
        with self._folder.create(next(self._names)) as out:
            parquet.write_table(chunk.append_column("attempt_id", [attempt_ids]), out)


def _send_partition(
    sender_factory: SenderFactory,
    batching: BatchConfig,
    log_uri: str,
    round_id: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_prefix = f"{round_id}-{TaskContext.get().partitionId()}"
    messages = chain.from_iterable(
        map(Message, *b.to_pydict().values()) for b in batches
    )
    with sender_factory() as send:
        for day, day_messages in groupby(messages, attrgetter("report_date")):
            log = _DailyAttemptLog(log_uri, file_prefix, day)
            pending = (
                message for message in day_messages if message.chat_id not in log.tried
            )
            for outcomes in _batch_outcomes(
                (_attempt_send(send, message) for message in pending), batching
            ):
                if hasattr(send, "flush"):
                    send.flush()
                log.commit(outcomes)
    return iter(())


def _batch_outcomes(
    outcomes: Iterable[tuple], batching: BatchConfig
) -> Iterator[list[tuple]]:
    buffer, last_flush = [], time.monotonic()
    for outcome in outcomes:
        buffer.append(outcome)
        interval_elapsed = time.monotonic() - last_flush >= batching.chunk_seconds
        if interval_elapsed or len(buffer) >= batching.chunk_messages:
            yield buffer
            buffer, last_flush = [], time.monotonic()
    if buffer:
        yield buffer


def _attempt_send(send: Sender, message: Message) -> tuple:
    """Send once and return the outcome. Omit exception messages, which may leak the endpoint."""
    sent_at = datetime.now(timezone.utc).replace(tzinfo=None)
    start_time = time.monotonic()
    try:
        status = send(message)
    except Exception as error:
        return message.chat_id, sent_at, None, None, type(error).__name__
    return (
        message.chat_id,
        sent_at,
        status,
        int((time.monotonic() - start_time) * 1000),
        None,
    )
