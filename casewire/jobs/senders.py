"""Message senders used by the delivery job.

A sender factory is a zero-argument callable that returns a context manager. Each delivery task
enters it once and calls the yielded sender with every `Message`; the call returns the HTTP status.
A sender that buffers messages provides a `flush` method, which is called before their outcomes are
logged. The sender manages its own endpoint and credentials, which never appear in a column.
"""

import os
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from typing import NamedTuple
from urllib import error, request
from uuid import uuid4

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from casewire import schemas
from casewire.storage.tables import ParquetTable
from casewire.workspace.folders import Folder
from casewire.workspace.task_files import TaskFolder


class Message(NamedTuple):
    """A message for a single chat. `request` is the form-encoded `chat_id=...&text=...` body."""

    report_date: date
    chat_id: int
    text: str
    request: str
    earlier_attempts: int

    @property
    def idempotency_key(self) -> str:
        """A key that is stable across retries, so the receiver can deduplicate messages."""
        return f"{self.report_date.isoformat()}:{self.chat_id}"


Sender = Callable[[Message], int]
SenderFactory = Callable[[], AbstractContextManager[Sender]]


class HttpSender:
    """Sender that posts each request to a URL set in an executor environment variable.

    The URL usually contains the bot token, so it is read on the executors rather than serialized
    with the tasks. `per_second` is the rate limit per task.
    """

    def __init__(
        self,
        url_variable: str = "CASEWIRE_SEND_URL",
        per_second: float = 30,
        timeout: float = 30,
    ):
        self.url_variable = url_variable
        self.per_second = per_second
        self.timeout = timeout

    @contextmanager
    def __call__(self) -> Iterator[Sender]:
        url = os.environ.get(self.url_variable)
        if not url:
            raise RuntimeError(
                f"set {self.url_variable} on the executors to the URL for sending"
            )
        next_send_time = time.monotonic()

        def send(message: Message) -> int:
            nonlocal next_send_time
            time.sleep(max(0.0, next_send_time - time.monotonic()))
            next_send_time = time.monotonic() + 1 / self.per_second
            headers = {"Idempotency-Key": message.idempotency_key}
            http_request = request.Request(
                url, message.request.encode("ascii"), headers
            )
            try:
                with request.urlopen(http_request, timeout=self.timeout) as response:
                    return response.status
            except error.HTTPError as http_error:
                return http_error.code

        yield send


class RecordingSender:
    """Dry-run sender that accepts every message and writes it to a shared folder."""

    SCHEMA = f"{schemas.OUTBOX}, request string, earlier_attempts bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder).uri

    @contextmanager
    def __call__(self) -> Iterator[Sender]:
        session = _RecordingSession(TaskFolder(self.folder))
        yield session
        session.flush()

    def recorded(self, spark: SparkSession) -> DataFrame:
        """Return all recorded messages, one row per send attempt, including duplicates."""
        return ParquetTable(spark, self.folder, self.SCHEMA).read()


class _RecordingSession:
    """Per-task dry-run sender that buffers messages and flushes them to Parquet."""

    def __init__(self, folder: TaskFolder):
        self._folder = folder
        self._held: list[Message] = []

    def __call__(self, message: Message) -> int:
        self._held.append(message)
        return 200

    def flush(self) -> None:
        if self._held:
            columns = list(map(list, zip(*self._held)))
            with self._folder.create(f"{uuid4().hex}.parquet") as out:
                parquet.write_table(pa.table(columns, Message._fields), out)
            self._held.clear()
