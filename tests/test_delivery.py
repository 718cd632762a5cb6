"""Tests for the outbox, the senders and the end-to-end daily job, with fake chats and endpoints."""

import os
import sys
import time
from collections import Counter
from contextlib import contextmanager, nullcontext
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext, cloudpickle

from casewire import schemas
from casewire.errors import MissingColumnError, MissingDayError
from casewire.jobs import daily, publishing, senders
from casewire.jobs.delivery import BatchConfig, deliver
from casewire.jobs.senders import HttpSender, Message, RecordingSender
from casewire.operators.ids import fan_out
from tests import golden
from tests.golden import REPORT_DATE, RUN_DATE
from tests.support import (
    SimulatedCrash,
    files_below,
    make_df,
    write_landing_file,
    rows,
    inject_failure,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def recorder(spark, tmp_path):
    return RecordingSender(spark, str(tmp_path / "sent"))


@contextmanager
def moody_sender():
    def send(message):
        if message.chat_id == 0:
            raise TimeoutError("https://chat.invalid/made-up-token")
        return message.chat_id

    yield send


def test_delivery_continues_after_errors_and_retries_only_pending_messages(
    spark, store, recorder
):
    chat_ids = [0, 200, 200, 400, 403, 429, 502]
    outbox = make_df(
        spark, schemas.OUTBOX, [(REPORT_DATE, chat, "hi") for chat in chat_ids]
    )
    deliver(outbox, moody_sender, store, senders=1)
    assert rows(store.send_attempts.read(), "http_status", "error_text") == [
        (None, "TimeoutError"),
        *((status, None) for status in (200, 400, 403, 429, 502)),
    ]
    for _ in range(2):
        deliver(outbox, recorder, store)
        retried = rows(recorder.recorded(spark), "chat_id", "earlier_attempts")
        assert retried == [(0, 1), (429, 1), (502, 1)]
    assert store.send_attempts.read().select("attempt_id").distinct().count() == 9


def make_crashing_sender(crash_after, recorder, attempts):
    """Return a recording sender that kills its worker during a task's first `attempts` attempts."""

    @contextmanager
    def sender():
        with recorder() as record:
            send_counter = count(1)

            def send(message):
                attempt = TaskContext.get().attemptNumber()
                if attempt < attempts and (attempt or next(send_counter) > crash_after):
                    os._exit(1)
                status = record(message)
                record.flush()
                return status

            yield send

    return sender


def get_delivery_count_histogram(spark, recorder):
    """Count how many messages were sent once, twice and so on."""
    return Counter(
        Counter(rows(recorder.recorded(spark), "report_date", "chat_id")).values()
    )


def test_task_retry_resends_only_the_unlogged_chunk(spark, store, recorder):
    outbox = make_df(
        spark, schemas.OUTBOX, [(REPORT_DATE, chat, "hi") for chat in range(80)]
    )
    deliver(
        outbox,
        make_crashing_sender(23, recorder, attempts=1),
        store,
        2,
        BatchConfig(chunk_messages=10),
    )
    assert get_delivery_count_histogram(spark, recorder) == {1: 74, 2: 6}
    assert rows(store.send_attempts.read(), "chat_id") == [(n,) for n in range(80)]


def test_restart_resends_at_most_one_chunk_per_crashed_sender(spark, store, recorder):
    outbox = make_df(
        spark, schemas.OUTBOX, [(REPORT_DATE, chat, "hi") for chat in range(160)]
    )
    with pytest.raises(Py4JJavaError):
        deliver(
            outbox,
            make_crashing_sender(23, recorder, attempts=2),
            store,
            4,
            BatchConfig(10),
        )
    while spark.sparkContext.statusTracker().getActiveStageIds():
        time.sleep(0.1)
    assert store.send_attempts.read().count() >= 20
    deliver(outbox, recorder, store)
    counts = get_delivery_count_histogram(spark, recorder)
    assert counts[1] + counts[2] == 160 and counts[2] <= 4 * 10


@pytest.mark.parametrize(
    "batching", [BatchConfig(1, 60), BatchConfig(1000, 0)], ids=["count", "time"]
)
def test_message_is_recorded_before_its_outcome_is_logged(
    spark, store, recorder, batching
):
    log_dir = Path(store.send_attempts.path)
    sent_dir = Path(recorder.folder.removeprefix("file:"))

    @contextmanager
    def file_counting_sender():
        with recorder() as record:

            def send(message):
                record(message)
                return 10 * len([*sent_dir.glob("*.parquet")]) + len(
                    [*log_dir.glob("*/*.parquet")]
                )

            send.flush = record.flush
            yield send

    outbox = make_df(
        spark, schemas.OUTBOX, [(REPORT_DATE, chat, "hi") for chat in range(3)]
    )
    deliver(outbox, file_counting_sender, store, 1, batching)
    assert rows(store.send_attempts.read(), "http_status") == [(0,), (11,), (22,)]


def test_large_outbox_is_sent_in_rounds_preserving_order_per_chat(
    spark, store, recorder
):
    queued = [
        (day, chat, "hi") for day in (RUN_DATE, REPORT_DATE) for chat in range(30)
    ]
    deliver(
        make_df(spark, schemas.OUTBOX, queued),
        recorder,
        store,
        2,
        BatchConfig(share_messages=10),
    )
    assert get_delivery_count_histogram(spark, recorder) == {1: 60}
    log = rows(store.send_attempts.read(), "chat_id", "sent_at", "report_date")
    assert [day for _, _, day in log] == [REPORT_DATE, RUN_DATE] * 30
    assert len({path.name[:32] for path in files_below(store.send_attempts.path)}) == 3


def test_http_sender_posts_request_with_idempotency_key(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) > 1:
            raise HTTPError(request.full_url, 403, "blocked", {}, None)
        return nullcontext(SimpleNamespace(status=200))

    monkeypatch.setenv("CASEWIRE_SEND_URL", "https://chat.invalid/send")
    monkeypatch.setattr(senders.request, "urlopen", fake_urlopen)
    message = Message(REPORT_DATE, -5, "a b", "chat_id=-5&text=a+b", 0)
    with HttpSender()() as send:
        assert [send(message), send(message)] == [200, 403]
    assert (requests[0].full_url, requests[0].data) == (
        "https://chat.invalid/send",
        b"chat_id=-5&text=a+b",
    )
    assert requests[0].get_header("Idempotency-key") == "2021-03-04:-5"


def test_build_outbox_accepts_at_most_one_report(spark):
    chats = make_df(spark, schemas.SUBSCRIBERS, [(1,), (1,), (None,)])
    reports = make_df(spark, schemas.REPORTS, [(REPORT_DATE, "a"), (RUN_DATE, "b")])
    assert rows(fan_out(chats, reports.where("text = 'a'"))) == [(REPORT_DATE, 1, "a")]
    assert rows(fan_out(chats, reports.where("text = 'c'"))) == []
    with pytest.raises(Py4JJavaError, match="TOO_MANY_ROWS"):
        fan_out(chats, reports).collect()


def test_queue_report_overwrites_one_partition_even_without_subscribers(spark, store):
    earlier_row = (date(2021, 3, 3), 9, "old")
    store.outbox.replace_days(
        make_df(spark, schemas.OUTBOX, [earlier_row, (REPORT_DATE, 9, "old")])
    )
    files_before = files_below(f"{store.outbox.path}/report_date={earlier_row[0]}")
    report = make_df(spark, schemas.REPORTS, [(REPORT_DATE, "new")])
    chats = make_df(spark, schemas.SUBSCRIBERS, [(1,)])

    for _ in range(2):
        publishing.queue_report(report, chats, store)
        assert rows(store.outbox.read()) == [earlier_row, (REPORT_DATE, 1, "new")]
    publishing.queue_report(report, chats.limit(0), store)
    assert rows(store.outbox.read()) == [earlier_row]
    assert (
        files_below(f"{store.outbox.path}/report_date={earlier_row[0]}") == files_before
    )


@pytest.mark.parametrize(
    "step", ["report_from_files", "sync_subscribers", "queue_report", "deliver"]
)
def test_daily_rerun_recovers_from_crash_after_any_step(
    spark, tmp_path, store, recorder, monkeypatch, step
):
    store.registry.append(make_df(spark, schemas.SUBSCRIBERS, golden.REGISTRY))
    arguments = (RUN_DATE, *golden.write_input_files(tmp_path), store, recorder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_failure(patch, daily, step, after=True)
        daily.run_daily(*arguments)
    daily.run_daily(*arguments)

    messages = [
        (REPORT_DATE, chat, golden.EXPECTED_MESSAGE)
        for chat in golden.EXPECTED_RECIPIENTS
    ]
    assert rows(store.registry.read()) == [
        (chat,) for chat in sorted([202, *golden.EXPECTED_RECIPIENTS])
    ]
    assert rows(store.outbox.read()) == messages
    assert rows(recorder.recorded(spark), "report_date", "chat_id", "text") == messages


@pytest.mark.parametrize(
    ("previous_day", "error"),
    [
        ("", MissingDayError),
        (golden.HEADER + "\nAlpha,pending", MissingDayError),
        (golden.PREVIOUS_DAY_CSV.replace("Lat,", "Latitude,"), MissingColumnError),
    ],
    ids=["empty file", "no sound line", "renamed column"],
)
def test_daily_run_writes_nothing_for_invalid_snapshots(
    tmp_path, store, recorder, previous_day, error
):
    input_paths = golden.write_input_files(tmp_path)
    write_landing_file(tmp_path, "snapshots/03-03-2021.csv", previous_day)
    with pytest.raises(error):
        daily.run_daily(RUN_DATE, *input_paths, store, recorder)
    assert not Path(store.root).exists() and not (tmp_path / "sent").exists()
