"""Tests for erasing the data of chats that sent /stop. All chats and messages are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyarrow import parquet

from casewire import schemas
from casewire.jobs.erasure import _exclude_chats, erase_stopped_chats
from casewire.storage.tables import DatePartitionedTable, ParquetTable
from casewire.workspace.folders import TemporaryFolder
from tests.support import (
    SimulatedCrash,
    files_below,
    make_df,
    physical_plan,
    rows,
    session_settings,
    inject_failure,
)

NOON = datetime(2021, 3, 5, 12)
DAYS = [date(2021, 3, day) for day in (1, 2, 3)]
QUEUED_MESSAGES = [(DAYS[0], 1), (DAYS[1], 1), (DAYS[1], 2), (DAYS[1], 2), (DAYS[2], 3)]


def write(store, *messages, first_id=0):
    updates = [
        dict(update_id=update_id, kind="message", chat_id=chat, sent_at=NOON, text=text)
        for update_id, (chat, text) in enumerate(messages, first_id)
    ]
    store.update_log.append(make_df(store.spark, schemas.UPDATE_LOG, updates))


@pytest.fixture
def filled(spark, store):
    store.registry.append(
        make_df(spark, schemas.SUBSCRIBERS, [(1,), (2,), (2,), (None,)])
    )
    write(
        store,
        (1, "/start"),
        (1, "/STOP@bot"),
        (2, "/stop"),
        (2, "/start"),
        (3, "/stopped"),
    )
    store.outbox.replace_days(make_df(spark, schemas.OUTBOX, QUEUED_MESSAGES))
    store.send_attempts.append(
        make_df(spark, schemas.SEND_ATTEMPTS, [(0, *m) for m in QUEUED_MESSAGES])
    )
    return store


def read_chat_ids_on_disk(store):
    files = Path(store.root).rglob("*.parquet")
    return {
        c
        for file in files
        for c in parquet.ParquetFile(file).read()["chat_id"].to_pylist()
    }


def assert_only_first_chat_erased(store):
    assert read_chat_ids_on_disk(store) == {2, 3, None}
    assert rows(store.registry.read()) == [(None,), (2,), (2,)]
    assert rows(store.update_log.read(), "update_id") == [(2,), (3,), (4,)]
    for table in (store.outbox, store.send_attempts):
        assert rows(table.read(), "report_date", "chat_id") == QUEUED_MESSAGES[2:]


def test_erases_stopped_chat_without_rewriting_unaffected_partitions(filled):
    other_partition = f"{filled.outbox.path}/report_date={DAYS[2]}"
    files_before = files_below(other_partition)
    erase_stopped_chats(filled)
    assert_only_first_chat_erased(filled)
    first_run_files = files_below(filled.root)
    erase_stopped_chats(filled)
    assert (
        files_below(filled.root) == first_run_files
        and files_below(other_partition) == files_before
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(DatePartitionedTable, "replace_days"), (ParquetTable, "overwrite")],
)
def test_crash_during_overwrite_does_not_lose_retained_rows(
    filled, monkeypatch, owner, step
):
    original = getattr(owner, step)

    def truncate_and_crash(table, retained_df, *days):
        if table.path not in (filled.outbox.path, filled.update_log.path):
            return original(table, retained_df, *days)
        original(table, retained_df.limit(0), *days)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, truncate_and_crash)
        erase_stopped_chats(filled)
    erase_stopped_chats(filled)
    assert_only_first_chat_erased(filled)


def test_later_erasure_removes_rows_left_by_crashed_run(filled, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_failure(patch, TemporaryFolder, "discard")
        erase_stopped_chats(filled)
    write(filled, (2, "/stop"), first_id=9)
    erase_stopped_chats(filled)
    assert read_chat_ids_on_disk(filled) == {3, None}


def test_partition_with_long_texts_is_rewritten_in_small_tasks(spark, store):
    queued = [(DAYS[0], chat, "long " * 200) for chat in [*range(600)] * 2]
    queued += [(DAYS[1], chat, "short") for chat in range(600)]
    write(store, (1, "/stop"))
    store.outbox.append(make_df(spark, schemas.OUTBOX, queued))
    with session_settings(spark, {"spark.casewire.task.bytes": "100000"}):
        erase_stopped_chats(store)
    files_by_day = (
        Path(store.outbox.path).glob(f"report_date={day}/*.parquet") for day in DAYS[:2]
    )
    long_counts, short_counts = (
        [parquet.read_metadata(file).num_rows for file in files]
        for files in files_by_day
    )
    assert max(long_counts) <= 200 and short_counts == [599]
    assert rows(store.outbox.read()) == sorted(row for row in queued if row[1] != 1)


@pytest.mark.parametrize("copies", [1, 600])
def test_exclude_chats_avoids_sort_merge_join_without_broadcast(spark, copies):
    expected = [(DAYS[0], None, "text"), *[(DAYS[0], 2, "text")] * copies]
    outbox = make_df(spark, schemas.OUTBOX, [*expected, (DAYS[0], 1, "text")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = _exclude_chats(outbox, make_df(spark, schemas.SUBSCRIBERS, [(1,)]))
        assert "SortMergeJoin" not in physical_plan(result)
        assert rows(result, "report_date", "chat_id", "text") == expected
