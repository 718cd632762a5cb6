"""Streaming tests covering restarts, replays and late-arriving data."""

import os
import random
from datetime import date, datetime, timedelta

import pytest

from casewire import schemas
from casewire.jobs.store import Store
from casewire.plans import streams as stream_plans
from casewire.plans.sql import render_statement
from casewire.sources.feed import stream_updates
from casewire.sources.snapshot_files import stream_text
from casewire.sources.tables import TABLES, stream_table
from casewire.streaming import cases, chats
from tests import golden
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    make_df,
    write_landing_file,
    rows,
    run_sql,
    write_data_folder,
)

PLANS = [
    stream_plans.stream_sync_subscribers,
    stream_plans.stream_snapshot_ingest,
    stream_plans.stream_daily_leaderboard,
    stream_plans.stream_area_growth,
    stream_plans.stream_incidence_alerts,
    stream_plans.stream_update_traffic,
    stream_plans.stream_chat_sessions,
    stream_plans.stream_delivery_status,
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends to source tables, runs the stream and returns its output."""

    def append_and_run(stream, **tables):
        for name, records in tables.items():
            make_df(spark, TABLES[name], records).write.parquet(
                str(tmp_path / name), mode="append"
            )
        sources = [stream_table(spark, str(tmp_path / name), name) for name in tables]
        stream.start(*sources).awaitTermination()
        return rows(stream.read())

    return append_and_run


def march_date(day):
    return date(2021, 3, day)


def count(day, confirmed, name="A"):
    return dict(
        report_date=march_date(day),
        country_region=name,
        combined_key=name,
        confirmed=confirmed,
    )


def test_late_row_updates_leaderboard_for_same_and_next_day(store, arrive):
    stream = cases.LeaderboardStream(store, k=1)
    initial_batch = [
        count(day, day * step, name)
        for day in (1, 2, 3)
        for name, step in (("A", 2), ("B", 1))
    ]
    assert arrive(stream, case_snapshots=initial_batch) == [
        (march_date(2), 0, "A", 2),
        (march_date(3), 0, "A", 2),
    ]
    revised = arrive(stream, case_snapshots=[count(2, 5)])
    assert revised == [(march_date(2), 0, "A", 7), (march_date(3), 0, "B", 1)]


def test_growth_requires_both_days_and_reflects_corrections(store, arrive):
    stream = cases.AreaGrowthStream(store)
    assert arrive(stream, case_snapshots=[count(3, 10), count(5, 20)]) == []
    assert arrive(stream, case_snapshots=[count(2, 4)]) == [("A", march_date(3), 10, 6)]
    assert arrive(stream, case_snapshots=[count(2, 11), count(3, 1)]) == [
        ("A", march_date(3), 10, -1)
    ]


def test_late_row_updates_alert_without_duplicating_it(spark, store, arrive):
    areas = make_df(spark, schemas.AREAS, [{"combined_key": "A", "population": 1000}])
    stream = cases.IncidenceAlertStream(store, areas)
    assert arrive(stream, case_snapshots=[count(1, 9), count(4, 12)]) == [
        ("A", 1000, march_date(4), 12)
    ]
    assert arrive(stream, case_snapshots=[count(2, 10), count(5, 0)]) == [
        ("A", 1000, march_date(2), 10)
    ]


def test_late_message_merges_two_sessions(store, arrive):
    def event_time(minute):
        return datetime(2021, 3, 4, 23, 30) + timedelta(minutes=minute)

    def make_messages(*minutes):
        return [
            dict(update_id=m, kind="message", chat_id=1, sent_at=event_time(m))
            for m in minutes
        ]

    stream = chats.SessionStream(store)
    assert len(arrive(stream, update_log=make_messages(0, 60, 91))) == 3
    merged = arrive(stream, update_log=make_messages(30, 60))
    assert merged == [
        (1, event_time(0), event_time(60), 3),
        (1, event_time(91), event_time(91), 1),
    ]


def test_sessions_match_sql_after_compaction(spark, tmp_path, store, arrive):
    rng = random.Random(4)
    updates = [
        update
        for update in generate_edge_case_tables(seed=4)["update_log"]
        if update["sent_at"]
    ]
    updates.sort(
        key=lambda update: update["sent_at"] + timedelta(hours=rng.expovariate(1 / 20))
    )
    stream = chats.SessionStream(store)
    batch_size = len(updates) // 18
    for start in range(0, len(updates), batch_size):
        arrive(stream, update_log=updates[start : start + batch_size])

    assert stream.result.journal.superseded()
    data_dir = write_data_folder(tmp_path, {"update_log": updates})
    assert_same_table(
        stream.read(), run_sql(data_dir, render_statement("stream_chat_sessions"))
    )


def test_delivery_status_is_emitted_only_after_outbox_message_arrives(store, arrive):
    stream = chats.DeliveryStatusStream(store)
    sent_at = datetime(2021, 3, 5, 6)
    failed, delivered = (
        (n, march_date(4), 7, sent_at, status) for n, status in enumerate((500, 200))
    )
    assert arrive(stream, outbox=[], send_attempts=[failed]) == []
    status = arrive(stream, outbox=[(march_date(4), 7, "hi")], send_attempts=[failed])
    assert status == [(march_date(4), 7, "failing", 1, None)]
    status = arrive(stream, outbox=[], send_attempts=[delivered])
    assert status == [(march_date(4), 7, "delivered", 2, sent_at)]


def test_full_feed_replay_is_idempotent(spark, tmp_path, store):
    _, feed = golden.write_input_files(tmp_path)
    write_landing_file(feed, "0004.json", "<html>")
    store.registry.append(make_df(spark, schemas.SUBSCRIBERS, [(101,), (202,)]))
    for stream_store in (store, Store(spark, str(tmp_path / "new checkpoint"))):
        stream = chats.SubscriberStream(stream_store, store.registry)
        stream.start(stream_updates(spark, feed)).awaitTermination()
        assert rows(stream.read()) == [
            (chat_id,) for chat_id in golden.EXPECTED_RECIPIENTS
        ]
    assert rows(store.quarantine("feed").read()) == [
        ("poll/4", "not_json", "<html>", 1)
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, store):
    stream = chats.SubscriberStream(store)
    feed = tmp_path / "feed"
    write_landing_file(feed, "2.json", golden.RESPONSES[1])
    stream.start(stream_updates(spark, str(feed))).awaitTermination()
    write_landing_file(feed, "1.json", golden.RESPONSES[2])
    os.utime(feed / "1.json", (1e9, 1e9))
    stream.start(stream_updates(spark, str(feed))).awaitTermination()
    assert rows(stream.read()) == [(404,), (505,)]


def test_running_stream_ingests_new_files_and_quarantines_invalid_input(
    spark, tmp_path, store
):
    root = str(tmp_path / "in")
    write_landing_file(root, "a/03-04-2021.csv", f"{golden.HEADER}\nA,1\nA,many")
    stream = cases.CountryTotalsStream(store, root)
    query = stream.start(stream_text(spark, root), every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "next/b/03-04-2021.csv", "Country_Region\nA")
        write_landing_file(
            tmp_path, "next/c/03-04-2021.csv", f"Notes,{golden.HEADER}\n,A,10"
        )
        (tmp_path / "next").rename(tmp_path / "in" / "next")
        query.processAllAvailable()
        write_landing_file(root, "d/03-04-2021.csv", "")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(stream.read(), "row_count", "confirmed") == [(2, 11)]
    quarantined = rows(store.quarantine("snapshot_files").read(), "source")
    assert quarantined == [
        (f"{folder}/03-04-2021.csv",) for folder in ("a", "d", "next/b")
    ]


def test_starting_stream_leaves_session_config_unchanged(spark, store, arrive):
    conf_before = spark.conf.getAll
    arrive(cases.AreaGrowthStream(store), case_snapshots=[count(1, 1)])
    assert spark.conf.getAll == conf_before
