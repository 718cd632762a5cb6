from datetime import datetime

import pytest

from casewire.cli import main
from casewire.jobs.senders import RecordingSender
from casewire.plans.catalog import all_plans
from casewire.schemas import AREAS, CASE_SNAPSHOTS, SEND_ATTEMPTS, SUBSCRIBERS
from casewire.streaming.cases import CountryTotalsStream
from tests import golden
from tests.support import make_df, write_landing_file, rows


@pytest.fixture
def options(tmp_path, store):
    snapshots, feed = golden.write_input_files(tmp_path)
    values = {"store": store.root, "snapshots": snapshots, "feed": feed}
    values["record-to"] = str(tmp_path / "sent")
    return lambda *names: [f"--{name}={values[name]}" for name in names]


def test_daily_then_deliver_and_prune(spark, tmp_path, store, options):
    store.registry.append(make_df(spark, SUBSCRIBERS, golden.REGISTRY))
    path_args = options("snapshots", "feed", "store", "record-to")
    assert main(["daily", "--run-date=2021-03-05", *path_args]) == 0
    assert main(["deliver", *options("store", "record-to")]) == 0
    assert main(["prune", *options("store")]) == 0
    sent = RecordingSender(spark, str(tmp_path / "sent")).recorded(spark)
    assert rows(sent, "chat_id", "text") == [
        (chat, golden.EXPECTED_MESSAGE) for chat in golden.EXPECTED_RECIPIENTS
    ]
    assert rows(store.registry.read()) == [
        (chat,) for chat in golden.EXPECTED_RECIPIENTS
    ]


def test_pruned_chat_is_resubscribed_only_after_new_message(
    spark, tmp_path, store, options
):
    daily_args = [
        "daily",
        "--run-date=2021-03-05",
        *options("snapshots", "feed", "store", "record-to"),
    ]
    assert main(daily_args) == 0
    blocked_attempts = [
        (chat, golden.REPORT_DATE, chat, datetime(2999, 1, 1), 403)
        for chat in (303, 505)
    ]
    store.send_attempts.append(make_df(spark, SEND_ATTEMPTS, blocked_attempts))
    assert main(["prune", *options("store")]) == 0
    write_landing_file(
        tmp_path, "feed/0004.json", '{"result":[{"message":{"chat":{"id":505}}}]}'
    )
    assert main(daily_args) == main(["erase", *options("store")]) == 0
    assert rows(store.registry.read()) == [(-1001234567890,), (101,), (404,), (505,)]


def test_missing_snapshot_is_reported_without_traceback(options, capsys):
    path_args = options("snapshots", "feed", "store", "record-to")
    assert main(["daily", "--run-date=2021-03-06", *path_args]) == 1
    assert "no snapshot file for 2021-03-05" in capsys.readouterr().err


def test_missing_input_directory_fails_before_writing(tmp_path, options, capsys):
    path_args = [
        f"--feed={tmp_path / 'typo'}",
        *options("snapshots", "store", "record-to"),
    ]
    assert main(["daily", "--run-date=2021-03-05", *path_args]) == 1
    assert "typo" in capsys.readouterr().err and not (tmp_path / "store").exists()


def test_load_and_backfill(store, options):
    assert main(["load-snapshots", *options("snapshots", "store")]) == 0
    assert main(["load-feed", *options("feed", "store")]) == 0
    assert main(["backfill", *options("store")]) == 0
    assert rows(store.reports.read(), "text") == [(golden.EXPECTED_MESSAGE,)]
    assert store.country_growth.read().count() == 11
    assert rows(store.update_log.read(), "update_id", "chat_id") == [(7, 505)]


def test_watch_feed_and_watch_snapshots_populate_store(store, options):
    assert main(["watch-feed", *options("feed", "store")]) == 0
    assert main(["watch-snapshots", *options("snapshots", "store")]) == 0
    assert store.registry.read().count() == 5
    assert CountryTotalsStream(store, "").read().count() == 24


def test_watch_prints_incidence_alerts(spark, tmp_path, options, capsys):
    landing = tmp_path / "landing"
    area = {"combined_key": "Hotspot", "population": 1000}
    make_df(spark, AREAS, [area]).write.parquet(str(landing / "areas.parquet"))
    row = {
        "combined_key": "Hotspot",
        "report_date": golden.REPORT_DATE,
        "confirmed": 25,
    }
    make_df(spark, CASE_SNAPSHOTS, [row]).write.parquet(str(landing / "case_snapshots"))
    assert (
        main(["watch", "incidence_alerts", f"--landing={landing}", *options("store")])
        == 0
    )
    assert capsys.readouterr().out.count("Hotspot") == 2


def test_plans_are_listed_and_run(spark, data_root, tmp_path, capsys):
    assert main(["plans"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )
    path_args = [f"--data={data_root / 'sf0.001'}", f"--output={tmp_path / 'out'}"]
    assert main(["plan", "daily_report", "--run-date=2021-02-02", *path_args]) == 0
    assert (
        "Report for: 01-02-2021"
        in spark.read.parquet(str(tmp_path / "out")).first().text
    )
