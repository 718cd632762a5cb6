"""Update feed and subscriber registry tests. All responses, chats and credentials are synthetic."""

import json
from datetime import date, datetime
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from casewire import schemas
from casewire.sources.feed import audit_responses, extract_chat_ids, scan_updates
from casewire.storage.registry import (
    DatabaseRegistry,
    connection_properties,
    embedded_database_url,
)
from tests.support import make_df, write_landing_file, physical_plan, rows

NOON = datetime(2021, 3, 5, 12)


def make_poll_responses_df(spark, *bodies):
    return make_df(
        spark,
        schemas.POLL_RESPONSES,
        [(n, NOON, body) for n, body in enumerate(bodies)],
    )


def ids(spark, *chat_ids):
    return make_df(spark, schemas.SUBSCRIBERS, [(chat_id,) for chat_id in chat_ids])


@pytest.fixture
def database(spark):
    return DatabaseRegistry(
        spark, embedded_database_url(spark), f"bots.chats_{uuid4().hex}"
    )


@pytest.fixture(params=["files", "database"])
def registry(request, store):
    return (
        store.registry
        if request.param == "files"
        else request.getfixturevalue("database")
    )


@pytest.mark.parametrize("change", [DatabaseRegistry.append, DatabaseRegistry.replace])
def test_database_writes_are_atomic(spark, database, change):
    database.append(ids(spark, 1))
    database._execute(f"ALTER TABLE {database.table} ADD CHECK (chat_id <> 50)")
    with pytest.raises(Py4JJavaError):
        change(database, ids(spark, *range(2, 100)).repartition(4))
    assert rows(database.read()) == [(1,)]


def test_task_retry_does_not_duplicate_database_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: [original_jdbc(*args), original_jdbc(*args)],
    )
    database.append(ids(spark, 1, 2, 2))
    assert rows(database.read()) == [(1,), (2,), (2,)]


def test_connection_settings_are_read_from_environment(spark, database, monkeypatch):
    database.append(ids(spark, 7))
    monkeypatch.setenv("CASEWIRE_JDBC_URL", embedded_database_url(spark))
    monkeypatch.setenv("CASEWIRE_JDBC_PASSWORD", "made-up")
    stored = DatabaseRegistry.from_environment(spark, database.table).read()
    assert rows(stored) == [(7,)]
    assert "made-up" not in physical_plan(stored)


@pytest.mark.parametrize(
    ("url", "given", "expected"),
    [
        (
            "jdbc:postgresql://db.invalid/bots",
            {"user": "u"},
            {"user": "u", "sslmode": "require"},
        ),
        ("jdbc:postgresql://db.invalid/bots?sslmode=verify-full", {}, {}),
        (
            "jdbc:postgresql://db.invalid/bots",
            {"sslmode": "disable"},
            {"sslmode": "disable"},
        ),
        ("jdbc:mysql://db.invalid/bots?connectTimeout=5", {}, {"sslMode": "REQUIRED"}),
        ("jdbc:derby:memory:bots;create=true", {}, {}),
    ],
)
def test_database_server_connections_require_ssl_by_default(
    spark, url, given, expected
):
    assert connection_properties(url, given) == expected
    assert DatabaseRegistry(spark, url, "chats", given)._properties == expected


def test_stringified_message_is_ignored_even_with_duplicate_json_keys(spark):
    stringified = json.dumps(' {"message":{"chat":{"id":1}}}')
    message = '{"message":{"chat":{"id":2}}}'
    body = f'{{"ok":true,"ok":true,"result":[{stringified},{message}]}}'
    assert rows(
        extract_chat_ids(make_poll_responses_df(spark, body)), "pos", "chat_id"
    ) == [(1, 2)]


def test_responses_are_read_one_per_file(spark, tmp_path):
    write_landing_file(tmp_path, "0012.json", '{\n"result": []\n}')
    write_landing_file(tmp_path, "later/unnumbered.json", "{")
    write_landing_file(tmp_path, "notes.txt", "not a response")
    verdicts = dict(
        rows(audit_responses(scan_updates(spark, str(tmp_path))), "verdict", "poll_id")
    )
    assert verdicts.keys() == {"empty", "not_json"} and verdicts["empty"] == 12


def test_audit_rejects_non_strict_json(spark):
    invalid_bodies = [
        '{"result":[NaN]}',
        '{"result":[1,]}',
        '{"result":[01]}',
        '{"a":"\t","result":[]}',
    ]
    invalid_bodies += [
        '{"result":[]},"more":1',
        '{"result":[]},"complete":true}',
        '{"result":[]}}',
    ]
    audit = audit_responses(make_poll_responses_df(spark, *invalid_bodies))
    assert rows(audit, "verdict") == [("not_json",)] * len(invalid_bodies)
