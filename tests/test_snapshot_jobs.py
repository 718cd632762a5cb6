"""Tests for snapshot file ingestion and derived tables. All malformed lines are synthetic."""

from datetime import date

import pytest

from casewire import schemas
from casewire.analytics import countries
from casewire.errors import MissingColumnError, MissingDayError
from casewire.jobs import snapshots as jobs
from casewire.sources.replay import replay_snapshot_files, restore_snapshot_files
from casewire.sources.snapshot_files import (
    REQUIRED_HEADERS,
    audit_files,
    parse_files,
    read_files,
    scan_snapshots,
)
from tests.golden import HEADER
from tests.support import (
    files_below,
    make_df,
    write_landing_file,
    physical_plan,
    rows,
    session_settings,
)


def march_date(day):
    return date(2021, 3, day)


def make_snapshots_df(spark, *records):
    columns = ("report_date", "country_region", "combined_key", "confirmed")
    return make_df(
        spark,
        schemas.CASE_SNAPSHOTS,
        [dict(zip(columns, record)) for record in records],
    )


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    reordered_header = ",".join(["Notes", *reversed(HEADER.split(",")), "Confirmed"])
    write_landing_file(
        tmp_path, "a/03-04-2021.csv", f"\ufeff{HEADER}\r\nNA,1,2,3,4\r\n"
    )
    write_landing_file(
        tmp_path,
        "b é+/03-04-2021.csv",
        f'{reordered_header}\nx,,,,,,,,,,8,7,6,5," B ",99',
    )
    parsed = scan_snapshots(spark, str(tmp_path), [march_date(4)])
    assert rows(parsed.rows, "file_path", "country_region", *schemas.COUNTS) == [
        ("a/03-04-2021.csv", "NA", 1, 2, 3, 4),
        ("b é+/03-04-2021.csv", " B ", 5, 6, 7, 8),
    ]


def test_multi_line_option_parses_quoted_line_breaks(spark, tmp_path):
    write_landing_file(
        tmp_path, "03-04-2021.csv", f'{HEADER}\n"Two\nLines",1\nB,2\n"cut,3'
    )
    parsed = scan_snapshots(spark, str(tmp_path), [march_date(4)], multi_line=True)
    assert rows(parsed.rows, "confirmed", "country_region") == [
        (1, "Two\nLines"),
        (2, "B"),
    ]
    assert rows(parsed.rejects, "payload") == [('"cut,3',)]


def test_header_applies_to_all_partitions_of_split_file(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "03-04-2021.csv",
        "\n".join([HEADER, *(f"A,{n}" for n in range(3000))]),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        files = read_files(spark, str(tmp_path))
        assert files.lines.rdd.getNumPartitions() > 10
        assert rows(parse_files(files).rows, "confirmed") == [(n,) for n in range(3000)]
        assert rows(audit_files(files), "data_lines", "accepted") == [(3000, True)]


def test_restoring_archived_file_in_chunks_preserves_rows(spark):
    csv_lines = [HEADER, *(f"A,{n}" for n in range(25))]
    lines_df = make_df(
        spark,
        schemas.SNAPSHOT_LINES,
        [("03-04-2021.csv", *line) for line in enumerate(csv_lines)],
    )
    [root] = restore_snapshot_files(lines_df, lines_per_piece=10)
    files = read_files(spark, root)
    assert files.headers.count() == 3
    assert rows(parse_files(files).rows, "confirmed") == [(n,) for n in range(25)]


def test_scan_raises_on_missing_day_or_column(spark, tmp_path):
    write_landing_file(tmp_path, "a/03-04-2021.csv", f"{HEADER}\nA,1")
    with pytest.raises(MissingDayError, match="2021-03-03"):
        scan_snapshots(spark, str(tmp_path), [march_date(4), march_date(3)])
    write_landing_file(
        tmp_path, "b/03-04-2021.csv", HEADER.replace("Incident_Rate", "Incidence_Rate")
    )
    with pytest.raises(
        MissingColumnError, match="b/03-04-2021.csv lacks Incident_Rate"
    ):
        scan_snapshots(spark, str(tmp_path), [march_date(4)])


def test_scan_raises_if_any_file_for_required_day_is_empty(spark, tmp_path):
    write_landing_file(tmp_path, "a/03-04-2021.csv", f"{HEADER}\nA,1")
    write_landing_file(tmp_path, "b/03-04-2021.csv", "")
    with pytest.raises(MissingDayError, match="b/03-04-2021.csv is empty"):
        scan_snapshots(spark, str(tmp_path), [march_date(4)])


def test_reading_headers_avoids_text_scan_sort_and_shuffle(spark, tmp_path):
    write_landing_file(tmp_path, "03-04-2021.csv", f"{HEADER}\nA,1")
    plan = physical_plan(read_files(spark, str(tmp_path)).headers)
    assert "Scan text" not in plan and "Sort" not in plan and "Exchange" not in plan


def test_replay_preserves_relative_long_and_non_ascii_paths(spark):
    paths = [
        f"{folder}/03-04-2021.csv" for folder in ("../_x", "ежедневные-отчёты/" * 30)
    ]
    lines = [(path, *line) for path in paths for line in enumerate([HEADER, "A,1"])]
    files = replay_snapshot_files(make_df(spark, schemas.SNAPSHOT_LINES, lines))
    assert rows(parse_files(files).rows, "file_path", "confirmed") == [
        (p, 1) for p in paths
    ]


def test_ingest_quarantines_with_reason_and_is_idempotent(spark, tmp_path, store):
    extra_fields_line = "A" + "," * 14
    lines = [
        HEADER,
        "A,1",
        "A,1",
        "",
        "A,1.5",
        HEADER,
        "A,1.5",
        '"A,1',
        extra_fields_line,
        HEADER,
    ]
    write_landing_file(tmp_path, "in/03-04-2021.csv", "\n".join(lines))
    write_landing_file(tmp_path, "in/03-06-2021.csv", "")
    write_landing_file(
        tmp_path, "in/03-05-2021.csv", HEADER.replace(",Active", "") + "\nA,1"
    )
    write_landing_file(tmp_path, "in/notes.txt", "hello")
    for _ in range(2):
        jobs.ingest_files(read_files(spark, str(tmp_path / "in")), store)
        stored = store.ingested_snapshots.read()
        assert rows(stored, "report_date", "confirmed") == [(march_date(4), 1)] * 2
        assert rows(store.quarantine("snapshot_files").read()) == [
            ("03-04-2021.csv", "bad_count", "A,1.5", 2),
            ("03-04-2021.csv", "repeated_header", HEADER, 2),
            ("03-04-2021.csv", "surplus_cells", extra_fields_line, 1),
            ("03-04-2021.csv", "unclosed_quote", '"A,1', 1),
            (
                "03-05-2021.csv",
                "missing_columns:Active",
                HEADER.replace(",Active", ""),
                1,
            ),
            ("03-06-2021.csv", f"missing_columns:{','.join(REQUIRED_HEADERS)}", "", 1),
            ("notes.txt", "bad_file_name", "hello", 1),
        ]


def test_merge_overwrites_only_partitions_with_valid_new_rows(spark, tmp_path, store):
    store.history.replace_days(
        make_snapshots_df(spark, *((march_date(n), "A", "a", n) for n in (1, 2, 3)))
    )
    unaffected_partitions = [
        f"{store.history.path}/report_date={march_date(n)}" for n in (1, 3)
    ]
    files_before = list(map(files_below, unaffected_partitions))
    write_landing_file(tmp_path, "in/03-01-2021.csv", "Country_Region,Confirmed\nA,10")
    write_landing_file(tmp_path, "in/03-02-2021.csv", f"{HEADER}\nA,20")
    write_landing_file(tmp_path, "in/03-03-2021.csv", HEADER)
    write_landing_file(tmp_path, "in/03-04-2021.csv", f"{HEADER}\nA,40")
    for _ in range(2):
        merged_dates = jobs.merge_into_history(
            read_files(spark, str(tmp_path / "in")), store
        )
        assert merged_dates == [march_date(2), march_date(4)]
        assert rows(store.history.read(), "confirmed") == [(1,), (3,), (20,), (40,)]
    assert list(map(files_below, unaffected_partitions)) == files_before


def test_incremental_growth_refresh_matches_rebuild_with_emptied_partitions(
    spark, store
):
    old_records = [(march_date(n), "A", "a", n * n) for n in range(1, 7)]
    new_records = [
        *old_records[:2],
        (march_date(3), "B", "b", 1),
        *old_records[3:5],
        (march_date(6), "A", "a", 30),
    ]
    new_records.append((march_date(7), "A", "a", 31))
    jobs.rebuild_country_growth(make_snapshots_df(spark, *old_records), store)
    files_before = files_below(
        f"{store.country_growth.path}/report_date={march_date(5)}"
    )

    history = make_snapshots_df(spark, *new_records)
    changes = jobs.refresh_country_growth(
        history, [march_date(3), march_date(6), march_date(7)], store
    )
    assert rows(changes) == [
        (march_date(3), "A", 5, None, "delete"),
        (march_date(4), "A", 7, None, "delete"),
        (march_date(6), "A", 11, 5, "update"),
        (march_date(7), "A", None, 1, "insert"),
    ]
    assert rows(store.country_growth.read()) == rows(
        countries.compute_daily_growth(history)
    )
    assert (
        files_below(f"{store.country_growth.path}/report_date={march_date(5)}")
        == files_before
    )
    assert (
        rows(
            jobs.refresh_country_growth(history, [march_date(3), march_date(6)], store)
        )
        == []
    )


def test_late_or_replayed_batch_does_not_overwrite_newer_values(spark, store):
    newer = make_snapshots_df(
        spark, (march_date(4), "A", "a", None), (march_date(4), "A", None, 9)
    )
    late = make_snapshots_df(
        spark, (march_date(1), "A", "a", 50), (march_date(2), "A", "b", 7)
    )
    for batch in (newer, late, late, newer):
        jobs.upsert_area_latest(batch, store)
    assert rows(store.area_latest.read().drop("deaths", "recovered", "active")) == [
        ("a", march_date(1), march_date(4), None),
        ("b", march_date(2), march_date(2), 7),
    ]
    assert store.area_latest.journal.read().count() == 3


def test_rows_with_null_area_key_are_quarantined(spark, store):
    jobs.write_clean_history(
        make_snapshots_df(spark, *[(march_date(4), "A", None, 9)] * 3), store
    )
    [(source, reason, payload, copies)] = rows(store.quarantine("unkeyed_rows").read())
    assert (source, reason, copies) == ("2021-03-04", "no_combined_key", 3)
    assert '"confirmed":9' in payload
    assert rows(store.clean_history.read()) == []
