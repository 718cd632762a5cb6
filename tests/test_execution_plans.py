"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from casewire.analytics import areas, report
from casewire.analytics.delivery import get_pending_messages
from casewire.jobs.snapshots import upsert_area_latest, write_area_series
from casewire.operators.compare import filter_new_rows
from casewire.plans import DEFAULT_RUN_DATE
from casewire.plans.catalog import all_plans
from casewire.sources.tables import read_table, read_tables
from casewire.storage.journal import UpsertTable
from casewire.workspace.scratch import materialize
from tests.support import assert_same_table, physical_plan, session_settings


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: physical_plan(
        all_plans()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.fixture
def snapshots(spark, data_root):
    return read_table(spark, str(data_root / "sf0.001"), "case_snapshots")


def test_leaderboard_prunes_partitions_and_columns_and_avoids_global_sort(
    snapshots, store
):
    store.history.replace_days(snapshots)
    plan = physical_plan(
        report.build_leaderboard(store.history.read(), DEFAULT_RUN_DATE)
    )
    scanned_dates = re.findall(r"PartitionFilters: .* = ([\d-]+)", plan)
    assert sorted(scanned_dates) == ["2021-03-03", "2021-03-04"]
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        5,
        5,
    ]
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("extract_chat_ids", 0),
        ("poll_response_audit", 0),
        ("encode_query", 0),
        ("country_daily_rollup", 1),
        ("country_progress", 2),
        ("fill_series_gaps", 2),
        ("repair_running_totals", 2),
        ("growth_spikes", 2),
        ("smooth_area_growth", 2),
        ("estimate_reproduction_number", 2),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_top_areas_per_country_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*, 3, Partial",
        plan_of("top_areas_per_country"),
    )


def test_filters_do_not_duplicate_json_parsing(plan_of):
    # Three parses: the body, each entry, and a reparse of only the bodies with a quoted brace.
    plan = plan_of("extract_chat_ids")
    assert plan.count("from_json(") == 3 and plan.count("regexp_replace(body") == 1


def test_audience_growth_pushes_down_filter_and_prunes_text_column(plan_of):
    plan = plan_of("audience_growth")
    assert "EqualTo(kind,message)" in plan and "text:string" not in plan


def test_filter_new_rows_broadcasts_small_batch_to_avoid_shuffling_large_table(spark):
    plan = physical_plan(
        filter_new_rows(materialize(spark.range(5)), spark.range(10**12), ["id"])
    )
    assert "BroadcastHashJoin LeftSemi BuildRight" in plan


def test_area_analytics_on_bucketed_series_need_no_shuffle(snapshots, store):
    series = write_area_series(snapshots, "area_series", 4, store)
    for analysis in (areas.filled_series, areas.repaired_totals, areas.spikes):
        assert "Exchange" not in physical_plan(analysis(series))
        assert_same_table(analysis(series), analysis(snapshots).toArrow())


def test_small_upsert_filters_stored_areas_before_shuffle(
    snapshots, store, monkeypatch
):
    upsert_area_latest(snapshots, store)
    plans = []
    monkeypatch.setattr(
        UpsertTable, "upsert", lambda _, df: plans.append(physical_plan(df))
    )
    upsert_area_latest(snapshots.limit(1), store)
    tree = plans[0].split("\n\n")[0]
    above_join, below_join = tree.split("BroadcastHashJoin LeftSemi")
    assert " Exchange" in above_join and " Exchange" not in below_join


def test_get_pending_messages_shuffles_text_column_once(spark, data_root):
    tables = read_tables(spark, str(data_root / "sf0.001"), "outbox", "send_attempts")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(get_pending_messages(*tables))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert (
        sum(bool(re.search(r"\b(text|max)#", columns)) for columns in shuffle_inputs)
        == 1
    )
