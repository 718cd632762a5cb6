"""Task sizes stay bounded regardless of the number of areas. All areas are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, spark_partition_id

from casewire.analytics import areas
from casewire.jobs.snapshots import write_area_series
from casewire.models.forecast import _build_weekly_features
from casewire.models.reproduction import reproduction_number
from casewire.models.waves import detect_waves
from casewire.operators.partitioning import aggregate_and_partition_by_key
from casewire.operators.series import daily_series
from tests.support import make_df, physical_plan, rows, session_settings

AREAS, DAYS, TASK_ROWS = 400, 50, 1000


@pytest.fixture
def history(spark):
    """Yield a history where each area has one January wave and a constant total from 31 January."""
    with session_settings(spark, {"spark.casewire.task.rows": str(TASK_ROWS)}):
        yield spark.range(AREAS * DAYS).selectExpr(
            f"string(id div {DAYS} % 3) AS country_region",
            f"string(id div {DAYS}) AS combined_key",
            f"date_add(DATE '2021-01-01', int(id % {DAYS})) AS report_date",
            f"bigint(round(5000 - 5000 * cos(pi() * least(id % {DAYS}, 30) / 30))) AS confirmed",
        )


def assert_all_areas_in_small_tasks(df):
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count_distinct("combined_key")
    )
    area_counts = [n_areas for _, n_areas in rows(partition_counts_df)]
    assert sum(area_counts) == AREAS
    assert max(area_counts) * DAYS <= 2 * TASK_ROWS


def assert_repartitioned_before_aggregation(df):
    """Assert that scan stages do not aggregate, so they hold no per-area state at any input size."""
    plan_tree = physical_plan(df).split("\n\n")[0]
    scan_stages = [
        fragment.rpartition("Exchange")[2]
        for fragment in re.split(r"\bRange\b", plan_tree)[:-1]
    ]
    assert scan_stages and not any("Aggregate" in stage for stage in scan_stages)


def with_duplicate_rows(history, n_copies):
    duplicates_df = history.sparkSession.range(n_copies, numPartitions=20)
    return history.union(
        duplicates_df.selectExpr("'0'", "'0'", "DATE '2021-01-02'", "7L")
    )


def test_reproduction_number_bounds_task_size(history):
    assert_all_areas_in_small_tasks(reproduction_number(history))


def test_bucketed_series_exceeding_task_size_is_not_reshuffled(history, store):
    series_df = write_area_series(history, "large_area_series", 4, store)
    assert "Exchange" not in physical_plan(areas.repaired_totals(series_df))


def test_detect_waves_bounds_task_size(history):
    assert_all_areas_in_small_tasks(detect_waves(history).where("grain = 'area'"))


def test_build_weekly_features_bounds_task_size(history):
    assert_all_areas_in_small_tasks(_build_weekly_features(history, date(2021, 2, 19)))


def test_find_stale_periods_bounds_task_size(history):
    stale_periods_df = areas.find_stale_periods(history)
    assert_all_areas_in_small_tasks(stale_periods_df)
    expected = (date(2021, 1, 31), date(2021, 2, 19), 20, 10_000, True)
    assert rows(stale_periods_df.drop("combined_key")) == [expected] * AREAS


def test_detect_waves_repartitions_before_aggregation(history):
    waves_df = detect_waves(history)
    assert_repartitioned_before_aggregation(waves_df)
    actual = rows(waves_df.groupBy("grain", "wave_no").count())
    assert actual == [("area", 1, AREAS), ("country", 1, 3)]


@pytest.mark.parametrize("n_copies", [0, 10 * TASK_ROWS])
def test_aggregation_bounds_task_size_even_with_skewed_key(history, n_copies):
    def count_rows(df):
        return df.groupBy("combined_key", spark_partition_id().alias("task")).count()

    counts_df = aggregate_and_partition_by_key(
        with_duplicate_rows(history.coalesce(1), n_copies), areas.AREA_KEYS, count_rows
    )
    task_sizes = [n_rows for _, n_rows in rows(counts_df.groupBy("task").sum("count"))]
    assert sum(task_sizes) == AREAS * DAYS + n_copies
    assert max(task_sizes) <= 3 * TASK_ROWS
    assert_all_areas_in_small_tasks(counts_df)


@pytest.mark.parametrize("n_copies", [3, 10 * TASK_ROWS])
def test_daily_series_matches_plain_group_by_including_null_keys(history, n_copies):
    input_df = with_duplicate_rows(history, n_copies).selectExpr(
        "nullif(combined_key, '0') AS key",
        "report_date",
        "confirmed AS some",
        "confirmed AS other",
    )
    expected_df = input_df.groupBy("key", "report_date").agg(
        avg("some"), F.sum("other")
    )
    assert rows(daily_series(input_df, ["key"], {"some": avg, "other": F.sum})) == rows(
        expected_df
    )


def test_build_weekly_features_bounds_task_size_without_auto_broadcast(spark, history):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
    }
    with session_settings(spark, settings):
        features_df = _build_weekly_features(history, date(2021, 2, 19))
        assert_all_areas_in_small_tasks(features_df)
        assert_repartitioned_before_aggregation(features_df)


def test_find_stale_periods_repartitions_before_aggregation(history):
    assert_repartitioned_before_aggregation(areas.find_stale_periods(history))


def test_non_skewed_keys_bypass_merge_of_skewed_partial_aggregates(spark, history):
    def count_rows(df):
        return (
            df.groupBy("combined_key").count().withColumn("task", spark_partition_id())
        )

    skewed_df = with_duplicate_rows(history, 10 * TASK_ROWS)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        actual = rows(
            aggregate_and_partition_by_key(skewed_df, areas.AREA_KEYS, count_rows)
        )
    assert [n_rows for _, n_rows, _ in actual] == [DAYS + 10 * TASK_ROWS] + [DAYS] * (
        AREAS - 1
    )
    assert max(Counter(task for _, _, task in actual).values()) * DAYS <= 2 * TASK_ROWS


def test_find_stale_periods_sorts_once_without_grouping_by_period(history):
    plan = physical_plan(areas.find_stale_periods(history))
    grouping_keys = re.findall(r"^Keys.*", plan, re.MULTILINE)
    assert grouping_keys and not any("confirmed" in keys for keys in grouping_keys)
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("min_days", [1, 2, 3])
def test_stale_period_ends_at_changed_total_null_total_or_area_boundary(
    spark, min_days
):
    totals_by_area = {
        "a": [0, 0, 0, None, 0, 0, 4, 0, 5, 5],
        "b": [None] * 10 + [5, 5, 5],
    }
    records = [
        (key, date(2021, 1, day), total)
        for key, series in totals_by_area.items()
        for day, total in enumerate(series, 1)
    ]
    input_df = make_df(
        spark, "combined_key string, report_date date, confirmed bigint", records * 2
    )
    all_periods = [
        ("a", 1, 3, 3, 0, False),
        ("a", 5, 6, 2, 0, False),
        ("a", 7, 7, 1, 4, False),
        ("a", 8, 8, 1, 0, False),
        ("a", 9, 10, 2, 5, False),
        ("b", 11, 13, 3, 5, True),
    ]
    actual = rows(areas.find_stale_periods(input_df, min_days))
    assert [(key, start.day, end.day, *rest) for key, start, end, *rest in actual] == [
        period for period in all_periods if period[3] >= min_days
    ]
