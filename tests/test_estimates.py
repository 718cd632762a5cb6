"""Tests comparing sketch-based plans with exact results on the largest sample and edge cases."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr

from casewire.operators.sketches import frequent_values, quantiles
from casewire.plans import areas, audience, delivery
from casewire.plans.sql import render_statement
from tests.awkward_data import generate_edge_case_tables
from tests.support import rows, run_sql, write_data_folder


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
    )


def run_exact_query(data_dir, sql):
    return [tuple(record.values()) for record in run_sql(data_dir, sql).to_pylist()]


def assert_quantiles(values, count, estimates):
    assert count == len(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + 0.005) * count
        assert bisect_right(values, estimate) >= (quantile - 0.005) * count


def test_growth_quantiles(spark, data_dir):
    growth_sql = render_statement("area_growth")
    sql = f"SELECT report_date, list_sort(list(growth)) FROM ({growth_sql}) GROUP BY 1"
    values = dict(run_exact_query(data_dir, sql))
    result = rows(areas.approx_growth_quantiles(spark, data_dir))
    assert [day for day, *_ in result] == sorted(values)
    for day, count, *estimates in result:
        assert_quantiles(values[day], count, dict(zip((0.5, 0.9, 0.99), estimates)))


def test_send_latency(spark, data_dir):
    sql = """
        SELECT report_date, http_status, list_sort(list(latency_ms))
        FROM (SELECT DISTINCT * FROM send_attempts)
        WHERE http_status IS NOT NULL AND latency_ms IS NOT NULL GROUP BY ALL
    """
    values = {
        (day, status): latencies
        for day, status, latencies in run_exact_query(data_dir, sql)
    }
    result = rows(delivery.approx_send_latency(spark, data_dir))
    assert [row[:2] for row in result] == sorted(values)
    for day, status, count, *estimates in result:
        assert_quantiles(
            values[day, status], count, dict(zip((0.5, 0.95, 0.99), estimates))
        )


def test_active_chats(spark, data_dir):
    sql = f"SELECT sent_at::DATE, list(chat_id) FROM ({render_statement('chat_messages')}) GROUP BY 1"
    chats = dict(run_exact_query(data_dir, sql))
    result = rows(audience.approx_active_chats(spark, data_dir))
    assert [day for day, *_ in result] == sorted(chats)
    for day, *estimates in result:
        for window_days, estimate in zip((1, 7, 28), estimates):
            active = set().union(
                *(chats[d] for d in chats if 0 <= (day - d).days < window_days)
            )
            assert abs(estimate - len(active)) <= max(2, 0.05 * len(active))


def test_frequent_requests(spark, data_dir):
    sql = """
        SELECT text, count(DISTINCT update_id) FROM update_log
        WHERE kind = 'message' AND text IS NOT NULL GROUP BY text
    """
    counts = dict(run_exact_query(data_dir, sql))
    total = sum(counts.values())
    estimates = dict(rows(audience.approx_frequent_requests(spark, data_dir)))
    assert {
        text for text, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert (
            counts[text] >= 0.001 * total
            and abs(estimate - counts[text]) <= 0.001 * total
        )


def test_frequent_values_at_thresholds_when_long_tail_overflows_sketch(spark):
    text = expr(
        "CASE WHEN id % 500 = 0 THEN 'in' WHEN id % 1002 = 1 THEN 'out' ELSE string(id) END"
    )
    df = spark.range(500_000, numPartitions=16).select(text.alias("text"))
    [(value, estimate)] = rows(frequent_values(df, "text", 0.002, "uses"))
    assert value == "in" and abs(estimate - 1000) <= 250


def test_quantiles_stay_within_rank_error_across_many_partitions(spark):
    df = spark.range(400_000, numPartitions=32).selectExpr(
        "id * 7919 % 400000 AS value"
    )
    [(_, median, p99)] = rows(
        quantiles(df, [], "value", {"p50": 0.5, "p99": 0.99}, "size")
    )
    assert abs(median - 200_000) <= 400 and abs(p99 - 396_000) <= 400
