"""Check that every plan with a SQL equivalent matches that query's result in DuckDB."""

import re

import pytest

from casewire.errors import MissingDayError
from casewire.plans.catalog import all_plans
from casewire.plans.sql import render_statements
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    physical_plan,
    run_sql,
    session_settings,
    write_data_folder,
)

PLANS = all_plans()
STATEMENTS = render_statements()
PLANS_REQUIRING_BOTH_DAYS = {
    "daily_run",
    "successive_daily_runs",
    "daily_report",
    "daily_report_from_files",
    "publish_outbox",
    "scan_snapshots",
    "fan_out",
    "write_outbox",
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    result = PLANS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_same_table(result, run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_cases_in_dst_timezone_without_auto_broadcast(
    spark, awkward_dir, many_partitions, name
):
    expected = run_sql(awkward_dir, STATEMENTS[name])
    assert expected.num_rows
    conf_overrides = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf_overrides):
        assert_same_table(PLANS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - STATEMENTS.keys()))
def test_plan_without_sql_equivalent_handles_edge_cases(spark, awkward_dir, name):
    assert PLANS[name](spark, awkward_dir).collect()


@pytest.mark.parametrize("name", PLANS)
def test_empty_tables(spark, empty_dir, name):
    if name in PLANS_REQUIRING_BOTH_DAYS:
        with pytest.raises(MissingDayError):
            PLANS[name](spark, empty_dir)
    else:
        assert PLANS[name](spark, empty_dir).collect() == []
