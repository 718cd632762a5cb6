from datetime import date

import pytest
from pyspark.sql.functions import col, lit, rand, when

from casewire import schemas
from casewire.analytics import countries, report
from casewire.errors import MissingColumnError, MissingDayError
from casewire.functions.dates import get_report_days
from casewire.jobs import publishing
from casewire.operators.compare import drop_columns
from casewire.operators.ranking import sort_by_growth
from casewire.sources.snapshot_files import scan_snapshots
from tests import golden
from tests.golden import REPORT_DATE, RUN_DATE
from tests.support import files_below, make_df, rows

DAY_BEFORE = date(2021, 3, 3)


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    root, _ = golden.write_input_files(tmp_path_factory.mktemp("golden"))
    return scan_snapshots(spark, root, get_report_days(RUN_DATE)).rows


def history(spark, *records):
    columns = ("report_date", "country_region", "confirmed")
    return make_df(
        spark,
        schemas.CASE_SNAPSHOTS,
        [dict(zip(columns, record)) for record in records],
    )


def test_daily_report_matches_golden_message(snapshots):
    assert rows(report.daily_report(snapshots, RUN_DATE)) == [
        (REPORT_DATE, golden.EXPECTED_MESSAGE)
    ]


def test_backfill_matches_golden_message(snapshots):
    assert rows(report.build_all_reports(snapshots)) == [
        (REPORT_DATE, golden.EXPECTED_MESSAGE)
    ]


def test_leaderboard_breaks_ties_by_recovered_deaths_active_and_name(snapshots):
    assert rows(report.build_leaderboard(snapshots, RUN_DATE)) == [
        (0, "Alpha", 200, 20, 20, 160),
        (1, "Beta", 30, 20, 3, 7),
        (2, "Gamma, South", 30, 5, 4, 21),
        (3, "Zeta", 30, 5, 2, 24),
        (4, "Delta", 30, 5, 2, 23),
        (5, "Epsilon", 30, 5, 2, 23),
        (6, "Blank", 5, 0, 0, 0),
        (7, "Omega", 0, 0, 1, 0),
        (8, "Zero", 0, 0, 0, 0),
        (9, "Revised", -20, 0, 0, -20),
    ]


def test_fatality_ratio_uses_summed_counts_and_is_null_without_cases(snapshots):
    changes = rows(
        report.get_top_countries(snapshots, RUN_DATE),
        "position",
        "case_fatality_ratio_change",
    )
    expected = [2.5, 0, 10, 5, 5, 5, -2, None, None, 2.5]
    assert [change for _, change in changes] == pytest.approx(expected, abs=1e-9)


def test_full_ranking_excludes_countries_missing_either_day(snapshots):
    names = [
        r.country_region
        for r in sort_by_growth(
            report.compute_run_changes(snapshots, RUN_DATE)
        ).collect()
    ]
    assert names[:2] == ["Alpha", "Beta"]
    assert names[9:] == ["Revised", "Tied"]


def test_report_is_independent_of_row_order_and_partitioning(
    snapshots, many_partitions
):
    shuffled = snapshots.repartition(7).sortWithinPartitions(rand(1))
    assert (
        report.daily_report(shuffled, RUN_DATE).first().text == golden.EXPECTED_MESSAGE
    )


def test_swapping_report_dates_negates_deltas(snapshots):
    swapped_date = when(col("report_date") == REPORT_DATE, DAY_BEFORE).otherwise(
        REPORT_DATE
    )
    swapped = report.compute_run_changes(
        snapshots.withColumn("report_date", swapped_date), RUN_DATE
    )
    changes = [col(f"{name}_add") for name in schemas.COUNTS]
    assert rows(swapped, "country_region", *(-change for change in changes)) == rows(
        report.compute_run_changes(snapshots, RUN_DATE), "country_region", *changes
    )


def test_splitting_rows_leaves_rollup_unchanged(snapshots):
    tripled = snapshots.withColumns({name: col(name) * 3 for name in schemas.COUNTS})
    adjustments = snapshots.withColumns(
        {name: col(name) * -2 for name in schemas.COUNTS}
    )
    assert rows(countries.build_country_rollup(tripled.union(adjustments))) == rows(
        countries.build_country_rollup(snapshots)
    )


def test_exact_ties_are_sorted_by_name_in_code_point_order(spark):
    names = ["US", "Uganda", "Ａ", "😀"]
    tied = history(
        spark,
        *((day, name, 1) for day in get_report_days(RUN_DATE) for name in names[::-1]),
    )
    assert rows(
        report.build_leaderboard(tied, RUN_DATE), "position", "country"
    ) == list(enumerate(names))


def test_report_is_header_only_when_days_share_no_country(spark):
    disjoint_df = history(spark, (REPORT_DATE, "A", 1), (DAY_BEFORE, None, 1))
    for result in (
        report.daily_report(disjoint_df, RUN_DATE),
        report.build_all_reports(disjoint_df),
    ):
        assert result.first().text.endswith("04-03-2021\n\nCountry➨Growth\n")


def test_missing_day_fails_report_and_yields_no_growth_rows(spark):
    gap_df = history(spark, (REPORT_DATE, "A", 5), (date(2021, 3, 2), "A", 1))
    with pytest.raises(MissingDayError, match="2021-03-03"):
        report.daily_report(gap_df, RUN_DATE)
    assert (
        rows(report.build_leaderboard(gap_df, RUN_DATE))
        == rows(countries.compute_daily_growth(gap_df))
        == []
    )


def test_report_title_and_rows_reflect_top_k(snapshots):
    text = report.daily_report(snapshots, RUN_DATE, k=2).first().text
    assert text.startswith(" TOP_2 ") and text.endswith("Growth\nAlpha➨200\nBeta➨30\n")


def test_drop_columns_error_names_missing_column(snapshots):
    with pytest.raises(MissingColumnError, match="incidence_rate"):
        drop_columns(snapshots, ["fips", "incidence_rate"])


def test_backfill_overwrites_existing_reports(snapshots, store):
    publishing.backfill_reports(snapshots.withColumn("confirmed", lit(0)), store)
    publishing.backfill_reports(snapshots, store)
    assert rows(store.reports.read()) == [(REPORT_DATE, golden.EXPECTED_MESSAGE)]


def test_export_overwrites_only_affected_partition_and_quotes_line_breaks(
    spark, snapshots, tmp_path, many_partitions
):
    first_day = date(2021, 1, 1)
    second_day = date(2021, 1, 2)
    multiline_df = history(spark, (first_day, 'A\n"B"', 1), (second_day, 'A\n"B"', 3))
    publishing.export_rankings(
        multiline_df.unionByName(snapshots.drop("file_path")), str(tmp_path)
    )
    files_before = files_below(tmp_path / f"report_date={second_day}")
    publishing.export_rankings(snapshots, str(tmp_path))

    [export_file] = (tmp_path / f"report_date={REPORT_DATE}").glob("part-*")
    assert (
        export_file.read_text("utf-8")
        == golden.EXPECTED_MESSAGE.split("\n\n")[2] + "Tied➨-20\n"
    )
    assert files_below(tmp_path / f"report_date={second_day}") == files_before
    assert rows(publishing.read_rankings(spark, str(tmp_path)))[0] == (
        second_day,
        0,
        '"A\n""B"""➨2',
    )
