"""The daily report and its underlying country metrics."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewire.analytics import countries, report
from casewire.functions.dates import get_report_days
from casewire.jobs import daily, publishing, subscribers
from casewire.jobs.senders import RecordingSender
from casewire.jobs.store import Store
from casewire.operators.ids import mark_new
from casewire.plans import DEFAULT_RUN_DATE, DRY_RUN_BATCHING
from casewire.sources.replay import restore_responses, restore_snapshot_files
from casewire.sources.tables import read_table, read_tables
from casewire.workspace.folders import Folder

# The time of day at which a run starts.
RUN_TIME = time(5, 55)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry-run the full daily job on landed files and return the messages for each recipient."""
    store = Store.scratch(spark)
    store.registry.replace(read_table(spark, data_dir, "subscribers"))
    [feed_folder] = restore_responses(read_table(spark, data_dir, "poll_responses"))
    return _dry_run_report(
        run_date, _prepare_snapshot_root(spark, data_dir, run_date), feed_folder, store
    )


def successive_daily_runs(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry-run two consecutive days, pruning the registry in between, and return the messages."""
    store = Store.scratch(spark)
    next_date = run_date + timedelta(days=1)
    store.registry.replace(read_table(spark, data_dir, "subscribers"))
    snapshot_root = _prepare_snapshot_root(spark, data_dir, run_date, next_date)
    responses = read_table(spark, data_dir, "poll_responses")
    is_on_time = expr(
        f"polled_at <= TIMESTAMP_NTZ '{datetime.combine(run_date, RUN_TIME)}'"
    )
    [feed_folder], [late_folder] = (
        restore_responses(responses.where(c)) for c in (is_on_time, ~is_on_time)
    )

    first_run_messages = _dry_run_report(run_date, snapshot_root, feed_folder, store)
    subscribers.prune_registry(read_table(spark, data_dir, "send_attempts"), store)
    Folder(spark, late_folder).move_to(f"{feed_folder}/later")
    return first_run_messages.unionByName(
        _dry_run_report(next_date, snapshot_root, feed_folder, store)
    )


def daily_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the daily message for the top ten countries by case growth from stored snapshots."""
    return report.daily_report(read_table(spark, data_dir, "case_snapshots"), run_date)


def daily_report_from_files(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the daily message directly from the landed files for its two report dates."""
    snapshot_root = _prepare_snapshot_root(spark, data_dir, run_date)
    return daily.report_from_files(snapshot_root, run_date, Store.scratch(spark))


def growth_leaderboard(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top ten countries by growth in confirmed cases on the day before the run."""
    return report.build_leaderboard(
        read_table(spark, data_dir, "case_snapshots"), run_date
    )


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily message for every day in the history."""
    store = Store.scratch(spark)
    publishing.backfill_reports(read_table(spark, data_dir, "case_snapshots"), store)
    return store.reports.read()


def growth_ranking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every day's full country ranking as text files, and read their lines back."""
    folder = Store.scratch(spark).path("rankings")
    publishing.export_rankings(read_table(spark, data_dir, "case_snapshots"), folder)
    return publishing.read_rankings(spark, folder)


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run date with its two input files, label and whether its report can be built."""
    return report.build_run_calendar(read_table(spark, data_dir, "case_snapshots"))


def country_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four counts and the case fatality ratio per country and day."""
    return countries.build_country_rollup(read_table(spark, data_dir, "case_snapshots"))


def country_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily totals, previous-day totals and day-over-day changes."""
    return countries.compute_daily_changes(
        countries.totals(read_table(spark, data_dir, "case_snapshots"))
    )


def renamed_country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth by canonical name so renamed countries still match across days."""
    tables = read_tables(spark, data_dir, "case_snapshots", "countries")
    return countries.compute_growth_by_canonical_name(*tables)


def incidence_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten countries by new cases per 100,000 inhabitants."""
    return countries.build_incidence_leaderboard(
        *read_tables(spark, data_dir, "case_snapshots", "areas")
    )


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track new entries, rank changes and time spent in the daily top ten countries."""
    return countries.compute_leaderboard_movement(
        read_table(spark, data_dir, "case_snapshots")
    )


def weekly_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the week-over-week report for each country."""
    return countries.build_weekly_report(read_table(spark, data_dir, "case_snapshots"))


def geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cases and deaths at world, continent, country and province level."""
    return countries.compute_geography_totals(
        *read_tables(spark, data_dir, "case_snapshots", "countries")
    )


def _prepare_snapshot_root(spark: SparkSession, data_dir: str, *run_dates: date) -> str:
    """Restore the archived files required for `run_dates` and return their root folder."""
    days = {day for run_date in run_dates for day in get_report_days(run_date)}
    [root] = restore_snapshot_files(
        read_table(spark, data_dir, "snapshot_lines"), days=days
    )
    return root


def _dry_run_report(
    run_date: date, snapshot_root: str, feed_folder: str, store: Store
) -> DataFrame:
    """Dry-run the daily job and return its messages, flagging chats it registered as `is_new`."""
    registered_before = store.registry.read()
    sender = RecordingSender(store.spark, store.path(f"recorded/{run_date}"))
    options = {"bundled_feed": True, "batching": DRY_RUN_BATCHING}
    daily.run_daily(run_date, snapshot_root, feed_folder, store, sender, **options)
    sent_messages = (
        sender.recorded(store.spark).select("report_date", "chat_id", "text").distinct()
    )
    return mark_new(sent_messages, registered_before).select(
        "report_date", "chat_id", "is_new", "text"
    )
