"""Intermediate results of the daily job, with one plan per step.

Use these to trace a value in the report or to debug a missing recipient.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from casewire.analytics import countries, report
from casewire.analytics.audience import ARRIVAL_ORDER
from casewire.functions import dates, text
from casewire.jobs.delivery import with_request
from casewire.jobs.publishing import publish_report
from casewire.jobs.store import Store
from casewire.operators import compare, ids, ranking
from casewire.plans import DEFAULT_RUN_DATE
from casewire.schemas import COUNTS
from casewire.sources import feed, replay, snapshot_files
from casewire.sources.tables import read_table
from casewire.storage.registry import register_new_chats

# Snapshot columns that the report does not use.
AREA_DETAILS = (
    "fips",
    "admin2",
    "province_state",
    "last_update",
    "lat",
    "long_",
    "combined_key",
    "incident_rate",
    "case_fatality_ratio",
)


def scan_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Read typed rows from the CSV files for the run's two report dates."""
    days = dates.get_report_days(run_date)
    [root] = replay.restore_snapshot_files(
        read_table(spark, data_dir, "snapshot_lines"), days=days
    )
    return snapshot_files.scan_snapshots(spark, root, days).rows.drop("file_path")


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two file names and the label for the run that follows each stored day."""
    runs = _read_snapshots(spark, data_dir).select(
        date_add("report_date", 1).alias("run_date")
    )
    return runs.distinct().withColumns(dates.report_date_columns(col("run_date")))


def select_report_days(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Filter the stored snapshots to the run's two report dates."""
    return compare.select_report_days(_read_snapshots(spark, data_dir), run_date)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the snapshot columns that the report does not use."""
    return compare.drop_columns(_read_snapshots(spark, data_dir), AREA_DETAILS)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four counts per day and country."""
    return countries.totals(_read_snapshots(spark, data_dir))


def ratio_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total deaths, confirmed cases and the case fatality ratio per day and country."""
    totals = countries.totals(_read_snapshots(spark, data_dir), ["deaths", "confirmed"])
    return compare.ratio_percent(totals)


def join_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join the country totals for the run's two report dates."""
    return report.join_previous_day(_read_snapshots(spark, data_dir), run_date)


def metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each count per country."""
    return _compute_country_progress(spark, data_dir).select(
        *countries.COUNTRY_DAY_KEYS, *(f"{c}_add" for c in COUNTS)
    )


def ratio_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in the case fatality ratio, in percentage points."""
    return _compute_country_progress(spark, data_dir).select(
        *countries.COUNTRY_DAY_KEYS, "case_fatality_ratio_change"
    )


def sort_by_growth(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all countries for the run in report order, with their positions."""
    changes = report.compute_run_changes(_read_snapshots(spark, data_dir), run_date)
    ranked = ranking.add_position(changes, ranking.growth_order(), ["report_date"])
    columns = ("position", "country_region", *ranking.GROWTH_MEASURES)
    return ranking.sort_by_growth(ranked.select(*columns))


def top_k(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the run's top ten countries with their positions and all metrics."""
    return report.get_top_countries(_read_snapshots(spark, data_dir), run_date)


def add_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's zero-based position in each day's ranking."""
    return _rank_countries(spark, data_dir).select(
        *countries.COUNTRY_DAY_KEYS, "position"
    )


def rename_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ranking's date, position and two report columns, renamed for publication."""
    published_names = dict(
        zip(("country_region", "confirmed_add"), text.REPORT_COLUMNS)
    )
    column_mapping = {
        "report_date": "report_date",
        "position": "position",
        **published_names,
    }
    return compare.rename_select(_rank_countries(spark, data_dir), column_mapping)


def delimited_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's ranking as delimited lines."""
    return report.format_ranking_lines(_rank_countries(spark, data_dir))


def assemble_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's top ten as a text table with a header."""
    lines = report.format_ranking_lines(
        countries.get_daily_top_countries(sum_by_key(spark, data_dir))
    )
    return ranking.assemble_table_text(lines, report.HEADER, ["report_date"])


def report_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's complete message, including the title and label."""
    return report.build_all_reports(_read_snapshots(spark, data_dir))


def scan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the poll responses from landed JSON files."""
    [folder] = replay.restore_responses(read_table(spark, data_dir, "poll_responses"))
    return feed.scan_updates(spark, folder, bundled=True)


def extract_chat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each feed message's chat id, poll id and index within the response."""
    return _read_chat_messages(spark, data_dir).select("poll_id", "pos", "chat_id")


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by chat id, keeping the first occurrence."""
    return ids.distinct_first_seen(
        _read_chat_messages(spark, data_dir), "chat_id", ARRIVAL_ORDER
    )


def scan_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry as of the start of a run, including nulls and duplicates."""
    return _create_store_with_registry(spark, data_dir).registry.read()


def new_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chats in the feed that are not yet registered."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return ids.new_subscribers(_read_chat_messages(spark, data_dir), subscribers)


def append_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new chats and return the updated registry."""
    registry = _create_store_with_registry(spark, data_dir).registry
    register_new_chats(registry, _read_chat_messages(spark, data_dir))
    return registry.read()


def all_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and new chat ids without deduplicating."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return ids.all_recipients(subscribers, new_subscribers(spark, data_dir))


def fan_out(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one outbox row with the run's report for each existing or new subscriber."""
    message = report.daily_report(_read_snapshots(spark, data_dir), run_date)
    return ids.fan_out(all_recipients(spark, data_dir), message)


def write_outbox(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write each recipient's message to the outbox and return the stored rows."""
    store = Store.scratch(spark)
    publish_report(
        _read_snapshots(spark, data_dir),
        all_recipients(spark, data_dir),
        run_date,
        store,
    )
    return store.outbox.read()


def encode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each outbox row to a form-encoded request."""
    return with_request(read_table(spark, data_dir, "outbox")).drop("text")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_snapshots")


def _compute_country_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.compute_daily_changes(sum_by_key(spark, data_dir))


def _rank_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.rank_countries(sum_by_key(spark, data_dir))


def _read_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.extract_chat_ids(read_table(spark, data_dir, "poll_responses"))


def _create_store_with_registry(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.registry.replace(read_table(spark, data_dir, "subscribers"))
    return store
