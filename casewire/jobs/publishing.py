"""Store reports, export rankings and queue messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, posexplode, regexp_extract, when

from casewire.analytics import audience, countries, report
from casewire.functions.dates import get_report_days
from casewire.functions.text import delimited_records
from casewire.jobs.store import Store
from casewire.operators.ids import distinct_ids, fan_out
from casewire.operators.skew import salted_join
from casewire.workspace.scratch import materialize


def publish_report(
    snapshots: DataFrame, recipients: DataFrame, run_date: date, store: Store
) -> None:
    """Build the run's report and overwrite its `outbox` partition with one row per recipient."""
    queue_report(
        materialize(report.daily_report(snapshots, run_date)), recipients, store
    )


def queue_report(daily_report: DataFrame, recipients: DataFrame, store: Store) -> None:
    """Overwrite the `outbox` partition for the report's date, leaving other dates unchanged."""
    store.outbox.replace_day(
        daily_report.first().report_date, fan_out(recipients, daily_report)
    )


def backfill_reports(snapshots: DataFrame, store: Store) -> None:
    """Write a report for every day in the history to `reports`."""
    store.reports.replace_days(report.build_all_reports(snapshots))


def queue_digests(
    snapshots: DataFrame,
    update_log: DataFrame,
    recipients: DataFrame,
    run_date: date,
    store: Store,
) -> None:
    """Write each recipient's latest requested country to the run's `digest_outbox` partition."""
    report_date, _ = get_report_days(run_date)
    country_changes = report.compute_run_changes(snapshots, run_date).selectExpr(
        "country_region AS country", "confirmed_add", "deaths_add"
    )
    requests = audience.get_latest_requested_countries(update_log)
    recipient_requests = requests.join(distinct_ids(recipients), "chat_id", "left_semi")
    digests = salted_join(
        recipient_requests, materialize(country_changes), "country", "left"
    )
    store.digest_outbox.replace_day(report_date, digests)


def export_rankings(snapshots: DataFrame, folder: str) -> None:
    """Write each day's full ranking as one text file in `report_date=<day>`, a line per country."""
    lines = report.format_ranking_lines(
        countries.rank_countries(countries.totals(snapshots))
    )
    header = when(col("position") == 0, report.HEADER)
    (
        lines.repartition("report_date")
        .sortWithinPartitions("report_date", "position")
        .select("report_date", concat_ws("\n", header, "line").alias("text"))
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .partitionBy("report_date")
        .text(folder)
    )


def read_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported ranking lines with their `position`, skipping each file's header."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    day = regexp_extract("_metadata.file_path", r"/report_date=([^/]+)/[^/]+$", 1).cast(
        "date"
    )
    return (
        files.select(
            day.alias("report_date"), posexplode(delimited_records(col("value")))
        )
        .where("pos > 0")
        .selectExpr("report_date", "bigint(pos - 1) AS position", "col AS line")
    )
