"""Snapshot ingestion, validation and correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casewire.analytics import quality, report
from casewire.jobs import snapshots as jobs
from casewire.jobs.store import Store
from casewire.operators.compare import collect_distinct_days
from casewire.schemas import COUNTS
from casewire.sources.replay import write_random_batches, replay_snapshot_files
from casewire.sources.snapshot_files import (
    LandedFiles,
    audit_files,
    files_from_archive,
    parse_files,
)
from casewire.sources.tables import read_table, read_tables


def snapshot_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed CSV files into a typed table by day, quarantining invalid files and lines."""
    store = Store.scratch(spark)
    jobs.ingest_files(
        replay_snapshot_files(read_table(spark, data_dir, "snapshot_lines")), store
    )
    return store.ingested_snapshots.read()


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the name and header of every landed file for schema drift."""
    return audit_files(_load_landed_files(spark, data_dir))


def replace_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed files into the history and summarize each day as kept, replaced or added."""
    store = Store.scratch(spark)
    history = read_table(spark, data_dir, "case_snapshots")
    store.history.replace_days(history)
    landed_days = jobs.merge_into_history(_load_landed_files(spark, data_dir), store)
    return quality.summarize_merge(
        store.history.read(), collect_distinct_days(history), landed_days
    )


def refresh_country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored country growth for the landed days and return the changed values."""
    store = Store.scratch(spark)
    history = read_table(spark, data_dir, "case_snapshots")
    jobs.rebuild_country_growth(history, store)
    landed_rows = jobs.load_files(
        _load_landed_files(spark, data_dir), store, columns=["country_region"]
    )
    landed_days = collect_distinct_days(landed_rows)
    unchanged_rows = history.where(~col("report_date").isin(landed_days))
    merged = unchanged_rows.unionByName(landed_rows, allowMissingColumns=True)
    return jobs.refresh_country_growth(merged, landed_days, store)


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose counts differ between a reissued file and the stored snapshot."""
    landed_rows = parse_files(
        _load_landed_files(spark, data_dir), columns=["combined_key"]
    ).rows
    return quality.find_restatements(
        read_table(spark, data_dir, "case_snapshots"), landed_rows
    )


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new versions of daily messages that the landed files change or add."""
    landed_rows = parse_files(
        _load_landed_files(spark, data_dir), columns=["country_region"]
    ).rows
    return report.find_report_corrections(
        read_table(spark, data_dir, "case_snapshots"), landed_rows
    )


def upsert_area_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each area's latest counts while replaying the history in out-of-order batches."""
    store = Store.scratch(spark)
    history = read_table(spark, data_dir, "case_snapshots").select(
        *quality.AREA_DAY_KEYS, *COUNTS
    )
    for folder in write_random_batches(history):
        jobs.upsert_area_latest(
            spark.read.schema(history.schema).parquet(folder), store
        )
    return store.area_latest.read()


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated history, keeping the most recently updated row per area and day."""
    store = Store.scratch(spark)
    jobs.write_clean_history(read_table(spark, data_dir, "case_snapshots"), store)
    return store.clean_history.read()


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's rows for missing keys, invalid counts, duplicates and unknown areas."""
    return quality.profile_daily_quality(
        *read_tables(spark, data_dir, "case_snapshots", "areas")
    )


def growth_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's daily growth into actual growth and changes in reporting coverage."""
    return quality.compute_growth_attribution(
        read_table(spark, data_dir, "case_snapshots")
    )


def match_area_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled area keys to the closest key in the area lookup table."""
    return quality.match_unlisted_keys(
        *read_tables(spark, data_dir, "case_snapshots", "areas")
    )


def _load_landed_files(spark: SparkSession, data_dir: str) -> LandedFiles:
    return files_from_archive(read_table(spark, data_dir, "snapshot_lines"))
