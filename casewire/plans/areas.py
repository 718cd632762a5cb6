"""Plans for area-level trends, anomaly detection and geospatial analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casewire.analytics import areas, geography
from casewire.functions.dates import get_report_days
from casewire.plans import DEFAULT_RUN_DATE
from casewire.sources.tables import read_table, read_tables


def stale_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more in which an area reported an unchanged total."""
    return areas.find_stale_periods(read_table(spark, data_dir, "case_snapshots"))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily series, forward-filling totals for missing days."""
    return areas.filled_series(read_table(spark, data_dir, "case_snapshots"))


def repair_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make running totals non-decreasing by applying downward revisions to earlier days."""
    return areas.repaired_totals(read_table(spark, data_dir, "case_snapshots"))


def growth_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an area's total decreased or grew far faster than its recent rate."""
    return areas.spikes(read_table(spark, data_dir, "case_snapshots"))


def area_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's daily growth and seven-day rolling mean, also per 100,000 inhabitants."""
    return areas.compute_rolling_trend(
        *read_tables(spark, data_dir, "case_snapshots", "areas")
    )


def smooth_area_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each area's noisy daily growth into level and trend components."""
    return areas.compute_smoothed_growth(read_table(spark, data_dir, "case_snapshots"))


def top_areas_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's three fastest-growing areas per day and their share of its growth."""
    return areas.get_top_areas_per_country(
        read_table(spark, data_dir, "case_snapshots")
    )


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily growth quantiles across areas to show how concentrated new cases are."""
    return areas.compute_growth_quantiles(read_table(spark, data_dir, "case_snapshots"))


def fit_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth rate and doubling time for each area and week."""
    return areas.fit_weekly_growth_rates(read_table(spark, data_dir, "case_snapshots"))


def death_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's new deaths with its new cases at lags of up to four weeks."""
    return areas.compute_death_lag_correlation(
        read_table(spark, data_dir, "case_snapshots")
    )


def neighbourhood_incidence(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate new cases within 15 km of each area for the week before the run date."""
    report_date, _ = get_report_days(run_date)
    tables = read_tables(spark, data_dir, "case_snapshots", "areas")
    return geography.compute_neighbourhood_incidence(*tables, report_date)


def outbreak_clusters(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster neighbouring high-incidence areas into outbreaks for the week before the run date."""
    report_date, _ = get_report_days(run_date)
    tables = read_tables(spark, data_dir, "case_snapshots", "areas")
    return geography.find_outbreak_clusters(*tables, report_date)
