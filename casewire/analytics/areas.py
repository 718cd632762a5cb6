"""Daily time series for individual reporting areas.

An area may have several rows for a day, in which case the maximum count is used. This aggregation
always runs first, so duplicates are collapsed before an area's series is shuffled to one task.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    desc,
    inline,
    lead,
    lit,
    log,
    regr_slope,
    size,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
)

from casewire.analytics.countries import COUNTRY_DAY_KEYS
from casewire.functions.dates import week_start
from casewire.functions.numbers import array_median, positive_or_null, per_100k, percent
from casewire.operators.compare import where_present
from casewire.operators.ranking import top_k_per_group
from casewire.operators.series import (
    daily_series,
    fill_gaps,
    holt_smooth,
    previous,
    timeline,
    with_growth,
)
from casewire.operators.sketches import quantiles

AREA_KEYS = ["combined_key"]
COUNTRY_AREA_KEYS = ["country_region", "combined_key"]


def get_confirmed_counts(
    snapshots: DataFrame, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Return the maximum `confirmed` per area and day, skipping days without a count."""
    return aggregate_daily_max(snapshots, ["confirmed"], keys)


def confirmed_on_date(day: date) -> Column:
    """Return an aggregate expression for an area's confirmed count on `day`, null if missing."""
    return F.max(when(col("report_date") == day, col("confirmed")))


def aggregate_daily_max(
    snapshots: DataFrame, measures: Sequence[str], keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Return each measure's maximum per area and day, skipping days where all are null."""
    return daily_series(
        where_present(snapshots, *keys), keys, dict.fromkeys(measures, F.max)
    )


def get_primary_countries(snapshots: DataFrame) -> DataFrame:
    """Return each area's most frequent `country_region`, or an empty string if that is null."""
    most_frequent = F.max(struct("count", "country_region"))["country_region"]
    return (
        where_present(snapshots, *AREA_KEYS)
        .groupBy(*COUNTRY_AREA_KEYS)
        .count()
        .groupBy(*AREA_KEYS)
        .agg(coalesce(most_frequent, lit("")).alias("country_region"))
    )


def compute_daily_growth(
    snapshots: DataFrame, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Return confirmed counts and day-over-day `growth` where the previous day has a count."""
    return with_growth(get_confirmed_counts(snapshots, keys), keys).where(
        "growth IS NOT NULL"
    )


def filled_series(snapshots: DataFrame) -> DataFrame:
    """Forward-fill each area's total from its first to its last day, with each value's age."""
    return fill_gaps(get_confirmed_counts(snapshots), AREA_KEYS)


def repaired_totals(snapshots: DataFrame) -> DataFrame:
    """Propagate downward revisions to earlier days so that new cases are never negative."""
    newest_first = Window.partitionBy(*AREA_KEYS).orderBy(desc("report_date"))
    current_and_later = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    return (
        get_confirmed_counts(snapshots)
        .withColumn("repaired", F.min("confirmed").over(current_and_later))
        .withColumn("new_cases", col("repaired") - lead("repaired").over(newest_first))
    )


def find_stale_periods(snapshots: DataFrame, min_days: int = 7) -> DataFrame:
    """Find periods of at least `min_days` consecutive days with an unchanged total per area.

    Most totals change daily, so grouping by period would create nearly one group per row. Window
    functions pair each period's first and last day instead, which requires a single sort.
    """
    latest_day = snapshots.select(F.max("report_date")).scalar()
    day = col("report_date")
    total = col("confirmed")
    area_window = Window.partitionBy(*AREA_KEYS).orderBy(day)

    def is_boundary(offset: int) -> Column:
        other_day, other_total = (
            lead(value, offset).over(area_window) for value in (day, total)
        )
        return (
            other_day.isNull()
            | (datediff(other_day, day) != offset)
            | (other_total != total)
        )

    return (
        get_confirmed_counts(snapshots)
        .withColumns({"is_first": is_boundary(-1), "is_last": is_boundary(1)})
        .where("is_first OR is_last")
        .withColumn(
            "first_date",
            when(col("is_first"), day).otherwise(F.lag(day).over(area_window)),
        )
        .where("is_last")
        .withColumn("last_date", day)
        .withColumn("day_count", datediff(day, "first_date").cast("bigint") + 1)
        .where(col("day_count") >= min_days)
        .withColumn("ongoing", col("last_date") == latest_day)
        .select(
            *AREA_KEYS, "first_date", "last_date", "day_count", "confirmed", "ongoing"
        )
    )


def spikes(
    snapshots: DataFrame,
    lookback_days: int = 14,
    min_values: int = 7,
    min_growth: int = 50,
    factor: float = 5,
) -> DataFrame:
    """Find days with negative growth (`drop`) or growth far above the rolling median (`spike`)."""
    recent_growth = collect_list("growth").over(
        timeline(AREA_KEYS).rangeBetween(-lookback_days, -1)
    )
    growth = col("growth")
    anomaly_type = when(growth < 0, "drop").when(
        (growth >= min_growth) & (growth > factor * col("baseline")), "spike"
    )
    return (
        compute_daily_growth(snapshots)
        .withColumn("recent", recent_growth)
        .withColumn(
            "baseline", when(size("recent") >= min_values, array_median(col("recent")))
        )
        .select(
            *AREA_KEYS, "report_date", anomaly_type.alias("kind"), "growth", "baseline"
        )
        .where("kind IS NOT NULL")
    )


def compute_rolling_trend(
    snapshots: DataFrame, areas: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return daily growth and its rolling mean. Missing days are excluded, not counted as zero."""
    rolling_window = timeline(AREA_KEYS).rangeBetween(1 - window_days, 0)
    return (
        compute_daily_growth(snapshots)
        .select(
            *AREA_KEYS,
            "report_date",
            "growth",
            count("*").over(rolling_window).alias("days_counted"),
            avg("growth").over(rolling_window).alias("mean_growth"),
        )
        .join(areas.select(*AREA_KEYS, "population"), AREA_KEYS, "left")
        .withColumn("mean_per_100k", per_100k(col("mean_growth"), col("population")))
        .drop("population")
    )


def compute_smoothed_growth(
    snapshots: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Estimate the level and trend of daily growth using Holt smoothing, with no look-ahead."""
    return holt_smooth(
        compute_daily_growth(snapshots), AREA_KEYS, "growth", level_weight, trend_weight
    )


def get_top_areas_per_country(snapshots: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` areas by growth per country and day, with their share of its growth.

    Country totals are joined in because a window would put all of a country's areas in one task.
    """
    area_growth = compute_daily_growth(snapshots, COUNTRY_AREA_KEYS)
    country_growth = area_growth.groupBy(*COUNTRY_DAY_KEYS).agg(
        F.sum("growth").alias("whole")
    )
    return (
        top_k_per_group(
            area_growth, COUNTRY_DAY_KEYS, [desc("growth"), asc("combined_key")], k
        )
        .join(country_growth, COUNTRY_DAY_KEYS)
        .withColumn("share_percent", percent("growth", positive_or_null(col("whole"))))
        .select(
            *COUNTRY_DAY_KEYS, "position", "combined_key", "growth", "share_percent"
        )
    )


def compute_growth_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the daily p50, p90 and p99 of growth across areas."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return quantiles(
        compute_daily_growth(snapshots),
        ["report_date"],
        "growth",
        probabilities,
        "area_count",
    )


def fit_weekly_growth_rates(
    snapshots: DataFrame, min_points: int = 3, min_rate: float = 0.0001
) -> DataFrame:
    """Fit exponential growth per area and week, with a doubling time for rates above `min_rate`."""
    rate = col("daily_rate")
    return (
        get_confirmed_counts(snapshots.where("confirmed > 0"))
        .groupBy(*AREA_KEYS, week_start("report_date").alias("week_start"))
        .agg(
            count("*").alias("points"),
            regr_slope(log("confirmed"), weekday("report_date")).alias("daily_rate"),
        )
        .where(col("points") >= min_points)
        .withColumn("doubling_days", when(rate > min_rate, math.log(2) / rate))
    )


def compute_death_lag_correlation(
    snapshots: DataFrame, max_lag_days: int = 28, min_pairs: int = 14
) -> DataFrame:
    """Correlate new cases with new deaths `lag_days` later, per country and lag.

    Deltas are computed per area so that areas entering or leaving the data cause no false spikes.
    """
    deltas = {
        m: col(m) - previous(m, COUNTRY_AREA_KEYS) for m in ("confirmed", "deaths")
    }
    daily_deltas = (
        aggregate_daily_max(snapshots, list(deltas), COUNTRY_AREA_KEYS)
        .withColumns(deltas)
        .transform(where_present, *deltas)
        .groupBy(*COUNTRY_DAY_KEYS)
        .agg(F.sum("confirmed").alias("cases"), F.sum("deaths").alias("deaths"))
    )
    future_deaths = collect_list(
        struct(col("report_date").alias("later_date"), "deaths")
    ).over(timeline(["country_region"]).rangeBetween(0, max_lag_days))
    has_variance = (F.min("cases") < F.max("cases")) & (
        F.min("deaths") < F.max("deaths")
    )
    stddev_product = stddev_pop("cases") * stddev_pop("deaths")
    correlation = when(
        has_variance, try_divide(covar_pop("cases", "deaths"), stddev_product)
    )
    lag = datediff("later_date", "report_date").cast("bigint")
    return (
        daily_deltas.withColumn("coming", future_deaths)
        .select(*COUNTRY_DAY_KEYS, "cases", inline("coming"))
        .groupBy("country_region", lag.alias("lag_days"))
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
        .where(col("pairs") >= min_pairs)
    )
