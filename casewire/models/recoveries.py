"""Estimate recovered counts, which many areas do not report.

Recoveries lag confirmed cases, and each area reports a different fraction of them. The model selects
the delay at which the recovery ratios are most stable, then fits a ratio per area. An area that never
reported recoveries falls back to its country's mean ratio, or else to the global mean.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    last,
    least,
    lit,
    percentile_approx,
    stddev,
    try_divide,
    when,
)

from casewire.analytics.areas import (
    AREA_KEYS,
    get_primary_countries,
    aggregate_daily_max,
)
from casewire.functions.numbers import positive_or_null
from casewire.models.evaluation import absolute_errors
from casewire.operators.series import timeline
from casewire.workspace.scratch import materialize


def estimate_recovered(
    snapshots: DataFrame,
    cutoff: date,
    delays: Sequence[int] = (0, 7, 10, 14, 17, 21, 28),
) -> DataFrame:
    """Return an `estimate` of `recovered` per area and day, clamped between 0 and `confirmed`.

    Only recoveries reported on or before `cutoff` are used for training.
    """
    daily_counts = aggregate_daily_max(snapshots, ["confirmed", "recovered"])
    lag_windows = {
        d: timeline(AREA_KEYS).rangeBetween(Window.unboundedPreceding, -d)
        for d in (0, *delays)
    }
    lagged_totals = {
        f"total_{d}": last("total", True).over(window)
        for d, window in lag_windows.items()
    }
    features = materialize(
        _with_median_filtered_total(daily_counts.where("confirmed >= 0")).withColumns(
            lagged_totals
        )
    )
    train_recovered = when(col("report_date") <= cutoff, col("recovered"))
    delayed_col = (
        f"total_{_select_most_stable_delay(features, train_recovered, delays)}"
    )

    # An area's first days have no lagged total, so they fall back to the same-day ratio.
    denominators = {"delayed_share": delayed_col, "same_day_share": "total_0"}
    ratios = materialize(
        _median_recovery_ratios(
            features, get_primary_countries(snapshots), train_recovered, denominators
        )
    )
    estimate = coalesce(
        col("delayed_share") * col(delayed_col),
        col("same_day_share") * col("confirmed"),
    )
    return features.join(ratios, AREA_KEYS).select(
        *AREA_KEYS,
        "report_date",
        "confirmed",
        "recovered",
        least(greatest(estimate, lit(0.0)), "confirmed").alias("estimate"),
    )


def evaluate_estimates(estimates: DataFrame, cutoff: date) -> DataFrame:
    """Compare the error after `cutoff` with a baseline that uses one global same-day ratio."""
    training = estimates.where(
        (col("report_date") <= cutoff) & col("recovered").isNotNull()
    )
    global_ratio = training.select(
        try_divide(F.sum("recovered"), F.sum("confirmed"))
    ).scalar()
    held_out = estimates.where(col("report_date") > cutoff)
    return absolute_errors(
        held_out.withColumn("baseline", global_ratio * col("confirmed")),
        "recovered",
        "estimate",
        "baseline",
    )


def _with_median_filtered_total(daily_counts: DataFrame) -> DataFrame:
    """Add `total`, the centred three-row median of `confirmed`. Endpoints keep their own value."""
    count = col("confirmed").cast("double")
    prev_count, next_count = (
        coalesce(lag(count, n).over(timeline(AREA_KEYS)), count) for n in (1, -1)
    )
    median = greatest(
        least(prev_count, count), least(greatest(prev_count, count), next_count)
    )
    return daily_counts.withColumn("total", median)


def _select_most_stable_delay(
    features: DataFrame, recovered: Column, delays: Sequence[int]
) -> int:
    """Return the delay whose per-area ratios have the lowest median coefficient of variation."""
    ratios = {str(d): recovered / positive_or_null(col(f"total_{d}")) for d in delays}
    median_cvs = (
        features.groupBy(*AREA_KEYS)
        .agg(*(try_divide(stddev(r), avg(r)).alias(name) for name, r in ratios.items()))
        .agg(*(percentile_approx(name, 0.5) for name in ratios))
        .first()
    )
    candidates = [
        (cv, delay) for cv, delay in zip(median_cvs, delays) if cv is not None
    ]
    return min(candidates)[1] if candidates else 0


def _median_recovery_ratios(
    features: DataFrame,
    countries: DataFrame,
    recovered: Column,
    denominators: dict[str, str],
) -> DataFrame:
    """Return the median ratio of `recovered` to each denominator column per area."""
    medians = (
        F.median(recovered / positive_or_null(col(column))).alias(name)
        for name, column in denominators.items()
    )
    area_ratios = materialize(
        features.groupBy(*AREA_KEYS).agg(*medians).join(countries, AREA_KEYS)
    )
    country_ratios = area_ratios.groupBy("country_region").agg(
        *(avg(n).alias(f"national_{n}") for n in denominators)
    )
    return area_ratios.join(
        materialize(country_ratios), "country_region", "left"
    ).select(
        *AREA_KEYS,
        *(
            coalesce(n, f"national_{n}", area_ratios.select(avg(n)).scalar()).alias(n)
            for n in denominators
        ),
    )
