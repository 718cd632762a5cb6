"""Estimate the effective reproduction number: the mean number of secondary cases per case.

Implements the estimator of Cori, Ferguson, Fraser and Cauchemez (2013), which compares a week's new
cases with the infection pressure: the earlier cases weighted by the serial interval distribution.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, sqrt, try_divide

from casewire.analytics.areas import AREA_KEYS
from casewire.models.incidence import clean_incidence
from casewire.operators.series import timeline


def reproduction_number(
    snapshots: DataFrame,
    window_days: int = 7,
    interval_mean: float = 4.7,
    interval_sd: float = 2.9,
    coverage: float = 0.95,
) -> DataFrame:
    """Return `r_mean` per area and day, with a credible interval from `r_low` to `r_high`.

    The serial interval (days between a primary and a secondary case) defaults to the estimate of
    Nishiura, Linton and Akhmetzhanov (2020). The prior is exponential with mean 1, so an area with
    few cases stays near 1 with a wide interval. Days with insufficient history or zero infection
    pressure are omitted.

    The estimate uses `regular_cases` from `clean_incidence`, and `irregular` flags windows with
    values imputed for a backlog or revision. Overdispersed windows are down-weighted by their
    dispersion factor, which widens the interval.
    """
    weights = serial_interval(interval_mean, interval_sd)
    area_window = timeline(AREA_KEYS)
    cases = col("regular_cases")
    rolling_window = area_window.rowsBetween(1 - window_days, 0)
    infection_pressure = sum(
        w * F.lag(cases, lag).over(area_window)
        for lag, w in enumerate(weights, start=1)
    )
    observed = col("window_cases")
    expected = col("window_pressure")
    chi_square = try_divide(col("squares") * expected, observed) - observed
    dispersion = greatest(try_divide(chi_square, lit(window_days - 1)), lit(1.0))
    shape = 1 + observed / dispersion
    rate = 1 + expected / dispersion
    tail_prob = (1 - coverage) / 2
    return (
        clean_incidence(snapshots)
        .where("new_cases IS NOT NULL")
        .withColumn("pressure", infection_pressure)
        .withColumns(
            {
                "window_cases": F.sum(cases).over(rolling_window),
                "window_pressure": F.sum("pressure").over(rolling_window),
                "squares": F.sum(try_divide(cases * cases, "pressure")).over(
                    rolling_window
                ),
                "days_known": count("pressure").over(rolling_window),
                "irregular": bool_or("irregular").over(rolling_window),
            }
        )
        .where((col("days_known") == window_days) & (expected > 0))
        .select(
            *AREA_KEYS,
            "report_date",
            "window_cases",
            (shape / rate).alias("r_mean"),
            (_gamma_quantile(shape, tail_prob) / rate).alias("r_low"),
            (_gamma_quantile(shape, 1 - tail_prob) / rate).alias("r_high"),
            "irregular",
        )
    )


def serial_interval(mean: float, sd: float) -> list[float]:
    """Return normalised weights for lags of 1, 2, ... days from a discretised gamma distribution."""
    shape, scale = (mean / sd) ** 2, sd**2 / mean
    days = range(1, math.ceil(mean + 3 * sd) + 1)
    density = [day ** (shape - 1) * math.exp(-day / scale) for day in days]
    return [value / sum(density) for value in density]


def _gamma_quantile(shape: Column, probability: float) -> Column:
    """Approximate a quantile of the unit-rate gamma distribution (Wilson-Hilferty)."""
    cube_root = (
        1 - 1 / (9 * shape) + NormalDist().inv_cdf(probability) / (3 * sqrt(shape))
    )
    return shape * F.pow(greatest(cube_root, lit(0.0)), 3)
