"""Forecast next week's new cases per area.

A linear model predicts the week-over-week growth factor. Area-level trends are mostly noise, while
epidemic waves are correlated across a country, so each trend provides two features: the area's own
value and the country mean.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    exp,
    expm1,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    when,
)

from casewire.analytics.areas import AREA_KEYS, confirmed_on_date, get_primary_countries
from casewire.models.evaluation import absolute_errors
from casewire.models.incidence import clean_incidence
from casewire.operators.compare import where_present
from casewire.operators.series import timeline
from casewire.workspace.scratch import materialize, materialize_and_count

WEEK = timedelta(days=7)

_TRENDS = ("week_trend", "earlier_trend", "recent_trend")
_FEATURES = ["log_cases", *_TRENDS, *(f"country_{name}" for name in _TRENDS)]
# Huber loss is quadratic for log-ratio residuals up to this threshold, and linear beyond it.
_HUBER_DELTA = 0.2
_IRLS_ITERATIONS = 3


def forecast_growth(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Return each area's `last_week` growth up to `cutoff`, and next week's `forecast` and `actual`.

    Rows after the cutoff are used only to compute `actual`. There is no minimum training set size;
    if the history is too short to provide any examples, the forecast repeats the last week.
    """
    weekly_features, n_examples = materialize_and_count(
        _build_weekly_features(snapshots.where(col("report_date") <= cutoff), cutoff),
        col("next_trend").isNotNull(),
    )
    weekly_features = materialize(_with_country_trends(weekly_features))
    trend = (
        _fit_huber_regression(weekly_features, n_examples) if n_examples else lit(0.0)
    )
    predictions = weekly_features.where(col("report_date") == cutoff).select(
        *AREA_KEYS, expm1(col("log_cases") + trend).alias("forecast")
    )
    prev_count, cutoff_count, next_count = (
        confirmed_on_date(cutoff + offset * WEEK) for offset in (-1, 0, 1)
    )
    return (
        where_present(snapshots, *AREA_KEYS)
        .where(col("report_date").isin(cutoff - WEEK, cutoff, cutoff + WEEK))
        .groupBy(*AREA_KEYS)
        .agg(
            (cutoff_count - prev_count).alias("last_week"),
            (next_count - cutoff_count).alias("actual"),
        )
        .where("last_week IS NOT NULL")
        .join(predictions, AREA_KEYS, "left")
        .select(
            *AREA_KEYS,
            "last_week",
            greatest("forecast", lit(0.0)).alias("forecast"),
            "actual",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compare the forecast error against a naive baseline that repeats the last week."""
    return absolute_errors(forecasts, "actual", "forecast", "last_week")


def _build_weekly_features(history: DataFrame, cutoff: date) -> DataFrame:
    """Build one feature row per area and week, with weeks ending on the cutoff's weekday.

    The country lookup is materialized first so that Spark joins it within the small time series
    tasks. Otherwise Spark would shuffle all weekly rows for the join and sort them in larger tasks.
    """
    days_to_week_end = datediff(lit(cutoff), "report_date") % 7
    date_window = timeline(AREA_KEYS)
    log_cases = col("log_cases")
    log_recent = col("log_recent")
    cases = col("regular_cases")
    return (
        clean_incidence(history)
        .where(cases.isNotNull())
        .groupBy(
            *AREA_KEYS, date_add("report_date", days_to_week_end).alias("week_end")
        )
        .agg(
            log1p(7 * avg(cases)).alias("log_cases"),
            log1p(3 * avg(when(days_to_week_end < 3, cases))).alias("log_recent"),
        )
        .withColumnRenamed("week_end", "report_date")
        .withColumns(
            {
                "week_trend": log_cases - lag(log_cases).over(date_window),
                "recent_trend": log_recent - lag(log_recent).over(date_window),
            }
        )
        .withColumns(
            {
                "earlier_trend": lag("week_trend").over(date_window),
                "next_trend": lead("week_trend").over(date_window),
            }
        )
        .join(materialize(get_primary_countries(history)), AREA_KEYS)
    )


def _with_country_trends(weekly_features: DataFrame) -> DataFrame:
    """Add the country mean of each trend, shrunk towards 0 for countries with few areas."""
    keys = ["country_region", "report_date"]
    country_means = weekly_features.groupBy(*keys).agg(
        *(
            (F.sum(name) / (count(name) + 2)).alias(f"country_{name}")
            for name in _TRENDS
        )
    )
    return weekly_features.join(materialize(country_means), keys).fillna(0.0, _FEATURES)


def _fit_huber_regression(weekly_features: DataFrame, n_examples: int) -> Column:
    """Fit a Huber regression for `next_trend` and return its prediction as a column expression.

    Uses iteratively reweighted least squares (IRLS). Areas with more cases are less noisy and get
    higher weights. The ridge penalty decreases as the number of examples grows.
    """
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    train_df = assembler.transform(weekly_features.where("next_trend IS NOT NULL"))
    regression = LinearRegression(
        labelCol="next_trend",
        weightCol="weight",
        regParam=1e-3 + 1 / n_examples,
        solver="normal",
    )
    huber_weight = lit(1.0)
    for _ in range(1 + _IRLS_ITERATIONS):
        model = regression.fit(
            train_df.withColumn("weight", huber_weight * exp(col("log_cases") / 2))
        )
        terms = (
            float(coef) * col(name) for coef, name in zip(model.coefficients, _FEATURES)
        )
        trend = sum(terms, lit(model.intercept))
        huber_weight = _HUBER_DELTA / greatest(
            F.abs(col("next_trend") - trend), lit(_HUBER_DELTA)
        )
    return trend
