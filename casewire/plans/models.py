"""Plans for the models. Predictive models hold out the week before the run and log test metrics."""

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from casewire.jobs.store import Store
from casewire.models import blocking, curves, forecast, recoveries, reproduction, waves
from casewire.plans import DEFAULT_RUN_DATE
from casewire.sources.tables import read_table, read_tables
from casewire.workspace.scratch import materialize

# Cutoffs for a one-week holdout: the last report date for training and first send date for testing.
CASES_CUTOFF = DEFAULT_RUN_DATE - timedelta(days=8)
SENDS_CUTOFF = datetime.combine(DEFAULT_RUN_DATE - timedelta(days=6), time.min)

logger = logging.getLogger(__name__)


def forecast_area_growth(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CASES_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Forecast each area's new cases for the week after the cutoff, alongside the actual values."""
    snapshots = read_table(spark, data_dir, "case_snapshots")
    forecasts = materialize(forecast.forecast_growth(snapshots, cutoff))
    _save_and_log_metrics("forecast_errors", forecast.forecast_errors(forecasts), store)
    return forecasts


def impute_recovered(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CASES_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Estimate the recovered count for each area and day, whether or not it was reported."""
    snapshots = read_table(spark, data_dir, "case_snapshots")
    estimates = materialize(recoveries.estimate_recovered(snapshots, cutoff))
    _save_and_log_metrics(
        "recovery_errors", recoveries.evaluate_estimates(estimates, cutoff), store
    )
    return estimates


def predict_chat_blocking(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SENDS_CUTOFF,
    store: Store | None = None,
) -> DataFrame:
    """Score the reachable subscribers by their risk of blocking the bot."""
    tables = read_tables(spark, data_dir, "send_attempts", "update_log")
    risk_scores = materialize(blocking.predict_blocking_risk(*tables, cutoff))
    _save_and_log_metrics(
        "blocking_quality", blocking.evaluate_blocking_risk(risk_scores), store
    )
    return risk_scores


def cluster_case_curves(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Group the areas into five clusters by epidemic curve and save the cluster centres."""
    clusters = curves.cluster_curves(read_table(spark, data_dir, "case_snapshots"))
    _save_artifact("curve_centres", clusters.centres, store)
    return clusters.members


def detect_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect epidemic waves for each area and country, with their onset, peak and end."""
    return waves.detect_waves(read_table(spark, data_dir, "case_snapshots"))


def estimate_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per area and day, with a 95% interval."""
    return reproduction.reproduction_number(
        read_table(spark, data_dir, "case_snapshots")
    )


def _save_artifact(name: str, df: DataFrame, store: Store | None) -> DataFrame:
    """Write an artifact to `models/<name>` in the store (scratch by default) and read it back."""
    store = store or Store.scratch(df.sparkSession)
    path = store.path(f"models/{name}")
    df.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def _save_and_log_metrics(name: str, metrics: DataFrame, store: Store | None) -> None:
    logger.info("%s: %s", name, _save_artifact(name, metrics, store).first().asDict())
