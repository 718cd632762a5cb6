"""Test the models for holdout accuracy, data leakage and known results on synthetic series."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from casewire import schemas
from casewire.models import blocking, curves, forecast, recoveries
from casewire.models.evaluation import area_under_roc
from casewire.models.incidence import clean_incidence
from casewire.models.reproduction import reproduction_number, serial_interval
from casewire.models.waves import detect_waves
from casewire.plans import models
from casewire.plans.models import CASES_CUTOFF, SENDS_CUTOFF
from casewire.plans.sql import render_statement
from casewire.sources.tables import read_table, read_tables
from tests.support import assert_same_table, make_df, rows, run_sql

START_DATE = date(2021, 1, 1)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.01")


def totals(spark, **series):
    """Build one country's snapshots from cumulative totals per area; None marks a missing day."""
    records = [
        dict(
            report_date=START_DATE + timedelta(n),
            country_region="C",
            combined_key=key,
            confirmed=total,
        )
        for key, values in series.items()
        for n, total in enumerate(values)
    ]
    return make_df(spark, schemas.CASE_SNAPSHOTS, records)


def cumulative_totals(new_cases):
    return [int(total) for total in np.cumsum(new_cases)]


def read_model_output(store, name):
    return store.spark.read.parquet(store.path(f"models/{name}"))


def test_forecast_outperforms_last_week_baseline(spark, large, store):
    result = models.forecast_area_growth(spark, large, store=store).toPandas()
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    holdout = result.dropna()
    ratio = (holdout.forecast - holdout.actual).abs().sum()
    ratio /= (holdout.last_week - holdout.actual).abs().sum()
    assert len(holdout) > 1000 and ratio <= 0.9
    assert read_model_output(
        store, "forecast_errors"
    ).first().error_ratio == pytest.approx(ratio)


def test_forecast_covers_areas_with_current_and_prior_week_counts(spark, small):
    sql = f"""
        WITH counts AS ({render_statement("area_counts")})
        SELECT x.combined_key, x.confirmed - w.confirmed AS last_week,
            y.confirmed - x.confirmed AS actual
        FROM counts x
        JOIN counts w ON w.combined_key = x.combined_key AND w.report_date = x.report_date - 7
        LEFT JOIN counts y ON y.combined_key = x.combined_key AND y.report_date = x.report_date + 7
        WHERE x.report_date = DATE '2021-02-25'
    """
    assert_same_table(
        models.forecast_area_growth(spark, small).drop("forecast"), run_sql(small, sql)
    )


def test_forecast_ignores_data_after_cutoff(spark, small):
    snapshots = read_table(spark, small, "case_snapshots")
    full_result, truncated_result = (
        forecast.forecast_growth(input_df, CASES_CUTOFF).drop("actual")
        for input_df in (snapshots, snapshots.where(col("report_date") <= CASES_CUTOFF))
    )
    assert_same_table(full_result, truncated_result.toArrow())


def test_forecast_does_not_extrapolate_backlog_spike(spark):
    new_cases = [10] * 29
    new_cases[24] = 5000
    result = forecast.forecast_growth(
        totals(spark, town=cumulative_totals(new_cases)), START_DATE + timedelta(28)
    )
    [(last_week, predicted)] = rows(result, "last_week", "forecast")
    assert last_week == 5060 and 70 <= predicted <= 140


@pytest.mark.parametrize("weekly_factor", [1.65, 6])
def test_forecast_fits_exponential_growth_with_few_areas(spark, weekly_factor):
    series = cumulative_totals(50 * weekly_factor ** (np.arange(36) / 7))
    for n_areas in (1, 23, 24):
        snapshots = totals(spark, **{f"area {n}": series for n in range(n_areas)})
        result = forecast.forecast_growth(snapshots, START_DATE + timedelta(28)).first()
        assert result.forecast == pytest.approx(result.actual, rel=0.01)


def test_auc_distinguishes_nearly_equal_scores(spark, many_partitions):
    rng = random.Random(8)
    scored = [(0.5 + rng.randrange(40) * 1e-12, rng.random() < 0.4) for _ in range(300)]
    positives, negatives = (
        np.array([s for s, hit in scored if hit == label]) for label in (1, 0)
    )
    result = area_under_roc(
        make_df(spark, "score double, hit boolean", scored), "score", "hit"
    )
    expected = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert result.first().auc == pytest.approx(expected, abs=1e-12)


def test_recovery_estimates_outperform_global_rate_baseline(spark, large, store):
    result = models.impute_recovered(spark, large, store=store).toPandas()
    [expected] = run_sql(
        large,
        f"SELECT count(*) FROM ({render_statement('area_counts')}) WHERE confirmed >= 0",
    )
    assert len(result) == expected[0].as_py()
    assert result.estimate.between(0, result.confirmed).all()
    reported = result.dropna()
    train, test = (
        reported[(reported.report_date > CASES_CUTOFF) == after_cutoff]
        for after_cutoff in (False, True)
    )
    baseline = test.confirmed * train.recovered.sum() / train.confirmed.sum()
    ratio = (test.estimate - test.recovered).abs().sum() / (
        baseline - test.recovered
    ).abs().sum()
    assert len(test) > 1000 and ratio <= 0.5
    assert read_model_output(
        store, "recovery_errors"
    ).first().error_ratio == pytest.approx(ratio)


def test_recovery_estimates_ignore_recoveries_after_cutoff(spark, small):
    snapshots = read_table(spark, small, "case_snapshots")
    is_training = col("report_date") <= CASES_CUTOFF
    masked_df = snapshots.withColumns(
        {c: when(is_training, col(c)) for c in ("recovered", "active")}
    )
    full_result, masked_result = (
        recoveries.estimate_recovered(input_df, CASES_CUTOFF).drop("recovered")
        for input_df in (snapshots, masked_df)
    )
    assert_same_table(full_result, masked_result.toArrow())


def test_non_reporting_area_uses_country_recovery_lag_and_rate(spark):
    series = [100 * day * day for day in range(1, 61)]
    snapshots = totals(spark, loud=series, silent=series)
    lagged = expr(
        "lag(confirmed, 10) OVER (PARTITION BY combined_key ORDER BY report_date) DIV 2"
    )
    snapshots = snapshots.withColumn(
        "recovered", when(col("combined_key") == "loud", lagged)
    )
    estimates = recoveries.estimate_recovered(snapshots, START_DATE + timedelta(50))
    imputed = rows(
        estimates.where("combined_key = 'silent'"), "report_date", "estimate"
    )
    assert [value for _, value in imputed[10:]] == pytest.approx(
        [t / 2 for t in series[:-10]]
    )


def test_blocking_risk_ranks_blockers_higher(spark, large, store):
    result = models.predict_chat_blocking(spark, large, store=store)
    sql = """
        SELECT chat_id, count(*) FILTER (http_status = 403) > 0 AS blocked_later
        FROM send_attempts GROUP BY chat_id
        HAVING count(*) FILTER (http_status = 200 AND sent_at < '2021-02-27') > 0
            AND count(*) FILTER (http_status = 403 AND sent_at < '2021-02-27') = 0
    """
    assert_same_table(result.drop("risk"), run_sql(large, sql))
    scored = result.toPandas()
    blockers, non_blockers = (
        scored.risk[scored.blocked_later == b].to_numpy() for b in (True, False)
    )
    roc_auc = (np.sign(blockers[:, None] - non_blockers).mean() + 1) / 2
    assert scored.risk.between(0, 1).all() and len(blockers) >= 100 and roc_auc >= 0.62
    assert read_model_output(store, "blocking_quality").first().auc == pytest.approx(
        roc_auc, abs=1e-12
    )


def test_blocking_risk_ignores_data_after_cutoff(spark, small):
    tables = read_tables(spark, small, "send_attempts", "update_log")
    truncated_tables = [
        table.where(f"sent_at < TIMESTAMP_NTZ '{SENDS_CUTOFF}'") for table in tables
    ]
    full_result, truncated_result = (
        blocking.predict_blocking_risk(*input_tables, SENDS_CUTOFF).drop(
            "blocked_later"
        )
        for input_tables in (tables, truncated_tables)
    )
    assert_same_table(full_result, truncated_result.toArrow())


def test_curve_clusters_are_compact_and_centroids_are_stored(spark, large, store):
    sql = f"""
        SELECT combined_key, date_trunc('week', report_date) AS week, sum(growth)::BIGINT AS growth
        FROM ({render_statement("area_growth")}) WHERE growth > 0 GROUP BY ALL
    """
    weekly = (
        run_sql(large, sql)
        .to_pandas()
        .pivot(index="combined_key", columns="week")
        .fillna(0)
    )
    members = (
        models.cluster_case_curves(spark, large, store)
        .toPandas()
        .set_index("combined_key")
    )
    assert members.total_growth.to_dict() == weekly.sum(axis=1).to_dict()

    features = weekly.div(weekly.sum(axis=1), axis=0).to_numpy()
    labels = members.cluster_no[weekly.index].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * total_sum_of_squares
    stored_centroids = [
        share for _, _, share in rows(read_model_output(store, "curve_centres"))
    ]
    assert stored_centroids == pytest.approx(centroids.ravel())


def test_clustering_handles_fewer_areas_than_clusters(spark):
    members = curves.cluster_curves(totals(spark, rising=[1, 4], flat=[2, 2])).members
    assert rows(members) == [("rising", 3, 0)]


def test_clean_incidence_redistributes_spikes_and_preserves_totals(spark):
    series = {
        "typo": [10, 20, 300, 40, 50],
        "dip": [10, 20, 0, 0, 50],
        "revised": [0, 20, 40, 10, 30],
        "gap": [10, None, 10, 40],
        "late": [10, 12, *[None] * 28, 418],
        "backlog": [0, 10, 20, 390, 400],
        "last": [100, 110, 1200],
        "silent": [5, 8, 8],
    }
    cleaned, flagged = {key: [] for key in series}, []
    columns = ("combined_key", "report_date", "new_cases", "total", "irregular")
    for key, day, new_cases, total, irregular in rows(
        clean_incidence(totals(spark, **series)), *columns
    ):
        cleaned[key].append(new_cases)
        flagged += [(key, (day - START_DATE).days)] * irregular
        assert total == series[key][0] + sum(filter(None, cleaned[key]))
    assert cleaned == {
        "typo": [None, 10, 10, 10, 10],
        "dip": [None, 10, 10, 10, 10],
        "revised": [None, 7.5, 7.5, 7.5, 7.5],
        "gap": [None, 10, 10, 10],
        "late": [None, 2, *[14] * 29],
        "backlog": [None, 100, 100, 100, 100],
        "last": [None, 550, 550],
        "silent": [None, 3, None],
    }
    assert flagged == [("backlog", 3), ("last", 2), ("revised", 3)]


def test_wave_detection_is_independent_of_reporting_frequency(spark):
    days = np.arange(130)

    def simulate_reports(interval_days, new_cases):
        return [cumulative_totals(new_cases)[day - day % interval_days] for day in days]

    waves = detect_waves(
        totals(
            spark,
            flat=simulate_reports(7, [100] * 130),
            fortnightly=simulate_reports(
                14, 5 + 300 * np.exp(-(((days - 63) / 15) ** 2))
            ),
            rising=simulate_reports(7, 5 * 1.04**days),
        )
    )
    detected = rows(
        waves.where("grain = 'area'"), "combined_key", "ongoing", "peak_date"
    )
    assert [wave[:2] for wave in detected] == [("fortnightly", False), ("rising", True)]
    assert abs((detected[0][2] - START_DATE).days - 63) <= 3


def test_reproduction_number_is_robust_to_zero_counts_and_backlog(spark):
    steady = cumulative_totals([100] * 78)
    zeros = [*steady[:50], 0, 0, *steady[52:]]
    backlog = [*steady[:50], *(total + 20_000 for total in steady[50:])]
    estimates = reproduction_number(
        totals(spark, steady=steady, zeros=zeros, backlog=backlog)
    )
    assert rows(estimates.groupBy("combined_key").count(), "count") == [(57,)] * 3
    assert [r for [r] in rows(estimates, "r_mean")] == pytest.approx([1] * 171)
    assert rows(estimates.where("irregular"), "combined_key") == [("backlog",)] * 7


def test_overdispersion_widens_reproduction_number_interval(spark):
    weekly_pattern = [20, 180, 60, 140, 100, 40, 160]
    snapshots = totals(
        spark,
        even=cumulative_totals([100] * 42),
        scattered=cumulative_totals(weekly_pattern * 6),
    )
    widths = (
        reproduction_number(snapshots)
        .groupBy("combined_key")
        .agg(expr("avg(r_high - r_low)"))
    )
    (_, baseline_width), (_, overdispersed_width) = rows(widths)
    assert overdispersed_width > 4 * baseline_width


def test_wave_detection_is_robust_to_noise_weekend_gaps_and_backlog(spark):
    rng = np.random.default_rng(1)
    days = np.arange(150)

    def make_wave(peak):
        return 300 * np.exp(-(((days - peak) / 12) ** 2))

    weekdays_only = cumulative_totals(
        rng.poisson(5 + make_wave(35) + make_wave(95) + make_wave(160))
    )
    for day in days[days % 7 >= 5]:
        weekdays_only[day] = weekdays_only[day - 1]
    backlog = cumulative_totals(rng.poisson(40 + 3000 * (days == 70)))
    waves = detect_waves(
        totals(spark, wavy=weekdays_only, flat=backlog, silent=[0] * 150)
    )

    for key in ("wavy", ""):
        detected = waves.where(col("combined_key") == key).orderBy("wave_no").collect()
        assert [(w.wave_no, w.ongoing) for w in detected] == [
            (1, False),
            (2, False),
            (3, True),
        ]
        for wave, peak in zip(detected, (35, 95)):
            assert abs((wave.peak_date - START_DATE).days - peak) <= 3
            assert 12 <= (wave.peak_date - wave.onset_date).days <= 26
            assert 12 <= (wave.end_date - wave.peak_date).days <= 26
    assert waves.count() == 6


def test_reproduction_number_matches_simulated_epidemic(spark):
    weights = serial_interval(4.7, 2.9)
    rng = np.random.default_rng(2)
    series = {}
    true_rates = {
        f"area {n}": random.Random(n).choice([0.8, 1.0, 1.3]) for n in range(60)
    }
    for key, rate in true_rates.items():
        cases = [200] * len(weights)
        for _ in range(40):
            cases.append(
                rng.poisson(rate * np.dot(weights, cases[: -len(weights) - 1 : -1]))
            )
        series[key] = cumulative_totals(cases)

    estimates = reproduction_number(totals(spark, **series)).toPandas()
    expected = estimates.combined_key.map(true_rates)
    assert math.isclose(sum(weights), 1) and set(estimates.combined_key) == set(
        true_rates
    )
    assert (estimates.r_mean - expected).abs().mean() < 0.04
    assert 0.9 <= expected.between(estimates.r_low, estimates.r_high).mean() <= 0.99
