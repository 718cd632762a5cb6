"""Detect the onset, peak and end of epidemic waves per area and country."""

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from casewire.analytics.areas import COUNTRY_AREA_KEYS
from casewire.analytics.countries import COUNTRY_DAY_KEYS
from casewire.models.incidence import clean_incidence
from casewire.operators.compare import sum_by_key

# A wave starts and ends at this fraction of its peak height above the minimum on that side.
_WAVE_BOUNDARY_RATIO = 0.1
# The square root of a weekly mean count has a standard deviation of about 0.19 regardless of the
# count. The threshold is three standard deviations of the difference between two such values.
_NOISE_THRESHOLD = 0.8

_WAVE_MILESTONES = ("onset", "peak", "end")
_WAVE_SCHEMA = """
    onset_date date, peak_date date, end_date date, ongoing boolean, peak_daily_cases double,
    cases double
"""


def detect_waves(snapshots: DataFrame, min_ratio: float = 1.6) -> DataFrame:
    """Return one row per wave for each area (`grain` 'area') and country (empty `combined_key`).

    `regular_cases` from `clean_incidence` is smoothed to remove weekly seasonality. A wave is a
    statistically significant rise or fall by a factor of at least `min_ratio`, and a trough that
    deep on both sides separates two waves. A flat series has no waves, however infrequently it is
    reported. `ongoing` flags a wave that has not yet fallen that far from its peak. `cases`
    includes the backlog cases allocated to the wave.

    Finding turning points requires a sequential scan. Each location is collected into an array with
    one element per calendar day, and the scan is vectorised across all arrays in an Arrow batch.
    """

    @arrow_udf(f"array<struct<{_WAVE_SCHEMA}>>")
    def find_waves(
        dates: pa.Array, regular_cases: pa.Array, new_cases: pa.Array
    ) -> pa.Array:
        offsets = np.concatenate(
            [[0], regular_cases.value_lengths().to_numpy().cumsum()]
        )
        smoothed = _weekly_moving_average(
            _weekly_moving_average(regular_cases.flatten().to_numpy(), offsets), offsets
        )
        starts = np.union1d(offsets[:-1], _find_troughs(smoothed, offsets, min_ratio))
        waves = _extract_waves(
            smoothed, new_cases.flatten().to_numpy(), starts, min_ratio
        )
        date_fields = {
            f"{milestone}_date": dates.flatten().take(waves[milestone])
            for milestone in _WAVE_MILESTONES
        }
        fields = date_fields | {
            name: values
            for name, values in waves.items()
            if name not in _WAVE_MILESTONES
        }
        structs = pa.StructArray.from_arrays(fields.values(), fields.keys())
        return pa.ListArray.from_arrays(
            np.searchsorted(waves["peak"], offsets), structs
        )

    measures = ["regular_cases", "new_cases"]
    incidence = clean_incidence(snapshots, COUNTRY_AREA_KEYS).where(
        "regular_cases IS NOT NULL"
    )
    areas = incidence.where("new_cases IS NOT NULL")
    # Country totals include the estimated daily cases of areas whose next report is not yet due.
    countries = sum_by_key(incidence, COUNTRY_DAY_KEYS, measures).withColumn(
        "combined_key", lit("")
    )
    sorted_days = sort_array(collect_list(struct("report_date", *measures))).alias(
        "days"
    )
    detected_waves = find_waves(
        "days.report_date", "days.regular_cases", "days.new_cases"
    )
    area_series, country_series = (
        df.groupBy(*COUNTRY_AREA_KEYS).agg(sorted_days).withColumn("grain", lit(grain))
        for grain, df in (("area", areas), ("country", countries))
    )
    return (
        area_series.unionByName(country_series)
        .select(
            "grain",
            *COUNTRY_AREA_KEYS,
            posexplode(detected_waves).alias("index", "wave"),
        )
        .selectExpr(
            "grain", *COUNTRY_AREA_KEYS, "bigint(index + 1) AS wave_no", "wave.*"
        )
    )


def _weekly_moving_average(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the centred seven-day moving average, truncating the window at series boundaries."""
    series_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sums, counts = values.copy(), np.ones(len(values))
    for lag in range(1, 4):
        same_series = series_ids[lag:] == series_ids[:-lag]
        for target, source in permutations([slice(lag, None), slice(None, -lag)]):
            sums[target] += same_series * values[source]
            counts[target] += same_series
    return sums / counts


def _find_troughs(
    smoothed: np.ndarray, offsets: np.ndarray, min_ratio: float
) -> np.ndarray:
    """Return trough indexes by tracking each running extremum until a significant reversal."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_rising = np.ones(len(starts), bool)
    extrema = starts.copy()
    is_trough = np.zeros(len(smoothed), bool)
    for step in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        day_idx = starts[active] + step
        extremum_idx = extrema[active]
        was_rising = is_rising[active]
        high = smoothed[np.where(was_rising, extremum_idx, day_idx)]
        low = smoothed[np.where(was_rising, day_idx, extremum_idx)]
        is_reversal = _is_significantly_higher(high, low, min_ratio)
        is_trough[extremum_idx[is_reversal & ~was_rising]] = True
        is_rising[active] = was_rising ^ is_reversal
        extrema[active] = np.where(is_reversal | (high < low), day_idx, extremum_idx)
    return np.flatnonzero(is_trough)


def _extract_waves(
    smoothed: np.ndarray, cases: np.ndarray, starts: np.ndarray, min_ratio: float
) -> dict[str, np.ndarray]:
    """Extract at most one wave per segment between `starts`. Days are indexes into `smoothed`."""
    day_idx = np.arange(len(smoothed))
    stops = np.append(starts[1:], len(smoothed))
    segment_ids = np.repeat(np.arange(len(starts)), stops - starts)

    def min_per_segment(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(mask, values, np.inf), starts)

    def is_near_baseline(baseline: np.ndarray) -> np.ndarray:
        return (
            smoothed
            <= (baseline + _WAVE_BOUNDARY_RATIO * (peak_height - baseline))[segment_ids]
        )

    peak_height = np.maximum.reduceat(smoothed, starts)
    peak = min_per_segment(day_idx, smoothed == peak_height[segment_ids])
    before_peak = day_idx <= peak[segment_ids]
    after_peak = day_idx >= peak[segment_ids]
    min_before = min_per_segment(smoothed, before_peak)
    min_after = min_per_segment(smoothed, after_peak)
    has_risen, has_fallen = (
        _is_significantly_higher(peak_height, low, min_ratio)
        for low in (min_before, min_after)
    )
    onset = -min_per_segment(-day_idx, before_peak & is_near_baseline(min_before))
    end = np.where(
        has_fallen,
        min_per_segment(day_idx, after_peak & is_near_baseline(min_after)),
        stops - 1,
    )
    in_wave = (day_idx >= onset[segment_ids]) & (day_idx <= end[segment_ids])
    fields = {
        **{
            name: days.astype(int)
            for name, days in zip(_WAVE_MILESTONES, (onset, peak, end))
        },
        "ongoing": ~has_fallen,
        "peak_daily_cases": peak_height,
        "cases": np.add.reduceat(in_wave * cases, starts),
    }
    return {name: values[has_risen | has_fallen] for name, values in fields.items()}


def _is_significantly_higher(
    high: np.ndarray, low: np.ndarray, min_ratio: float
) -> np.ndarray:
    return (high >= min_ratio * low) & (
        np.sqrt(high) - np.sqrt(low) >= _NOISE_THRESHOLD
    )
