"""Calendar-aware operations on daily time series.

`daily_series` aggregates to one row per key and day, and the other functions expect that grain.
The date range then bounds the row count of even a hot key, so windows partitioned by key are safe.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from casewire.operators.partitioning import aggregate_and_partition_by_key

# Slots (days times measures) per block in `daily_series`. Wider blocks cost more than they save.
_BLOCK_SLOTS = 16


def daily_series(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[Column], Column]],
    day: str = "report_date",
) -> DataFrame:
    """Aggregate each measure per key and day, dropping days on which all measures are null.

    The result is partitioned by key, so windows over it need no further shuffle. Each block of days
    is aggregated into one row, storing long keys once per block rather than once per day. Aggregation
    and window memory grow with the days per task, so `rows` is counted eagerly to keep tasks small.
    """
    block_days = max(1, _BLOCK_SLOTS // len(measures))
    slot_conditions = [col("_slot") == slot for slot in range(block_days)]
    agg_exprs = [
        array(
            *(agg_func(when(condition, col(name))) for condition in slot_conditions)
        ).alias(name)
        for name, agg_func in measures.items()
    ]
    values = arrays_zip(*measures)

    def aggregate_blocks(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_slot", pmod(unix_date(day), lit(block_days)))
            .groupBy(*keys, date_sub(day, "_slot").alias("_start"))
            .agg(*agg_exprs)
        )

    return (
        aggregate_and_partition_by_key(rows, keys, aggregate_blocks)
        .select(*keys, "_start", posexplode(values).alias("_slot", "_values"))
        .select(*keys, date_add("_start", "_slot").alias(day), "_values.*")
        .dropna(how="all", subset=list(measures))
    )


def timeline(keys: Sequence[str], day: str = "report_date") -> WindowSpec:
    """Return a per-key window ordered by day, on which `rangeBetween` counts calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date(day))


def previous(
    value_col: str, keys: Sequence[str], day: str = "report_date", period_days: int = 1
) -> Column:
    """Return the previous row's value if it is exactly `period_days` days earlier, else null.

    A plain `lag` would ignore date gaps and attribute several days' change to a single day.
    """
    window = timeline(keys, day)
    is_consecutive = datediff(day, lag(day).over(window)) == period_days
    return when(is_consecutive, lag(value_col).over(window))


def with_growth(
    rows: DataFrame, keys: Sequence[str], value_col: str = "confirmed"
) -> DataFrame:
    """Add `growth`, the day-over-day change, or null if the previous calendar day is missing."""
    return rows.withColumn("growth", col(value_col) - previous(value_col, keys))


def streak_id(keys: Sequence[str], day: str = "report_date") -> Column:
    """Return an id for each run of consecutive days within a key (gaps and islands)."""
    return unix_date(day) - row_number().over(timeline(keys, day))


def fill_gaps(
    rows: DataFrame, keys: Sequence[str], day: str = "report_date"
) -> DataFrame:
    """Forward-fill date gaps within each key, adding `age_days` since the last observation."""
    days_missing = datediff(lead(day).over(timeline(keys, day)), day) - 1
    return (
        rows.withColumn("age_days", coalesce(days_missing, lit(0)))
        .withColumn("age_days", explode(sequence(lit(0), "age_days")))
        .withColumn(day, date_add(day, "age_days"))
        .withColumn("age_days", col("age_days").cast("bigint"))
    )


def holt_smooth(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    level_weight: float,
    trend_weight: float,
    day: str = "report_date",
) -> DataFrame:
    """Compute `smoothed` and `trend` for non-null values with Holt's linear method, ignoring gaps.

    Each step depends on the previous result, which a window function cannot express. Each key's
    series is collected into an array, and NumPy vectorises each step across an Arrow batch.
    """

    @arrow_udf("array<struct<smoothed double, trend double>>")
    def smooth(series: pa.Array) -> pa.Array:
        level = series.flatten().to_numpy().astype(float)
        trend = np.zeros_like(level)
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], lengths.cumsum()])
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > step] + step
            forecast = level[idx - 1] + trend[idx - 1]
            level[idx] = level_weight * level[idx] + (1 - level_weight) * forecast
            level_delta = level[idx] - level[idx - 1]
            trend[idx] = (
                trend_weight * level_delta + (1 - trend_weight) * trend[idx - 1]
            )
        states = pa.StructArray.from_arrays([level, trend], ["smoothed", "trend"])
        return pa.ListArray.from_arrays(offsets, states)

    return (
        rows.groupBy(*keys)
        .agg(sort_array(collect_list(struct(day, value_col))).alias("point"))
        .withColumn("state", smooth(col("point")[value_col]))
        .select(*keys, inline(arrays_zip("point", "state")))
        .select(*keys, "point.*", "state.*")
    )
