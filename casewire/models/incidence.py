"""Build a cleaned daily incidence series for model training, preserving the total case count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from casewire.analytics.areas import AREA_KEYS, get_confirmed_counts
from casewire.functions.numbers import array_median
from casewire.operators.series import timeline

# Each report is compared with this many neighbouring reports on either side.
_NEIGHBOURS = 3
# A backlog's daily rate exceeds this multiple of the highest neighbouring rate plus a noise margin.
_BACKLOG_RATIO, _BACKLOG_NOISE = 4, 20


def filter_valid_reports(
    area_counts: DataFrame, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Drop unchanged counts and outliers, and add `newest_date`, each area's latest report date.

    A temporary spike or dip, such as a typo or a run of zeros, is treated as missing. The latest
    count has no later value to validate it against, so it is never dropped as an outlier.
    """
    date_window = timeline(keys)
    count = col("confirmed")
    prev_count = lag(count).over(date_window)
    next_count = lead(count).over(date_window)
    is_outlier = (
        (prev_count <= next_count) & ~count.between(prev_count, next_count)
    ) | ((count == 0) & (prev_count > 0) & (next_count > 0))
    return (
        area_counts.withColumns(
            {
                "newest_date": F.max("report_date").over(Window.partitionBy(*keys)),
                "is_news": ~count.eqNullSafe(prev_count),
            }
        )
        .where("is_news")
        .withColumn("is_news", ~coalesce(is_outlier, lit(False)))
        .where("is_news")
        .drop("is_news")
    )


def clean_incidence(snapshots: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Return `regular_cases`, `new_cases`, `total` and `irregular` per area and calendar day.

    Each increase is distributed evenly over the preceding unchanged or missing days. Backlogs and
    downward revisions cannot be attributed to a date, so they are flagged `irregular` and
    `regular_cases` is imputed from the median positive neighbouring rate. `new_cases` rescales that
    series so that the non-decreasing `total` runs from the first count to the latest, preserving
    the total number of cases.

    `regular_cases` and `new_cases` are null on the first day. After the last change, incidence is
    not yet known: `new_cases` is null, and `regular_cases` is forward-filled only until the next
    report is due.
    """
    date_window = timeline(keys)
    area_window = Window.partitionBy(*keys)
    count = col("confirmed").cast("double")
    rate = col("rate")
    span = col("span")
    gap_days = datediff("report_date", lag("report_date").over(date_window))

    positive_rate = when(rate > 0, rate)
    offsets = (offset for offset in range(-_NEIGHBOURS, _NEIGHBOURS + 1) if offset)
    nearby_rates = array_compact(
        array(*(lag(positive_rate, offset).over(date_window) for offset in offsets))
    )
    has_both_neighbours = (
        lag(rate).over(date_window).isNotNull()
        & lead(rate).over(date_window).isNotNull()
    )
    # Over a longer span, an increase this large could be real epidemic growth.
    is_short_span = span <= when(col("is_enclosed"), 7).otherwise(3)
    is_backlog = is_short_span & (
        rate > _BACKLOG_RATIO * array_max("nearby") + _BACKLOG_NOISE
    )
    median_rate = coalesce(array_median(col("nearby")), lit(0.0))

    latest_count, first_count = (
        agg_fn(count, "report_date").over(area_window) for agg_fn in (max_by, min_by)
    )
    cases = col("regular") * span
    scale = try_divide(
        greatest(latest_count - first_count, lit(0.0)), F.sum(cases).over(area_window)
    )
    remaining_cases = F.sum(cases).over(area_window) - zeroifnull(
        F.sum(cases).over(date_window)
    )
    is_last = lead("report_date").over(date_window).isNull()

    days_back = col("back")
    return (
        filter_valid_reports(
            get_confirmed_counts(snapshots.where("confirmed >= 0"), keys), keys
        )
        .withColumns(
            {
                "span": gap_days,
                "rate": (count - lag(count).over(date_window)) / gap_days,
            }
        )
        .withColumns({"nearby": nearby_rates, "is_enclosed": has_both_neighbours})
        .withColumn("irregular", coalesce((rate < 0) | is_backlog, lit(False)))
        .withColumn("regular", when(col("irregular"), median_rate).otherwise(rate))
        .withColumns(
            {
                "daily": col("regular") * zeroifnull(scale),
                "total": latest_count - zeroifnull(scale * remaining_cases),
                "pending": when(
                    is_last, datediff("newest_date", "report_date")
                ).otherwise(0),
            }
        )
        .withColumn("back", explode(sequence(-col("pending"), zeroifnull(span - 1))))
        .select(
            *keys,
            date_sub("report_date", days_back).alias("report_date"),
            (
                col("total")
                - when(days_back > 0, days_back * col("daily")).otherwise(0)
            ).alias("total"),
            when(days_back >= 0, col("daily")).alias("new_cases"),
            when(days_back > -span, col("regular")).alias("regular_cases"),
            (col("irregular") & (days_back >= 0)).alias("irregular"),
        )
    )
