"""What is wrong with the snapshots, and how much of the reported growth that explains."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    replace,
    struct,
    when,
)

from casewire.analytics.areas import AREA, COUNTRY_AREA
from casewire.analytics.countries import COUNTRY, COUNTRY_DAY
from casewire.functions.dates import parse_last_update
from casewire.functions.numbers import total
from casewire.operators.compare import days_in, differences, select_days, where_present
from casewire.operators.series import daily_series, previous
from casewire.operators.similarity import nearest_strings
from casewire.schemas import COUNTS
from casewire.workspace.scratch import materialize

AREA_DAY = ["report_date", "combined_key"]

# Faults that can be seen in a row on its own. The decimal keeps absurd counts from overflowing.
_ROW_FAULTS = {
    "no_country": "country_region IS NULL",
    "missing_count": " OR ".join(f"{name} IS NULL" for name in COUNTS),
    "negative_count": " OR ".join(f"{name} < 0" for name in COUNTS),
    "deaths_over_confirmed": "deaths > confirmed",
    "active_mismatch": "active <> CAST(confirmed AS decimal(20, 0)) - deaths - recovered",
}


def daily_profile(snapshots: DataFrame, areas: DataFrame) -> DataFrame:
    """Per day, how many rows have each kind of fault that would distort the report."""
    per_area = snapshots.groupBy(*AREA_DAY).agg(
        F.count("*").alias("row_count"),
        *(count_if(expr(test)).alias(name) for name, test in _ROW_FAULTS.items()),
    )
    rows = col("row_count")
    return (
        per_area.join(areas.select(*AREA, lit(True).alias("listed")), AREA, "left")
        .groupBy("report_date")
        .agg(
            *(total(name).alias(name) for name in ("row_count", *_ROW_FAULTS)),
            total(when(col("listed").isNull(), rows)).alias("unknown_area"),
            total(when(col("combined_key").isNotNull(), rows - 1)).alias(
                "surplus_rows"
            ),
        )
    )


def latest_versions(snapshots: DataFrame) -> DataFrame:
    """One row per area and day, the most recently updated, with the number of `copies` it had."""
    version = struct(parse_last_update(col("last_update")).alias("updated_at"), *COUNTS)
    return (
        where_present(snapshots, *AREA)
        .groupBy(*AREA_DAY)
        .agg(F.max(version).alias("kept"), F.count("*").alias("copies"))
        .select(*AREA_DAY, "kept.*", "copies")
    )


def merge_summary(
    history: DataFrame, stored: list[date], landed: list[date]
) -> DataFrame:
    """Each day of a history into which the `landed` days were merged: its outcome and totals."""
    day = col("report_date")
    outcome = when(~day.isin(landed), "kept").when(day.isin(stored), "replaced")
    return history.groupBy("report_date").agg(
        outcome.otherwise("added").alias("outcome"),
        F.count("*").alias("row_count"),
        count_distinct("combined_key").alias("area_count"),
        *(total(name).alias(name) for name in COUNTS),
    )


def restatements(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """The areas that a reissued day adds, removes or gives other figures than the stored one."""
    reissued = days_in(select_days(stored, days_in(landed)))
    new, old = (
        where_present(select_days(side, reissued), *AREA)
        .groupBy(*AREA_DAY)
        .agg(*(F.max(name).alias(name) for name in ("confirmed", "deaths")))
        for side in (landed, stored)
    )
    return differences(new, old, AREA_DAY, ("added", "removed", "changed")).selectExpr(
        *AREA_DAY,
        "change_type",
        "confirmed_y AS stored_confirmed",
        "confirmed_x AS landed_confirmed",
        "deaths_y AS stored_deaths",
        "deaths_x AS landed_deaths",
    )


def growth_attribution(snapshots: DataFrame) -> DataFrame:
    """Split each country's daily growth into `continuing + entered - departed + remainder`.

    Only `continuing`, the change in areas with a count on both days, is real growth. The remainder
    comes from repeated rows and rows without an area.
    """
    count = col("count")
    count_before = col("count_before")
    per_country = (
        where_present(snapshots, *COUNTRY)
        .withColumn("reported", coalesce("confirmed", lit(0)))
        .withColumn("count", when(col("combined_key").isNotNull(), col("confirmed")))
        .transform(daily_series, COUNTRY_AREA, {"reported": F.sum, "count": F.max})
        .withColumn("count_before", previous("count", COUNTRY_AREA))
        .groupBy(*COUNTRY_DAY)
        .agg(
            total("reported").alias("reported"),
            total(count).alias("counted"),
            total(count - count_before).alias("continuing"),
            total(when(count_before.isNull(), count)).alias("entered"),
        )
    )
    carried_over = col("counted") - col("entered") - col("continuing")
    return (
        per_country.select(
            *COUNTRY_DAY,
            (col("reported") - previous("reported", COUNTRY)).alias("growth"),
            "continuing",
            "entered",
            (previous("counted", COUNTRY) - carried_over).alias("departed"),
        )
        .where("growth IS NOT NULL")
        .withColumn("remainder", expr("growth - continuing - entered + departed"))
    )


def match_unlisted_keys(
    snapshots: DataFrame, areas: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Every area key that the lookup lacks, with the listed key it is probably a misspelling of.

    Case and spaces are ignored. Keys with nothing within `max_distance` edits get nulls.
    """
    text = _folded(col("combined_key")).alias("text")
    unlisted = materialize(
        where_present(snapshots, *AREA)
        .groupBy(*AREA)
        .agg(F.count("*").alias("row_count"))
        .join(areas, AREA, "left_anti")
        .select("*", text)
    )
    listed = areas.select(text, col("combined_key").alias("label"))
    return unlisted.join(
        nearest_strings(unlisted, listed, max_distance), "text", "left"
    ).select(*AREA, col("label").alias("matched_key"), "distance", "row_count")


def _folded(key: Column) -> Column:
    return lower(replace(key, lit(" "), lit("")))
