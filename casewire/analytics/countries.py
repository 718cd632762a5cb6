"""Country figures over the whole history.

Everything here starts from one sum per country and day. Tasks compute partial sums before the
shuffle, so a country with a third of all rows costs no more than any other, and what follows works
on days times countries however large the snapshots are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    grouping,
    lower,
    max_by,
    row_number,
    trim,
    when,
)

from casewire.functions.dates import week_start
from casewire.functions.numbers import positive_or_null, per_100k
from casewire.operators.compare import (
    metric_deltas,
    ratio_change,
    ratio_percent,
    sum_by_key,
)
from casewire.operators.ranking import add_position, growth_order, top_k_per_group
from casewire.operators.series import previous, streak_id, timeline, with_growth
from casewire.schemas import COUNTS

COUNTRY_KEYS = ["country_region"]
COUNTRY_DAY_KEYS = ["report_date", "country_region"]


def totals(snapshots: DataFrame, measures: Sequence[str] = COUNTS) -> DataFrame:
    """Sums per day and country. Rows count as published, repeats included; names are exact."""
    return sum_by_key(snapshots, COUNTRY_DAY_KEYS, measures)


def build_country_rollup(snapshots: DataFrame) -> DataFrame:
    """`totals` with the case fatality ratio worked out from them."""
    return ratio_percent(totals(snapshots))


def compute_daily_changes(country_totals: DataFrame) -> DataFrame:
    """Each day's totals (`_x`) beside the previous calendar day's (`_y`), with the changes."""
    figures = (*COUNTS, "case_fatality_ratio")
    side_by_side = ratio_percent(country_totals).select(
        *COUNTRY_DAY_KEYS,
        *(col(name).alias(f"{name}_x") for name in figures),
        *(previous(name, COUNTRY_KEYS).alias(f"{name}_y") for name in figures),
    )
    return ratio_change(
        metric_deltas(side_by_side.where("confirmed_y IS NOT NULL"), COUNTS)
    )


def compute_daily_growth(snapshots: DataFrame) -> DataFrame:
    """The rise in confirmed cases per day and country, where the day before is there too."""
    daily = with_growth(totals(snapshots, ["confirmed"]), COUNTRY_KEYS)
    return daily.where("growth IS NOT NULL").select(*COUNTRY_DAY_KEYS, "growth")


def rank_countries(country_totals: DataFrame) -> DataFrame:
    """`progress` with every country's `position` on its day."""
    return add_position(
        compute_daily_changes(country_totals), growth_order(), ["report_date"]
    )


def get_daily_top_countries(country_totals: DataFrame, k: int = 10) -> DataFrame:
    """The first `k` rows of each day's `ranking`."""
    return top_k_per_group(
        compute_daily_changes(country_totals), ["report_date"], growth_order(), k
    )


def compute_leaderboard_movement(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Each day's top `k` with the place held the day before and the days spent in the top."""
    days_in_streak = (
        row_number().over(timeline([*COUNTRY_KEYS, "streak"])).cast("bigint")
    )
    return (
        rank_countries(totals(snapshots))
        .withColumn("previous_position", previous("position", COUNTRY_KEYS))
        .where(col("position") < k)
        .withColumn("streak", streak_id(COUNTRY_KEYS))
        .select(
            *COUNTRY_DAY_KEYS,
            "position",
            col("confirmed_add").alias("growth"),
            "previous_position",
            days_in_streak.alias("streak_days"),
        )
    )


def build_incidence_leaderboard(
    snapshots: DataFrame, areas: DataFrame, k: int = 10
) -> DataFrame:
    """Each day's top `k` by new cases per 100,000, which does not favour large countries."""
    population = sum_by_key(areas.where("population > 0"), COUNTRY_KEYS, ["population"])
    # Ranking by the bare quotient keeps fractions apart that scaling could make equal.
    order = [(col("growth") / col("population")).desc(), asc("country_region")]
    rated = compute_daily_growth(snapshots).join(population, COUNTRY_KEYS)
    return top_k_per_group(rated, ["report_date"], order, k).select(
        "report_date",
        "position",
        "country_region",
        "growth",
        "population",
        per_100k(col("growth"), col("population")).alias("per_100k"),
    )


def build_weekly_report(snapshots: DataFrame) -> DataFrame:
    """Each week's closing totals against the week before, which evens out weekend gaps."""
    measures = ("confirmed", "deaths")
    weeks = (
        totals(snapshots, measures)
        .groupBy(week_start("report_date").alias("week_start"), *COUNTRY_KEYS)
        .agg(
            count("*").alias("days_reported"),
            F.max("report_date").alias("closing_date"),
            *(max_by(name, "report_date").alias(name) for name in measures),
        )
    )
    rises = {
        f"{m}_add": col(m) - previous(m, COUNTRY_KEYS, "week_start", 7)
        for m in measures
    }
    last_rise = previous("confirmed_add", COUNTRY_KEYS, "week_start", 7)
    return weeks.withColumns(rises).withColumn(
        "growth_factor", col("confirmed_add") / positive_or_null(last_rise)
    )


def compute_growth_by_canonical_name(
    snapshots: DataFrame, countries: DataFrame
) -> DataFrame:
    """Daily growth with former and miscased names folded into the one in use now."""
    folded = lower(trim("country_region")).alias("folded")
    names = countries.groupBy(folded).agg(F.min("current_name").alias("current_name"))
    merged = (
        totals(snapshots, ["confirmed"])
        .select("*", folded)
        .join(names, "folded", "left")
        .groupBy(
            "report_date", coalesce("current_name", "country_region").alias("country")
        )
        .agg(F.sum("confirmed").alias("confirmed"), count("*").alias("spellings"))
    )
    return with_growth(merged, ["country"])


def compute_geography_totals(snapshots: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily totals for the world and every continent, country and province.

    Rows are summed to provinces first, so only those sums are copied once per grain.
    """
    places = ["continent", "country_region", "province_state"]
    measures = ["confirmed", "deaths"]
    provinces = sum_by_key(
        snapshots.fillna({"province_state": "Unknown"}),
        [*COUNTRY_DAY_KEYS, "province_state"],
        measures,
    )
    grain = (
        when(grouping("continent") == 1, "world")
        .when(grouping("country_region") == 1, "continent")
        .when(grouping("province_state") == 1, "country")
        .otherwise("province")
    )
    return (
        provinces.join(countries, COUNTRY_KEYS, "left")
        .fillna({"continent": "Unknown"})
        .groupingSets(
            [["report_date", *places[:n]] for n in range(4)], "report_date", *places
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .fillna("", places)
        .select("report_date", "grain", *places, *measures)
        .transform(ratio_percent)
    )
