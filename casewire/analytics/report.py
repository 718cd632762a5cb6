"""The daily message: the countries with the largest rise in confirmed cases, as text."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    grouping,
    lit,
    sequence,
    when,
)

from casewire.analytics import countries
from casewire.functions.dates import (
    report_dates,
    report_days,
    report_label,
    with_adjacent,
)
from casewire.functions.numbers import total
from casewire.functions.text import (
    REPORT_COLUMNS,
    REPORT_TITLE,
    SEPARATOR,
    delimited_line,
    report_message,
)
from casewire.operators.compare import (
    days_in,
    differences,
    join_snapshots,
    metric_deltas,
    ratio_change,
    rename_select,
    require_days,
    select_days,
)
from casewire.operators.ranking import (
    add_position,
    assemble_table_text,
    growth_order,
    top_k,
    top_k_per_group,
)
from casewire.schemas import COUNTS
from casewire.workspace.scratch import materialize

HEADER = SEPARATOR.join(REPORT_COLUMNS)


def compared_days(snapshots: DataFrame, run_date: date) -> DataFrame:
    """The rollups of a run's day (`_x`) and of the day before (`_y`), for countries in both."""
    current, earlier = (
        countries.rollup(snapshots.where(col("report_date") == day))
        for day in report_days(run_date)
    )
    return join_snapshots(current, earlier.drop("report_date"), countries.COUNTRY)


def day_progress(snapshots: DataFrame, run_date: date) -> DataFrame:
    """`compared_days` with the change in every count and in the fatality ratio."""
    return ratio_change(metric_deltas(compared_days(snapshots, run_date), COUNTS))


def leaders(snapshots: DataFrame, run_date: date, k: int = 10) -> DataFrame:
    """The `k` rows of `day_progress` with the largest rise, and their `position` from 0.

    Zero and negative growth qualify, and a tie for the last place is cut.
    """
    order = growth_order()
    return add_position(
        top_k(day_progress(snapshots, run_date), order, k), order, ["report_date"]
    )


def leaderboard(snapshots: DataFrame, run_date: date, k: int = 10) -> DataFrame:
    """`leaders` under the names that readers know, with just the figures that rank them."""
    names = {
        "position": "position",
        "country_region": "country",
        "confirmed_add": "growth",
    }
    tiebreaks = {name: name for name in ("recovered_add", "deaths_add", "active_add")}
    return rename_select(leaders(snapshots, run_date, k), names | tiebreaks)


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """Ranked countries as `report_date`, `position` and the `line` that the report prints."""
    country = col("country_region")
    line = when(country.isNotNull(), delimited_line([country, col("confirmed_add")]))
    return ranked.select("report_date", "position", line.alias("line"))


def daily_report(snapshots: DataFrame, run_date: date, k: int = 10) -> DataFrame:
    """The one-row report of a run, which is about the day before `run_date`.

    Fails at once if either day has no rows: filtering alone would yield an empty, plausible report.
    """
    days = report_days(run_date)
    require_days(snapshots, days)
    table = assemble_table_text(ranking_lines(leaders(snapshots, run_date, k)), HEADER)
    return table.withColumn("report_date", lit(days[0])).select("report_date", _text(k))


def all_reports(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The report of every day whose previous day is stored, in one pass over the history.

    Each day's grand total travels along as a nameless country that ranks first. It prints no line,
    but it shows that a day and the one before it are there, even if they share no country.
    """
    country = col("country_region")
    sums = (
        snapshots.groupingSets(
            [countries.COUNTRY_DAY, ["report_date"]], *countries.COUNTRY_DAY
        )
        .agg(
            grouping(country).alias("whole_day"),
            *(total(name).alias(name) for name in COUNTS)
        )
        .where(country.isNotNull() | (col("whole_day") == 1))
    )
    order = [country.isNotNull(), *growth_order()]
    top = top_k_per_group(countries.progress(sums), ["report_date"], order, k + 1)
    table = assemble_table_text(ranking_lines(top), HEADER, ["report_date"])
    return table.select("report_date", _text(k))


def corrections(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """The reports that read differently once the landed days take the place of the stored ones.

    `old_text` is null for a report that could not be built before. Only the landed days and their
    neighbours are read.
    """
    days = days_in(landed)
    nearby = with_adjacent(with_adjacent(days, 1), -1)
    kept = select_days(stored, nearby.difference(days))
    merged = kept.unionByName(landed, allowMissingColumns=True)
    changed = differences(
        all_reports(merged), all_reports(select_days(stored, nearby)), ["report_date"]
    )
    return changed.selectExpr("report_date", "text_y AS old_text", "text_x AS new_text")


def run_calendar(snapshots: DataFrame) -> DataFrame:
    """Per run date that the history spans: its files, its label and whether it can be built."""
    sizes = materialize(snapshots.groupBy("report_date").count())
    run_dates = sizes.agg(
        sequence(F.min("report_date") + 1, F.max("report_date") + 1).alias("run_date")
    ).select(explode("run_date").alias("run_date"))
    calendar = run_dates.withColumns(report_dates(col("run_date")))
    for days_back, name in enumerate(("current_rows", "previous_rows"), start=1):
        needed = sizes.select(date_add("report_date", days_back), "count").toDF(
            "run_date", name
        )
        calendar = calendar.join(needed, "run_date", "left").fillna({name: 0})
    return calendar.withColumn("ready", expr("current_rows > 0 AND previous_rows > 0"))


def _text(k: int) -> Column:
    title = lit(REPORT_TITLE.format(k=k))
    return report_message(title, report_label(col("report_date")), col("body")).alias(
        "text"
    )
