"""Streams over snapshot files and snapshot rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from casewire.analytics import countries
from casewire.analytics.areas import AREA_KEYS, get_confirmed_counts
from casewire.analytics.countries import COUNTRY_KEYS, COUNTRY_DAY_KEYS
from casewire.functions.dates import include_adjacent_days
from casewire.functions.numbers import meets_incidence_threshold
from casewire.jobs.snapshots import load_files
from casewire.jobs.store import Store
from casewire.operators.compare import (
    collect_distinct_days,
    select_days,
    sum_by_key,
    where_present,
)
from casewire.schemas import COUNTS
from casewire.sources.snapshot_files import files_from_text
from casewire.storage.journal import Journal
from casewire.streaming.base import UpsertStream
from casewire.workspace.scratch import materialize

_SUMS_SCHEMA = "confirmed bigint, deaths bigint, recovered bigint, active bigint"


class CountryTotalsStream(UpsertStream):
    """Daily totals per country, from the files that `stream_text` finds under `snapshot_root`."""

    name = "country_totals"
    schema = (
        f"report_date date, country_region string, row_count bigint, {_SUMS_SCHEMA}"
    )
    keys = COUNTRY_DAY_KEYS

    def __init__(self, store: Store, snapshot_root: str):
        super().__init__(store)
        self.snapshot_root = snapshot_root

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = ["row_count", *COUNTS]
        df = load_files(
            files_from_text(batch_df, self.snapshot_root),
            self.store,
            columns=COUNTRY_KEYS,
        )
        new_df = materialize(
            countries.totals(df.withColumn("row_count", lit(1)), measures)
        )
        stored_df = self.stored_for(new_df, batch_id)
        self.result.upsert(
            sum_by_key(stored_df.unionByName(new_df), self.keys, measures), batch_id
        )


class LeaderboardStream(UpsertStream):
    """The top `k` countries per day, computed from snapshot rows.

    Each batch appends its partial sums per day and country to a journal, which is the only state.
    The sums are additive, so a batch can append them without looking up existing totals.
    """

    name = "leaderboard"
    inputs = {"case_snapshots": (*COUNTRY_DAY_KEYS, *COUNTS)}
    schema = "report_date date, position bigint, country string, growth bigint"
    keys = ("report_date", "position")

    def __init__(self, store: Store, k: int = 10):
        super().__init__(store)
        self.k = k
        sums_schema = f"report_date date, country_region string, {_SUMS_SCHEMA}"
        self.sums = Journal(
            self.spark, f"{self.folder}/sums", sums_schema, countries.totals
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Countries are never removed from a day, so a new ranking overwrites all its old positions.
        affected_days = include_adjacent_days(
            collect_distinct_days(
                self.sums.append(countries.totals(batch_df), batch_id)
            ),
            1,
        )
        partial_sums_df = select_days(
            self.sums.read(), include_adjacent_days(affected_days, -1)
        )
        totals_df = countries.totals(partial_sums_df.repartition(*COUNTRY_KEYS))
        top_df = select_days(
            countries.get_daily_top_countries(totals_df, self.k), affected_days
        )
        column_mapping = {"country_region": "country", "confirmed_add": "growth"}
        self.result.upsert(top_df.withColumnsRenamed(column_mapping), batch_id)


class AreaGrowthStream(UpsertStream):
    """Day-over-day growth per area, emitted once both days arrive and updated if either is amended.

    State holds one row per area and week, with the preceding Sunday in slot 0, so each Sunday
    belongs to two weeks. Pairing consecutive days is then a plain aggregation that does not depend
    on arrival order.
    """

    name = "area_growth"
    inputs = {"case_snapshots": ("report_date", "combined_key", "confirmed")}
    schema = "combined_key string, report_date date, confirmed bigint, growth bigint"
    keys = ("report_date", "combined_key")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        iso_weekday = weekday("report_date") + 1
        slots = when(iso_weekday == 7, lit([7, 0])).otherwise(array(iso_weekday))
        slot_aggs = (
            F.max(when(col("slot") == slot, col("confirmed"))) for slot in range(8)
        )
        return (
            where_present(snapshots_df, *AREA_KEYS, "confirmed")
            .withColumn("slot", explode(slots))
            .groupBy(*AREA_KEYS, date_sub("report_date", "slot").alias("sunday_before"))
            .agg(array(*slot_aggs).alias("week"))
            .withColumn("slot", explode(sequence(lit(1), lit(7))))
            .selectExpr(
                *AREA_KEYS,
                "date_add(sunday_before, slot) AS report_date",
                "week[slot] AS confirmed",
                "week[slot] - week[slot - 1] AS growth",
            )
            .where("growth IS NOT NULL")
        )


class IncidenceAlertStream(UpsertStream):
    """One alert per area and threshold of total cases per 100,000, dated when it was first met."""

    name = "incidence_alerts"
    inputs = {"case_snapshots": ("report_date", "combined_key", "confirmed")}
    schema = "combined_key string, threshold bigint, first_date date, confirmed bigint"
    keys = ("combined_key", "threshold")

    def __init__(
        self,
        store: Store,
        areas: DataFrame,
        thresholds: Sequence[int] = (1000, 2000, 5000),
    ):
        super().__init__(store)
        self.populations = areas.where("population > 0").select(
            *AREA_KEYS, "population"
        )
        self.thresholds = list(thresholds)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The max of this struct selects the earliest date, breaking ties by the highest count.
        priority = struct((-unix_date("first_date")).alias("earliness"), "confirmed")
        alerts_df = materialize(
            get_confirmed_counts(batch_df)
            .withColumnRenamed("report_date", "first_date")
            .join(self.populations, AREA_KEYS)
            .withColumn(
                "threshold", explode(lit(self.thresholds).cast("array<bigint>"))
            )
            .where(
                meets_incidence_threshold(
                    col("confirmed"), col("population"), col("threshold")
                )
            )
            .groupBy(*self.keys)
            .agg(F.min("first_date").alias("first_date"), F.max(priority).alias("best"))
        )
        prior_df = self.stored_for(alerts_df, batch_id).select(
            *self.keys, priority.alias("stored")
        )
        self.result.upsert(
            alerts_df.join(prior_df, list(self.keys), "left")
            .where("stored IS NULL OR best > stored")
            .select(*self.keys, "first_date", "best.confirmed"),
            batch_id,
        )
