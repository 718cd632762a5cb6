"""Spatial analysis of incidence across area and country boundaries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from casewire.analytics.areas import AREA_KEYS, confirmed_on_date
from casewire.functions.numbers import per_100k, meets_incidence_threshold
from casewire.operators.spatial import cluster_within_radius, sum_within_radius
from casewire.workspace.scratch import materialize

# The source data uses (0, 0) for unknown coordinates.
_VALID_COORDINATES_FILTER = (
    "lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180 AND (lat <> 0 OR long_ <> 0)"
)


def compute_geocoded_weekly_growth(
    snapshots: DataFrame, areas: DataFrame, day: date
) -> DataFrame:
    """Compute `growth` in the week ending on `day` for populated areas with valid coordinates."""
    week_before = day - timedelta(days=7)
    geocoded_areas = areas.where(_VALID_COORDINATES_FILTER).where("population > 0")
    return (
        snapshots.where(col("report_date").isin(day, week_before))
        .groupBy(*AREA_KEYS)
        .agg((confirmed_on_date(day) - confirmed_on_date(week_before)).alias("growth"))
        .where("growth IS NOT NULL")
        .join(
            geocoded_areas.select(*AREA_KEYS, "lat", "long_", "population"), AREA_KEYS
        )
    )


def compute_neighbourhood_incidence(
    snapshots: DataFrame, areas: DataFrame, day: date, radius_km: float = 15
) -> DataFrame:
    """Pool weekly incidence within `radius_km` of each area to reduce noise in small areas."""
    weekly_growth = compute_geocoded_weekly_growth(snapshots, areas, day).withColumn(
        "area_count", lit(1)
    )
    measures = ["area_count", "growth", "population"]
    pooled = sum_within_radius(weekly_growth, "combined_key", measures, radius_km)
    return pooled.withColumn("per_100k", per_100k(col("growth"), col("population")))


def find_outbreak_clusters(
    snapshots: DataFrame,
    areas: DataFrame,
    day: date,
    radius_km: float = 15,
    min_per_100k: int = 100,
) -> DataFrame:
    """Group areas with high weekly incidence into connected components linked within `radius_km`.

    The cluster id is its smallest area key, so it is deterministic for a given set of areas.
    """
    hotspots = compute_geocoded_weekly_growth(snapshots, areas, day).where(
        meets_incidence_threshold(col("growth"), col("population"), min_per_100k)
    )
    members = materialize(
        cluster_within_radius(hotspots, radius_km).select(
            *AREA_KEYS, "growth", "cluster"
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min("combined_key").alias("cluster_id"),
        count("*").alias("cluster_areas"),
        F.sum("growth").alias("cluster_growth"),
    )
    # Materialize the summary so Spark can replicate it in a skew join to split a large cluster.
    return members.join(materialize(clusters), "cluster").drop("cluster", "growth")
