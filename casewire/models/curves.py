"""Cluster areas by the shape of their epidemic curves, regardless of scale."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from casewire.analytics.areas import AREA_KEYS, compute_daily_growth
from casewire.functions.dates import week_start
from casewire.workspace.scratch import materialize


class CurveClusters(NamedTuple):
    """Cluster assignments and centroids returned by `cluster_curves`."""

    members: DataFrame  # combined_key, total_growth, cluster_no
    centres: DataFrame  # cluster_no, week_start, share


def cluster_curves(
    snapshots: DataFrame, n_clusters: int = 5, seed: int = 1
) -> CurveClusters:
    """Cluster areas with k-means, using each week's share of their positive growth as features."""
    areas = materialize(
        compute_daily_growth(snapshots)
        .where("growth > 0")
        .groupBy(*AREA_KEYS, week_start("report_date").alias("week"))
        .agg(F.sum("growth").alias("growth"))
        .groupBy(*AREA_KEYS)
        .agg(
            F.sum("growth").alias("total_growth"),
            map_from_entries(collect_list(struct("week", "growth"))).alias("by_week"),
        )
    )
    week_rows = areas.select(explode(map_keys("by_week"))).distinct().collect()
    weeks = lit(sorted(week for [week] in week_rows)).cast("array<date>")
    weekly_shares = transform(
        weeks,
        lambda week: zeroifnull(try_element_at("by_week", week)) / col("total_growth"),
    )
    curves = areas.withColumn("share", weekly_shares).withColumn(
        "features", array_to_vector("share")
    )
    if week_rows:
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_no"
        )
        curves = k_means.fit(curves).transform(curves)
    else:
        curves = curves.withColumn("cluster_no", lit(0))
    centroids = (
        curves.withColumn("week_start", weeks)
        .select("cluster_no", inline(arrays_zip("week_start", "share")))
        .groupBy("cluster_no", "week_start")
        .agg(avg("share").alias("share"))
    )
    return CurveClusters(
        curves.select(*AREA_KEYS, "total_growth", "cluster_no"), centroids
    )
