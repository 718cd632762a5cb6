"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

# Partial sketches are first merged into this many buckets, so no single task receives them all.
_MERGE_BUCKETS = 256


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact count and one column per requested approximate quantile for each group.

    Every estimate is an actual value from the group, with a rank error of at most `rank_error`.
    """
    estimates = percentile_approx(
        value_col, list(probabilities.values()), math.ceil(2 / rank_error)
    )
    return (
        df.groupBy(*group_cols)
        .agg(count(value_col).alias(count_col), estimates.alias("estimates"))
        .select(
            *group_cols,
            count_col,
            *(col("estimates")[i].alias(n) for i, n in enumerate(probabilities)),
        )
    )


def trailing_distinct(
    df: DataFrame,
    date_col: str,
    value_col: str,
    windows: Mapping[str, int],
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate distinct counts over trailing calendar-day windows for each date in the input.

    The input is scanned once to build daily HyperLogLog sketches, which are merged per window.
    At 14 bits of precision, the standard error is below one percent.
    """
    day_offsets = sequence(lit(0), lit(max(windows.values()) - 1))
    sketches = {
        name: when(col("age") < days, col("sketch")) for name, days in windows.items()
    }
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketches[n])).alias(n) for n in windows
    )
    return (
        df.groupBy(date_col)
        .agg(hll_sketch_agg(value_col, precision_bits).alias("sketch"))
        .withColumn("age", explode(day_offsets))
        .groupBy(date_add(date_col, "age").alias(date_col))
        .agg(F.min("age").alias("youngest"), *estimates)
        .where("youngest = 0")
        .drop("youngest")
    )


def frequent_values(
    df: DataFrame, value_col: str, support: float, count_col: str
) -> DataFrame:
    """Find all non-null values with relative frequency at least `support`, and none below half that.

    The count error is less than `support / 4` of all rows, so the threshold is `0.75 * support`.
    A sketch that tracks `m` values has a frequency error below `3.5 / m`.
    """
    max_tracked = math.ceil(14 / support)
    top_k = math.ceil(2 / support)
    return (
        df.where(col(value_col).isNotNull())
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            count("*").alias("size"),
            expr(f"approx_top_k_accumulate(`{value_col}`, {max_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so empty input yields no group; Spark fails to combine zero sketches.
        .groupBy(lit(True))
        .agg(
            F.sum("size").alias("all_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .selectExpr("all_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(col("count") >= 0.75 * support * col("all_rows"))
        .select(col("item").alias(value_col), col("count").alias(count_col))
    )
