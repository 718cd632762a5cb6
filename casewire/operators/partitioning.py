"""Repartitioning helpers that keep partition sizes stable as the input grows.

Spark sizes shuffle partitions by compressed bytes, which underestimates memory use when rows are
exploded later or repeat long strings. These helpers therefore set the partition count explicitly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

_TASK_ROWS = 250_000
_TASK_BYTES = 128 * 2**20
# Sort memory overhead per row and per field, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 48, 8
# Rows are counted per key hash bucket to detect skewed keys in constant memory.
_KEY_BUCKETS = 4096


def aggregate_and_partition_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `agg_func`, an aggregation within each key, and partition the result by key.

    `df` is counted eagerly to target `spark.casewire.task.rows` rows per task. Larger inputs are
    repartitioned before aggregation, because a task reading time-ordered data would hold a group
    for nearly every row. Skewed keys too large for one task are salted and partially aggregated
    first. Spark sizes the tasks that merge those partial results, so the other keys are read
    separately to bypass them. Input already partitioned by key, such as a bucketed table, is not
    shuffled.
    """
    if _is_partitioned_by(df, keys):
        return agg_func(df)
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get("spark.casewire.task.rows", str(_TASK_ROWS)))
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // rows_per_task + 1
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_task + n_rows / _KEY_BUCKETS
    ]
    if skewed_buckets:
        is_skewed = bucket.isin(skewed_buckets)
        unskewed_df = df.where(~is_skewed).repartition(n_partitions, *keys)
        salted_df = df.where(is_skewed).repartition(
            n_partitions, *keys, spark_partition_id()
        )
        return (
            agg_func(unskewed_df)
            .unionByName(agg_func(salted_df))
            .repartition(n_partitions, *keys)
        )
    if n_rows > rows_per_task:
        return agg_func(df.repartition(n_partitions, *keys))
    return agg_func(df).repartition(n_partitions, *keys)


def repartition_by_day(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Give each day tasks of its own, one for every `spark.casewire.task.bytes` of its rows.

    The days are measured now, uncompressed, so `rows` is read twice. The calendar bounds the list.
    """
    spark = df.sparkSession
    bytes_per_task = int(spark.conf.get("spark.casewire.task.bytes", str(_TASK_BYTES)))
    string_bytes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    row_bytes = sum(string_bytes, lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)))
    per_day = df.groupBy(col(date_col).alias("_day"))
    day_stats = per_day.agg(
        ceil(F.sum(row_bytes) / bytes_per_task).alias("_lanes")
    ).toArrow()
    partition_counts = day_stats["_lanes"].to_numpy()
    partition_ranges = spark.createDataFrame(
        day_stats.append_column(
            "_first", [partition_counts.cumsum() - partition_counts]
        )
    )
    # Include the partition id in the hash so that exact duplicates are also distributed.
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), "_lanes")
    return (
        df.join(
            broadcast(partition_ranges), col(date_col).eqNullSafe(col("_day")), "left"
        )
        .select(
            *df.columns, zeroifnull(col("_first") + salt).cast("int").alias("_task")
        )
        .repartitionById(max(1, int(partition_counts.sum())), "_task")
        .drop("_task")
    )


def _is_partitioned_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether Spark can group `df` by `keys` without a shuffle."""
    plan = df.groupBy(*keys).count()._jdf.queryExecution().executedPlan()
    return "Exchange " not in plan.toString()
