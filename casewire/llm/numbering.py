"""Assign consecutive row numbers within groups of any size, shuffling the rows only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    row_number,
    sqrt,
    xxhash64,
)

from casewire.llm.corpus import get_temp_column_name
from casewire.workspace.scratch import materialize


def add_group_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number per group, in an arbitrary but deterministic order.

    A group of n rows is hashed by `key_cols` into sqrt(n) buckets. Rows are numbered within their
    bucket and offset by the sizes of the preceding buckets, so no window partition exceeds about
    sqrt(n) rows. `df` is read three times and should be materialized. `group_col` must be non-null
    and have bounded cardinality, since one row per group is broadcast.
    """
    n_buckets_col, bucket_col, offset_col = (
        get_temp_column_name(df, stem) for stem in ("lanes", "lane", "shift")
    )
    n_buckets_df = materialize(
        df.groupBy(group_col).agg(ceil(sqrt(count("*"))).alias(n_buckets_col))
    )
    bucketed_df = df.join(broadcast(n_buckets_df), group_col).withColumn(
        bucket_col, pmod(xxhash64(*key_cols), col(n_buckets_col))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    bucket_sizes_df = bucketed_df.groupBy(group_col, bucket_col).count()
    offsets_df = bucket_sizes_df.select(
        group_col, bucket_col, (cumulative_count - col("count")).alias(offset_col)
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*key_cols))
        - 1
    )
    numbered_df = bucketed_df.join(offsets_df, [group_col, bucket_col]).withColumn(
        output_col, col(offset_col) + index_in_bucket
    )
    return numbered_df.drop(n_buckets_col, bucket_col, offset_col)
