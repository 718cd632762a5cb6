"""A lookup join that handles data skew by salting hot keys."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from casewire.workspace.scratch import materialize_and_count

# A hot key holds more than 1 / _PARTS of the rows, so there are fewer than _PARTS hot keys.
_PARTS = 4096


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    min_rows_per_salt: int = 256,
    hashed: bool = False,
) -> DataFrame:
    """Run a skew-safe `df.join(lookup, key, how)`, regardless of the session configuration.

    Supports inner joins and all left join types. A lookup within the session's broadcast threshold
    is broadcast; materialize it first so that its size is known. Otherwise, rows with a hot key are
    hashed into salt buckets of a normal size, and the matching lookup rows are replicated for each
    salt. Detecting hot keys requires an extra scan of the `key` column of `df`. Null keys are
    salted like any other key, but never match.

    Set `hashed` to use a shuffle hash join with the lookup as the build side, which avoids sorting
    `df`. This suits wide rows and a narrow lookup.
    """

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return left.join(right.hint("shuffle_hash") if hashed else right, list(on), how)

    if _fits_broadcast(lookup):
        return df.join(lookup, key, how)
    hot_key_col, n_salts_col, salt_col = (
        f"_{stem}_{uuid4().hex[:8]}" for stem in ("key", "lanes", "salt")
    )
    rows_per_salt = max(df.count() // _PARTS + 1, min_rows_per_salt)
    salt_counts = (
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt))
        .toDF(hot_key_col, n_salts_col)
    )
    hot_keys, n_hot = materialize_and_count(salt_counts.where(col(n_salts_col) > 1))
    if not n_hot:
        return join(df, lookup, key)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            broadcast(hot_keys), col(key).eqNullSafe(col(hot_key_col)), "left"
        )
        return joined.withColumn(salt_col, salt).drop(hot_key_col, n_salts_col)

    # Map columns cannot be hashed. Including the partition id spreads duplicate rows across salts.
    hashable_cols = (f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype)
    n_salts = coalesce(n_salts_col, lit(1))
    salted = with_salt(
        df, pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated = with_salt(
        lookup, explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return join(salted, replicated, key, salt_col).drop(salt_col)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
