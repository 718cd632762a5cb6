"""Order-dependent operators for groups too large for one task.

A window processes each group in one task, which becomes a straggler if a chat or date holds a third
of all rows. These operators range-partition by group and sort order instead, splitting large groups
into consecutive, evenly sized *slices*. Each slice is processed independently, then adjusted using
one-row summaries of its neighbours. The `keys` columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from casewire.workspace.scratch import materialize

_SLICE, _ROW = "_slice", "_row"


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ascending by `order_by`."""
    sliced = _slice(df, keys, order_by)
    preceding_count = coalesce(
        F.sum("_size").over(_preceding_slices_window(keys)), lit(0)
    )
    offsets = (
        sliced.groupBy(*keys, _SLICE)
        .agg(count("*").alias("_size"), F.min(_ROW).alias("_first"))
        .select(*keys, _SLICE, (preceding_count - col("_first")).alias("_shift"))
    )
    with_offsets = sliced.join(materialize(offsets), [*keys, _SLICE])
    return with_offsets.select(*df.columns, (col(_ROW) + col("_shift")).alias(name))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    name: str = "match",
) -> DataFrame:
    """Join each left row to the latest right row in its group at or before `time_col`.

    The match is added as the struct `name`, or null if there is none. Ties resolve to the largest
    `tiebreak_col`. Both sides are unioned and forward-filled, which avoids a many-to-many join.
    """
    payload = struct(*(column for column in right.columns if column not in keys)).alias(
        name
    )
    right_events = right.select(
        *keys, time_col, col(tiebreak_col).alias("_tie"), payload
    )
    # The hash lets left rows with the same timestamp be split across partitions.
    left_events = left.withColumns(
        {"_is_left": lit(True), "_hash": xxhash64(*left.columns)}
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True).fillna(
        {"_is_left": False}
    )
    filled = _with_preceding(
        _slice(events, keys, [time_col, "_is_left", "_tie", "_hash"]), keys, name
    )
    return filled.where("_is_left").select(*left.columns, col("_preceding").alias(name))


def state_periods(
    df: DataFrame, keys: Sequence[str], state_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Collapse consecutive observations of a non-null state into validity periods (SCD Type 2).

    Returns the keys, a one-based `period_no`, the state, `valid_from` and `valid_to`, which is null
    for the current period.
    """
    sliced = _slice(
        df.select(*keys, state_col, time_col, tiebreak_col),
        keys,
        [time_col, tiebreak_col],
    )
    changes = _with_preceding(sliced, keys, state_col).where(
        ~col(state_col).eqNullSafe(col("_preceding"))
    )
    slice_summaries = (
        changes.groupBy(*keys, _SLICE)
        .agg(count("*").alias("_size"), F.min(time_col).alias("_first"))
        .select(
            *keys,
            _SLICE,
            F.sum("_size").over(_preceding_slices_window(keys)).alias("_before"),
            lead("_first")
            .over(Window.partitionBy(*keys).orderBy(_SLICE))
            .alias("_next"),
        )
        # Only a partition's first and last groups can span partitions, so each keeps at most two rows.
        .where("_before IS NOT NULL OR _next IS NOT NULL")
    )
    slice_window = _within_slice_window(keys)
    return changes.join(broadcast(slice_summaries), [*keys, _SLICE], "left").select(
        *keys,
        (coalesce("_before", lit(0)) + row_number().over(slice_window)).alias(
            "period_no"
        ),
        state_col,
        col(time_col).alias("valid_from"),
        coalesce(lead(time_col).over(slice_window), "_next").alias("valid_to"),
    )


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add a slice id and a row id that follows the sort order and is consecutive within a slice.

    Range boundaries are sampled, so the result is materialized: every later read must see the same
    boundaries, even after executor loss.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {_SLICE: spark_partition_id(), _ROW: monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def _with_preceding(
    sliced: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `_preceding`, the last non-null `value_col` among the group's earlier rows."""
    carryover = (
        sliced.groupBy(*keys, _SLICE)
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), col(_ROW))).alias(
                "_last"
            )
        )
        .select(
            *keys,
            _SLICE,
            last("_last", True).over(_preceding_slices_window(keys)).alias("_handed"),
        )
        # Only a partition's first group can start in an earlier one, so each keeps at most one row.
        .where("_handed IS NOT NULL")
    )
    preceding_window = _within_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced.join(broadcast(carryover), [*keys, _SLICE], "left")
        .withColumn(
            "_preceding",
            coalesce(last(value_col, True).over(preceding_window), "_handed"),
        )
        .drop("_handed")
    )


def _within_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(_ROW)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
