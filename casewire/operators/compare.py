"""Filter, aggregate and compare dated snapshots."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from casewire.errors import MissingColumnError, MissingDayError
from casewire.functions.dates import get_report_days
from casewire.functions.numbers import percent, sum_or_zero


def collect_distinct_days(rows: DataFrame, date_col: str = "report_date") -> list[date]:
    """Collect the sorted distinct dates. The date range, not the row count, bounds the result."""
    return sorted(day for [day] in rows.select(date_col).distinct().collect())


def select_days(
    rows: DataFrame, days: Iterable[date], date_col: str = "report_date"
) -> DataFrame:
    """Filter to the given days, allowing partition pruning on date-partitioned tables."""
    return rows.where(col(date_col).isin(sorted(days)))


def require_days(rows: DataFrame, days: Sequence[date]) -> None:
    """Raise `MissingDayError` if any of the given days has no rows."""
    missing = sorted(
        set(days).difference(collect_distinct_days(select_days(rows, days)))
    )
    if missing:
        raise MissingDayError(f"no snapshot rows for {' and '.join(map(str, missing))}")


def select_report_days(rows: DataFrame, run_date: date) -> DataFrame:
    """Filter to the two report days compared for `run_date`."""
    return select_days(rows, get_report_days(run_date))


def where_present(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any is missing, since `DataFrame.drop` would hide schema drift."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise MissingColumnError(f"cannot drop absent columns: {', '.join(missing)}")
    return rows.drop(*columns)


def rename_select(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in mapping order."""
    return rows.select(*(col(old).alias(new) for old, new in column_mapping.items()))


def sum_by_key(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures per key, dropping rows with a null key and treating null measures as 0."""
    sums = (sum_or_zero(name).alias(name) for name in measures)
    return where_present(rows, *keys).groupBy(*keys).agg(*sums)


def ratio_percent(
    rows: DataFrame,
    part: str = "deaths",
    whole: str = "confirmed",
    name: str = "case_fatality_ratio",
) -> DataFrame:
    """Add a percentage column. Apply after aggregating: a ratio of sums is not a mean of ratios."""
    return rows.withColumn(name, percent(part, whole))


def join_snapshots(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "inner",
) -> DataFrame:
    """Join two tables with one row per key, adding suffixes to shared non-key columns."""
    shared_cols = (set(current.columns) & set(previous.columns)) - set(keys)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for df, suffix in zip((current, previous), suffixes)
    )
    return left.join(right, list(keys), how)


def metric_deltas(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add `<measure>_add`, current (`_x`) minus previous (`_y`). Downward revisions stay negative."""
    return rows.withColumns(
        {f"{m}_add": col(f"{m}_x") - col(f"{m}_y") for m in measures}
    )


def ratio_change(rows: DataFrame, ratio: str = "case_fatality_ratio") -> DataFrame:
    """Add `<ratio>_change` in percentage points; null if either day has no ratio."""
    return rows.withColumn(f"{ratio}_change", col(f"{ratio}_x") - col(f"{ratio}_y"))


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose key is not in the much larger `existing` table.

    A plain anti join would shuffle all of `existing`, since only its right side can be broadcast.
    Semi-joining `existing` to the incoming keys first lets Spark broadcast them when they are few.
    """
    matched_keys = (
        existing.select(*keys)
        .join(incoming.select(*keys), list(keys), "left_semi")
        .distinct()
    )
    return incoming.join(matched_keys, list(keys), "left_anti")


def diff_tables(
    new: DataFrame,
    old: DataFrame,
    keys: Sequence[str],
    labels: tuple[str, str, str] = ("insert", "delete", "update"),
) -> DataFrame:
    """Return the rows that differ between two table versions, suffixed `_x` (new) and `_y` (old).

    `labels` holds the `change_type` values for inserted, deleted and updated rows, in that order.
    """
    value_cols = [name for name in new.columns if name not in keys]
    new, old = (df.withColumn("_present", lit(True)) for df in (new, old))
    after, before = (
        struct(*(col(c + suffix).alias(c) for c in value_cols))
        for suffix in ("_x", "_y")
    )
    change_type = (
        when(col("_present_y").isNull(), labels[0])
        .when(col("_present_x").isNull(), labels[1])
        .when(~after.eqNullSafe(before), labels[2])
    )
    return (
        join_snapshots(new, old, keys, how="full")
        .withColumn("change_type", change_type)
        .where("change_type IS NOT NULL")
        .drop("_present_x", "_present_y")
    )
