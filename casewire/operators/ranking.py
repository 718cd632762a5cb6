"""Rank rows, select the top k and render them as a text table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    concat,
    concat_ws,
    desc_nulls_last,
    lit,
    sort_array,
    struct,
)

# Sort keys for ranking countries, in priority order. Recoveries take precedence over deaths.
GROWTH_MEASURES = ("confirmed_add", "recovered_add", "deaths_add", "active_add")


def growth_order(
    measures: Sequence[str] = GROWTH_MEASURES, tiebreak_col: str = "country_region"
) -> list[Column]:
    """Return a descending sort order, breaking ties by name in code point order for determinism."""
    return [*(desc_nulls_last(name) for name in measures), asc(tiebreak_col)]


def sort_by_growth(
    df: DataFrame,
    measures: Sequence[str] = GROWTH_MEASURES,
    tiebreak_col: str = "country_region",
) -> DataFrame:
    """Sort all rows by `growth_order`."""
    return df.orderBy(*growth_order(measures, tiebreak_col))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 10) -> DataFrame:
    """Return the top `k` rows. Each task keeps only its local top `k`, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def add_position(
    df: DataFrame, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the zero-based row number within each group.

    Each group is processed by one task, so use this for small groups, such as the result of `top_k`
    or one day's countries. Use `ordered.number_rows` for groups of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number.cast("bigint") - 1)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their zero-based `position`.

    Filtering on the unmodified row number lets Spark limit each group to `k` rows before the
    shuffle, so groups can be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("position", row_number).where(col("position") <= k)
    return top_rows.withColumn("position", col("position").cast("bigint") - 1)


def assemble_table_text(
    lines: DataFrame, header: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Build `body` per group: the header, then each `line` by `position`, all newline-terminated.

    Each group is collected into a single string, so limit it to its top `k` rows first.
    """
    sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
    body = concat(concat_ws("\n", lit(header), sorted_lines), lit("\n"))
    return lines.groupBy(*keys).agg(body.alias("body"))
