"""Set operations on chat ids and fan-out of a report to its recipients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from casewire.operators.compare import where_present
from casewire.operators.skew import salted_join
from casewire.workspace.scratch import materialize


def flatten_ids(
    rows: DataFrame, columns: Sequence[str], key: str = "chat_id"
) -> DataFrame:
    """Unpivot `columns` into one column of 64-bit ids, dropping nulls and keeping duplicates."""
    ids = array(*(col(name).cast("bigint") for name in columns))
    return where_present(rows.select(explode(ids).alias(key)), key)


def distinct_ids(rows: DataFrame, key: str = "chat_id") -> DataFrame:
    """Return the distinct non-null ids."""
    return where_present(rows, key).select(key).distinct()


def distinct_first_seen(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each distinct key with the `order_by` columns of its first occurrence."""
    return (
        rows.groupBy(key)
        .agg(F.min(struct(*order_by)).alias("first"))
        .select(key, "first.*")
    )


def new_subscribers(
    incoming: DataFrame, registry: DataFrame, key: str = "chat_id"
) -> DataFrame:
    """Return the distinct ids in `incoming` that are not in the registry."""
    return distinct_ids(incoming, key).join(
        distinct_ids(registry, key), key, "left_anti"
    )


def mark_new(rows: DataFrame, known: DataFrame, key: str = "chat_id") -> DataFrame:
    """Add `is_new`, true if the row's id is not in `known`. Intended for data without key skew."""
    known = distinct_ids(known, key).withColumn("is_new", lit(False))
    return (
        rows.join(known, key, "left")
        .select(*rows.columns, "is_new")
        .fillna({"is_new": True})
    )


def mark_added(
    current: DataFrame, previous: DataFrame, key: str = "chat_id"
) -> DataFrame:
    """Add `is_new` like `mark_new`, using a salted join for registries skewed by nulls or one id."""
    added_ids = materialize(new_subscribers(current, previous, key)).withColumn(
        "is_new", lit(True)
    )
    return salted_join(current, added_ids, key, "left").fillna({"is_new": False})


def all_recipients(
    registry: DataFrame, new_ids: DataFrame, key: str = "chat_id"
) -> DataFrame:
    """Union registered and new ids, keeping duplicates, so new subscribers get this run's report."""
    return flatten_ids(registry, [key], key).unionByName(new_ids.select(key))


def fan_out(recipients: DataFrame, report: DataFrame) -> DataFrame:
    """Build one outbox row per distinct recipient from a single-row report.

    The report is used as a scalar subquery, so it is computed once and Spark raises an error if it
    has multiple rows. The text is added after the ids are deduplicated to keep it out of the shuffle.
    """
    message = report.select(struct("report_date", "text")).scalar()
    return (
        distinct_ids(recipients)
        .withColumn("message", message)
        .where("message IS NOT NULL")
        .select("message.report_date", "chat_id", "message.text")
    )
