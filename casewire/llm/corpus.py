"""Corpus readers and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents from `data_dir`: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for annotated documents: `doc_id`, `quality` and `toxic` (0, 1 or null)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def verdicts(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label_col` per labelled `doc_id`; conflicting labels resolve to true."""
    labelled = labels.select(
        "doc_id", (col(label_col).cast("int") == 1).alias(label_col)
    ).dropna()
    return labelled.groupBy("doc_id").agg(F.max(label_col).alias(label_col))


def broadcast_if_small(
    materialized_ids: DataFrame, max_rows: int = 1_000_000
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `max_rows` rows; larger ones shuffle.

    Spark's auto-broadcast threshold ignores the cost of shuffling full texts on the other side.
    """
    return (
        broadcast(materialized_ids)
        if materialized_ids.count() <= max_rows
        else materialized_ids
    )


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return space-joined word n-grams. `tokens` should be a plain column or a `let`-bound value."""
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - n + 1, lit(0)))
    return transform(
        start_tokens, lambda _, idx: concat_ws(" ", F.slice(tokens, idx + 1, n))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
