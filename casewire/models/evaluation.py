"""Metrics for evaluating models on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, xxhash64

from casewire.operators.ordered import number_rows


def absolute_errors(
    predictions: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return one row comparing the total absolute error of a model and its baseline."""
    errors = (
        F.sum(F.abs(col(column).cast("double") - col(actual_col))).alias(name)
        for name, column in (
            ("model_error", predicted_col),
            ("baseline_error", baseline_col),
        )
    )
    return (
        predictions.where(col(actual_col).isNotNull())
        .agg(count("*").alias("test_rows"), *errors)
        .withColumn("error_ratio", try_divide("model_error", "baseline_error"))
    )


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the class counts and the exact ROC AUC.

    Uses the Mann-Whitney U statistic. Tied scores get their average rank, so ties count as half.
    """
    n_positive = col("positives")
    n_negative = col("negatives")
    u_statistic = col("ranks") - n_positive * ((n_positive - 1) / 2)
    return (
        number_rows(
            predictions.select(score_col, label_col, xxhash64("*").alias("tie")),
            [score_col, "tie"],
        )
        .groupBy(score_col)
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
            (count_if(label_col) * avg("position")).alias("ranks"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "ranks")))
        .select(
            n_positive,
            n_negative,
            try_divide(try_divide(u_statistic, n_positive), n_negative).alias("auc"),
        )
    )
