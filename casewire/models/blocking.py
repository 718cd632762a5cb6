"""Predict the risk that a reachable subscriber will block the bot.

Training examples use point-in-time features for each chat at earlier as-of times, labelled by
whether the chat blocked the bot between that time and the cutoff. Scoring uses the same features,
computed as of the cutoff.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from casewire.analytics.delivery import BLOCKED, DELIVERED, has_status
from casewire.functions.dates import seconds_between
from casewire.functions.text import bot_command
from casewire.models.evaluation import area_under_roc
from casewire.workspace.scratch import materialize

# `age` is always measured in days before the cutoff.
_FEATURES = (
    "log1p(messages)",
    "stops / (messages + 1)",
    "log1p(last_message_age - days_back)",
    "exp((days_back - last_stop_age) / 10)",
    "last_stop_age = last_message_age",
    "removed_age < coalesce(added_age, removed_age + 1)",
    "in_private",
    "faults / attempts",
)


def predict_blocking_risk(
    attempts: DataFrame,
    update_log: DataFrame,
    cutoff: datetime,
    training_days_back: Sequence[int] = (3, 6),
) -> DataFrame:
    """Return `risk` and `blocked_later` for each chat with a delivery and no block before `cutoff`.

    Rows at or after the cutoff are used only to compute `blocked_later`.
    """
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    age = seconds_between(col("sent_at"), cutoff_ts).cast("double") / 86_400
    days_back = explode(lit([0, *training_days_back]))
    prior_attempts, prior_updates = (
        df.where(col("sent_at") < cutoff_ts).withColumn("age", age)
        for df in (attempts, update_log)
    )
    features = (
        expr(f"coalesce(CAST({feature} AS double), 0)") for feature in _FEATURES
    )
    chats = materialize(
        _label_reachable_chats(prior_attempts, days_back)
        .join(
            _build_activity_features(prior_updates, days_back),
            ["chat_id", "days_back"],
            "left",
        )
        .select("chat_id", "days_back", "label", array(*features).alias("features"))
    ).withColumn("features", array_to_vector("features"))

    blocked_attempts = attempts.where(
        has_status(BLOCKED) & (col("sent_at") >= cutoff_ts)
    )
    outcomes = blocked_attempts.select(
        "chat_id", lit(True).alias("blocked_later")
    ).distinct()
    return (
        _fit_and_score(chats.where("days_back > 0"), chats.where("days_back = 0"))
        .join(outcomes, "chat_id", "left")
        .fillna({"blocked_later": False})
    )


def evaluate_blocking_risk(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of `risk` against the observed `blocked_later` outcome."""
    return area_under_roc(predictions, "risk", "blocked_later")


def _label_reachable_chats(attempts: DataFrame, days_back: Column) -> DataFrame:
    """Return chats with a delivery and no block by each as-of time, labelled 1 if blocked later."""
    is_observed = col("age") > col("days_back")
    return (
        attempts.select("attempt_id", "chat_id", "http_status", "age")
        .distinct()
        .withColumn("days_back", days_back)
        .groupBy("chat_id", "days_back")
        .agg(
            count_if(is_observed).alias("attempts"),
            count_if(is_observed & has_status(DELIVERED)).alias("deliveries"),
            F.max(when(has_status(BLOCKED), col("age"))).alias("refusal_age"),
        )
        .where("deliveries > 0 AND coalesce(refusal_age, 0) <= days_back")
        .selectExpr(
            "*",
            "attempts - deliveries AS faults",
            "double(refusal_age IS NOT NULL) AS label",
        )
    )


def _build_activity_features(updates: DataFrame, days_back: Column) -> DataFrame:
    """Aggregate each chat's activity before each as-of time."""
    is_message = col("kind") == "message"
    event_flags = {
        "message": is_message,
        "stop": is_message & (bot_command(col("text")) == "stop"),
        "removed": col("member_status").isin("kicked", "left"),
        "added": col("member_status") == "member",
        "private": col("chat_type") == "private",
    }

    def get_last_event_age(event: str) -> Column:
        return F.min(when(col(event), col("age")))

    return (
        updates.withColumns(event_flags)
        .select("update_id", "chat_id", "age", *event_flags)
        .distinct()
        .withColumn("days_back", days_back)
        .where("age > days_back")
        .groupBy("chat_id", "days_back")
        .agg(
            count_if("message").alias("messages"),
            count_if("stop").alias("stops"),
            get_last_event_age("message").alias("last_message_age"),
            get_last_event_age("stop").alias("last_stop_age"),
            get_last_event_age("removed").alias("removed_age"),
            get_last_event_age("added").alias("added_age"),
            bool_or("private").alias("in_private"),
        )
    )


def _fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on `train_df` and score `scoring_df`.

    Falls back to the base rate for every chat unless the training data contains both classes.
    """
    [base_rate] = train_df.agg(coalesce(avg("label"), lit(0.0))).first()
    if base_rate in (0.0, 1.0):
        return scoring_df.select("chat_id", lit(base_rate).alias("risk"))
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
    return model.transform(scoring_df).select(
        "chat_id", vector_to_array("probability")[1].alias("risk")
    )
