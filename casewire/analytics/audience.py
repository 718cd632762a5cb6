"""Bot audience analytics: chat activity, command usage and retention.

The feed can redeliver updates as exact duplicates. Each function selects only the columns it needs
before deduplicating, so message text is rarely shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    max_by,
    substr,
    trim,
    when,
)

from casewire.functions.dates import week_start
from casewire.functions.text import bot_command
from casewire.operators.compare import where_present
from casewire.operators.graph import resolve_chains
from casewire.operators.ids import (
    distinct_first_seen,
    distinct_ids,
    flatten_ids,
    mark_new,
)
from casewire.operators.ordered import number_rows, state_periods
from casewire.operators.sketches import frequent_values, trailing_distinct

ARRIVAL_ORDER = ("polled_at", "poll_id", "pos")
COUNTRY_COMMAND = "/country "


def chat_messages(update_log: DataFrame) -> DataFrame:
    """Return message updates with non-null `chat_id` and `sent_at`, including duplicates."""
    return where_present(update_log, "chat_id", "sent_at").where("kind = 'message'")


def get_first_seen_chats(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return distinct chats numbered by first appearance, flagging those not yet registered."""
    first_seen = distinct_first_seen(messages, "chat_id", ARRIVAL_ORDER)
    numbered = number_rows(
        mark_new(first_seen, registry), ARRIVAL_ORDER, name="arrival_no"
    )
    return numbered.select("chat_id", "poll_id", "pos", "arrival_no", "is_new")


def build_id_inventory(registry: DataFrame, update_log: DataFrame) -> DataFrame:
    """Count each id's occurrences in the id columns of the registry and the update log."""
    registry_ids = flatten_ids(registry, ["chat_id"]).withColumn(
        "in_registry", lit(True)
    )
    log_ids = flatten_ids(update_log, ["chat_id", "sender_id", "migrate_to_chat_id"])
    return (
        registry_ids.union(log_ids.withColumn("in_registry", lit(False)))
        .groupBy("chat_id")
        .agg(
            count_if("in_registry").alias("registry_cells"),
            count_if(~col("in_registry")).alias("log_cells"),
        )
    )


def compute_daily_chat_growth(update_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Count messages and active, new, new unregistered and cumulative chats per day."""
    is_first_day = col("activity_date") == F.min("activity_date").over(
        Window.partitionBy("chat_id")
    )
    daily_counts = (
        chat_messages(update_log)
        .select("update_id", "chat_id", _activity_date())
        .distinct()
        .groupBy("chat_id", "activity_date")
        .count()
        .withColumn("first_day", is_first_day)
        .transform(mark_new, registry)
        .groupBy("activity_date")
        .agg(
            F.sum("count").alias("messages"),
            count("*").alias("active_chats"),
            count_if("first_day").alias("new_chats"),
            count_if(col("first_day") & col("is_new")).alias("unregistered_chats"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("activity_date")
    return daily_counts.withColumn(
        "total_chats", F.sum("new_chats").over(cumulative_window)
    )


def compute_cohort_retention(update_log: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of chats grouped by the week of their first message."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("bigint")
    return (
        chat_messages(update_log)
        .select("chat_id", week_start(_activity_date()).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("chat_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_chats"))
        # Every chat is active in its cohort's first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_chats").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_chats") / col("cohort_size"))
    )


def count_command_usage(update_log: DataFrame) -> DataFrame:
    """Count uses and distinct chats per day and command."""
    return (
        chat_messages(update_log)
        .where(col("text").startswith("/"))
        .select(
            "update_id",
            "chat_id",
            _activity_date(),
            bot_command(col("text")).alias("command"),
        )
        .where("command IS NOT NULL")
        .distinct()
        .groupBy("activity_date", "command")
        .agg(count("*").alias("uses"), count_distinct("chat_id").alias("chats"))
    )


def get_stopped_chats(update_log: DataFrame) -> DataFrame:
    """Return chats whose latest `/start` or `/stop` command, by `update_id`, is `/stop`."""
    command = bot_command(col("text"))
    return (
        chat_messages(update_log)
        .where(col("text").startswith("/") & command.isin("start", "stop"))
        .groupBy("chat_id")
        .agg(max_by(command == "stop", "update_id").alias("stopped"))
        .where("stopped")
        .select("chat_id")
    )


def count_rows_per_chat(**tables: DataFrame) -> DataFrame:
    """Count rows for every chat in any of the tables, with one count column per table."""
    tagged = (
        df.select("chat_id", lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return (
        where_present(reduce(DataFrame.union, tagged), "chat_id")
        .groupBy("chat_id")
        .agg(*counts)
    )


def estimate_active_chats(update_log: DataFrame) -> DataFrame:
    """Estimate distinct active chats over trailing 1-, 7- and 28-day windows."""
    activity = chat_messages(update_log).select("chat_id", _activity_date())
    window_days = {"chats_1d": 1, "chats_7d": 7, "chats_28d": 28}
    return trailing_distinct(activity, "activity_date", "chat_id", window_days)


def find_frequent_requests(
    update_log: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find texts that make up at least `min_share` of text messages, with estimated `uses`."""
    texts = update_log.where("kind = 'message' AND text IS NOT NULL").select(
        "update_id", "text"
    )
    return frequent_values(texts.distinct(), "text", min_share, "uses")


def compute_blocked_periods(update_log: DataFrame) -> DataFrame:
    """Return the alternating periods in which each chat was reachable or had blocked the bot."""
    status_events = (
        where_present(update_log, "chat_id", "sent_at")
        .where(
            "kind = 'my_chat_member' AND member_status IN ('member', 'kicked', 'left')"
        )
        .selectExpr(
            "chat_id", "sent_at", "update_id", "member_status <> 'member' AS blocked"
        )
        .distinct()
    )
    return state_periods(status_events, ["chat_id"], "blocked", "sent_at", "update_id")


def resolve_current_chat_ids(registry: DataFrame, update_log: DataFrame) -> DataFrame:
    """Resolve each subscriber's current chat id after all migrations; null if they form a cycle."""
    migrations = (
        where_present(update_log, "chat_id", "migrate_to_chat_id")
        .groupBy(col("chat_id").alias("node"))
        .agg(max_by("migrate_to_chat_id", "update_id").alias("target"))
    )
    is_migrated = col("node").isNotNull()
    return (
        distinct_ids(registry)
        .join(resolve_chains(migrations), col("chat_id") == col("node"), "left")
        .select(
            "chat_id",
            when(is_migrated, col("target"))
            .otherwise(col("chat_id"))
            .alias("current_chat_id"),
            when(is_migrated, col("hops")).otherwise(0).alias("hops"),
        )
    )


def get_latest_requested_countries(update_log: DataFrame) -> DataFrame:
    """Return the most recently requested `country` for each chat."""
    country = trim(substr("text", lit(len(COUNTRY_COMMAND) + 1)))
    return (
        update_log.where(
            (col("kind") == "message") & col("text").startswith(COUNTRY_COMMAND)
        )
        .groupBy("chat_id")
        .agg(max_by(country, "update_id").alias("country"))
    )


def _activity_date() -> Column:
    return col("sent_at").cast("date").alias("activity_date")
