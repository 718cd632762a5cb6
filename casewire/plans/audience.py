"""Plans for update feed ingestion, subscriber registry maintenance and chat analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from casewire.analytics import audience
from casewire.jobs import erasure
from casewire.jobs import subscribers as jobs
from casewire.jobs.store import Store
from casewire.operators.ids import mark_added, mark_new
from casewire.sources.feed import audit_responses, extract_chat_ids
from casewire.sources.tables import read_table, read_tables
from casewire.storage.registry import DatabaseRegistry, embedded_database_url
from casewire.workspace.scratch import materialize


def update_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the poll responses into a table with one row per chat message."""
    store = Store.scratch(spark)
    jobs.ingest_feed(read_table(spark, data_dir, "poll_responses"), store)
    return store.chat_messages.read()


def poll_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll response and count entries from which no subscriber can be extracted."""
    return audit_responses(read_table(spark, data_dir, "poll_responses"))


def sync_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the chats that messaged the bot and return the updated registry."""
    responses, subscribers = read_tables(
        spark, data_dir, "poll_responses", "subscribers"
    )
    store = Store.scratch(spark)
    store.registry.replace(subscribers)
    jobs.sync_subscribers(responses, store)
    return mark_added(store.registry.read(), subscribers)


def sync_subscribers_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Register the chats in a database table and return the resulting row count per chat id.

    Creates a temporary table in the database at `url`. Defaults to a database embedded in the Spark
    process, which only works with a local session.
    """
    responses, subscribers = read_tables(
        spark, data_dir, "poll_responses", "subscribers"
    )
    with DatabaseRegistry.temporary(
        spark, url or embedded_database_url(spark)
    ) as registry:
        registry.append(subscribers)
        jobs.sync_subscribers(responses, Store.scratch(spark), registry)
        grouped = registry.read().where("chat_id IS NOT NULL").groupBy("chat_id")
        return materialize(
            mark_new(grouped.agg(count("*").alias("copies")), subscribers)
        )


def merge_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polled updates into the update log without creating duplicates."""
    responses, update_log = read_tables(spark, data_dir, "poll_responses", "update_log")
    store = Store.scratch(spark)
    store.update_log.append(update_log.distinct())
    jobs.merge_update_log(responses, store)
    merged = store.update_log.read().select("update_id", "kind", "chat_id", "text")
    return mark_new(merged, update_log, "update_id")


def prune_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune nulls, duplicates and chats that blocked the bot, and return each pruning decision."""
    store = Store.scratch(spark)
    store.registry.replace(read_table(spark, data_dir, "subscribers"))
    return jobs.prune_registry(read_table(spark, data_dir, "send_attempts"), store)


def readdress_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the registry so that migrated chats receive the report at their new id."""
    store = Store.scratch(spark)
    store.registry.replace(read_table(spark, data_dir, "subscribers"))
    jobs.readdress_registry(read_table(spark, data_dir, "update_log"), store)
    return store.registry.read()


def erase_stopped_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the chats that opted out and count the remaining rows per chat in each table."""
    store = Store.scratch(spark)
    store.registry.replace(read_table(spark, data_dir, "subscribers"))
    store.update_log.append(read_table(spark, data_dir, "update_log"))
    store.outbox.replace_days(read_table(spark, data_dir, "outbox"))
    store.send_attempts.replace_days(read_table(spark, data_dir, "send_attempts"))
    erasure.erase_stopped_chats(store)
    return audience.count_rows_per_chat(
        registry_rows=store.registry.read(),
        update_rows=store.update_log.read(),
        outbox_rows=store.outbox.read(),
        attempt_rows=store.send_attempts.read(),
    )


def chats_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chats in the feed in order of first appearance, flagging unregistered ones."""
    responses, subscribers = read_tables(
        spark, data_dir, "poll_responses", "subscribers"
    )
    return audience.get_first_seen_chats(extract_chat_ids(responses), subscribers)


def flatten_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every id in the registry or the update log with its occurrence count."""
    return audience.build_id_inventory(
        *read_tables(spark, data_dir, "subscribers", "update_log")
    )


def resolve_chat_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subscriber's current chat id after any number of migrations."""
    return audience.resolve_current_chat_ids(
        *read_tables(spark, data_dir, "subscribers", "update_log")
    )


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, new and cumulative chats, plus new chats that were never registered."""
    return audience.compute_daily_chat_growth(
        *read_tables(spark, data_dir, "update_log", "subscribers")
    )


def chat_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new chats that is still active in later weeks."""
    return audience.compute_cohort_retention(read_table(spark, data_dir, "update_log"))


def bot_command_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily usage of each bot command."""
    return audience.count_command_usage(read_table(spark, data_dir, "update_log"))


def blocked_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's history of reachable and blocked periods."""
    return audience.compute_blocked_periods(read_table(spark, data_dir, "update_log"))


def approx_active_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active chats."""
    return audience.estimate_active_chats(read_table(spark, data_dir, "update_log"))


def approx_frequent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the texts most frequently sent to the bot, using approximate counts."""
    return audience.find_frequent_requests(read_table(spark, data_dir, "update_log"))
