"""Streaming plans that replay input in out-of-order batches, restarting after each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casewire.jobs.store import Store
from casewire.operators.ids import mark_added
from casewire.sources.feed import stream_updates
from casewire.sources.replay import (
    write_random_batches,
    restore_responses,
    restore_snapshot_files,
)
from casewire.sources.snapshot_files import stream_text
from casewire.sources.tables import read_table, stream_table
from casewire.streaming import cases, chats
from casewire.streaming.base import Stream
from casewire.workspace.folders import Folder


def stream_sync_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each new chat exactly once from a continuous feed of poll responses."""
    subscribers = read_table(spark, data_dir, "subscribers")
    store = Store.scratch(spark)
    store.registry.replace(subscribers)
    landing_folder = _create_landing_folder(store, "feed")
    batches = restore_responses(
        read_table(spark, data_dir, "poll_responses"), batches=2
    )
    responses = stream_updates(spark, landing_folder, bundled=True)
    registered = _land_and_run(
        chats.SubscriberStream(store), [responses], {landing_folder: batches}
    )
    return mark_added(registered, subscribers)


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land and update the country totals."""
    store = Store.scratch(spark)
    landing_folder = _create_landing_folder(store, "snapshot_files")
    batches = restore_snapshot_files(
        read_table(spark, data_dir, "snapshot_lines"), batches=2
    )
    stream = cases.CountryTotalsStream(store, landing_folder)
    return _land_and_run(
        stream, [stream_text(spark, landing_folder)], {landing_folder: batches}
    )


def stream_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's top ten, updating it when late rows arrive."""
    return _replay(cases.LeaderboardStream(Store.scratch(spark)), data_dir)


def stream_area_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each area's daily growth as soon as both days have arrived, in either order."""
    return _replay(cases.AreaGrowthStream(Store.scratch(spark)), data_dir)


def stream_incidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert when an area's cases per 100,000 inhabitants first reach each threshold."""
    stream = cases.IncidenceAlertStream(
        Store.scratch(spark), read_table(spark, data_dir, "areas")
    )
    return _replay(stream, data_dir)


def stream_update_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming updates per hour and kind, ignoring redelivered ones."""
    return _replay(chats.TrafficStream(Store.scratch(spark)), data_dir)


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each chat's messages into sessions using a 30-minute inactivity gap."""
    return _replay(chats.SessionStream(Store.scratch(spark)), data_dir)


def stream_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match queued messages with send attempts and update each message's delivery status."""
    return _replay(chats.DeliveryStatusStream(Store.scratch(spark)), data_dir)


def _replay(stream: Stream, data_dir: str) -> DataFrame:
    """Replay all rows of the stream's input tables, copying only the columns it reads."""
    sources, batches_by_folder = [], {}
    for table, columns in stream.inputs.items():
        landing_folder = _create_landing_folder(stream.store, table)
        sources.append(
            stream_table(stream.spark, landing_folder, table).select(*columns)
        )
        archived_rows = read_table(stream.spark, data_dir, table).select(*columns)
        batches_by_folder[landing_folder] = write_random_batches(archived_rows)
    return _land_and_run(stream, sources, batches_by_folder)


def _create_landing_folder(store: Store, name: str) -> str:
    folder = Folder(store.spark, store.path(f"landing/{name}"))
    folder.create()
    return folder.uri


def _land_and_run(
    stream: Stream,
    sources: Sequence[DataFrame],
    batches_by_folder: dict[str, list[str]],
) -> DataFrame:
    """Move one batch into each landing folder and run the stream, repeating for all batches."""
    for batch_index, batches in enumerate(
        zip(*batches_by_folder.values(), strict=True)
    ):
        for landing_folder, batch in zip(batches_by_folder, batches):
            Folder(stream.spark, batch).move_to(f"{landing_folder}/{batch_index}")
        stream.start(*sources).awaitTermination()
    return stream.read()
