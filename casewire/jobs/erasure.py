"""Erase all stored data for chats that asked the bot to stop.

Erasure rewrites tables in place, which is not atomic with Parquet. Retained rows are therefore
staged first, and a rerun after an interruption restores them before doing anything else.
That rerun must finish before other jobs write to the store.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from casewire.analytics.audience import get_stopped_chats
from casewire.jobs.store import Store
from casewire.operators.compare import collect_distinct_days
from casewire.operators.skew import salted_join
from casewire.storage.tables import DatePartitionedTable, ParquetTable
from casewire.workspace.folders import Folder, TemporaryFolder
from casewire.workspace.scratch import materialize


def erase_stopped_chats(store: Store) -> None:
    """Delete the chats found by `get_stopped_chats` from the store's tables and their old versions.

    Tables and date partitions with no matching rows are not rewritten, so the job is idempotent.
    """
    # The update log identifies the stopped chats, so it must be processed last.
    tables = [
        store.outbox,
        store.digest_outbox,
        store.send_attempts,
        store.chat_messages,
    ]
    tables.append(store.update_log)
    staging_paths = {table: _recover_interrupted_rewrite(table) for table in tables}
    stopped_chats = materialize(get_stopped_chats(store.update_log.read()))

    registry = store.registry
    if not _filter_to_chats(registry.read(), stopped_chats).isEmpty():
        registry.replace(_exclude_chats(registry.read(), stopped_chats))
    for source_table, version_paths in [
        (registry, registry.superseded()),
        *staging_paths.items(),
    ]:
        for path in version_paths:
            _erase_from_old_version(
                ParquetTable(store.spark, path, source_table.schema.toDDL()),
                stopped_chats,
            )
    for table in tables:
        _erase_from_table(table, stopped_chats)


def _erase_from_table(table: ParquetTable, chats: DataFrame) -> None:
    df = table.read()
    if _filter_to_chats(df, chats).isEmpty():
        return
    days = (
        collect_distinct_days(_filter_to_chats(df, chats))
        if isinstance(table, DatePartitionedTable)
        else []
    )
    if days:
        df = table.read_days(days)
    staging = TemporaryFolder(
        table.spark, _get_staging_folder(table).uri, survives_a_stop=True
    )
    _exclude_chats(df, chats).write.mode("append").parquet(staging.uri)
    Folder(table.spark, f"{staging.uri}.begun").create()
    _write_staged_rows(table, staging.uri, days)
    staging.discard()


def _recover_interrupted_rewrite(table: ParquetTable) -> list[str]:
    """Complete interrupted rewrites from staged rows and return the leftover staging paths."""
    folder = _get_staging_folder(table)
    names = folder.child_names()
    staging_names = [name for name in names if "." not in name]
    for name in staging_names:
        if f"{name}.begun" in names and f"{name}.done" not in names:
            _write_staged_rows(table, f"{folder.uri}/{name}")
    return [f"{folder.uri}/{name}" for name in staging_names]


def _write_staged_rows(
    table: ParquetTable, staging_path: str, days: Collection[date] = ()
) -> None:
    """Write staged rows back. Partitions with none are cleared if in `days`, else next pass."""
    df = table.spark.read.schema(table.schema).parquet(staging_path)
    if isinstance(table, DatePartitionedTable):
        table.replace_days(df, days)
    else:
        table.overwrite(df)
    Folder(table.spark, f"{staging_path}.done").create()


def _erase_from_old_version(version: ParquetTable, chats: DataFrame) -> None:
    """Delete chats from an old version. It has no readers, so an interruption is harmless."""
    if not _filter_to_chats(version.read(), chats).isEmpty():
        version.overwrite(materialize(_exclude_chats(version.read(), chats)))


def _get_staging_folder(table: ParquetTable) -> Folder:
    return Folder(table.spark, f"{table.path}_erasures")


def _filter_to_chats(df: DataFrame, chats: DataFrame) -> DataFrame:
    return df.join(chats, "chat_id", "left_semi")


def _exclude_chats(df: DataFrame, chats: DataFrame) -> DataFrame:
    return salted_join(df, chats, "chat_id", "left_anti", hashed=True)
