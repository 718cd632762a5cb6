"""Shared streaming infrastructure: checkpoints, result tables and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewire.jobs.store import Store
from casewire.operators.compare import (
    collect_distinct_days,
    filter_new_rows,
    select_days,
)
from casewire.storage.journal import Journal, UpsertTable, in_key_order
from casewire.workspace.scratch import materialize, scratch_scope

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream(ABC):
    """A streaming job that keeps its checkpoint and tables under `streams/<name>` in a store.

    For streams that read tables, `inputs` maps each table name to its required columns, in the
    order in which `start` takes the sources.
    """

    name: str
    inputs: Mapping[str, Sequence[str]]

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self.folder = store.path(f"streams/{self.name}")

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, with `every` as the trigger interval, e.g. "1 minute".

        Without `every`, the query processes all available input and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
        )
        # State partitions are fixed at the first start and never coalesced. The core count is
        # constant in local mode, but a cluster may scale out, so it keeps the session's setting.
        sc = self.spark.sparkContext
        defaults = dict(_ROCKSDB_STATE_STORE_CONF)
        if sc.master.startswith("local"):
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _temporary_conf_defaults(self.spark, defaults):
            return writer.start()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return source_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and store one micro-batch. The same batch is replayed after an interruption."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current stored result."""

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)


class UpsertStream(Stream):
    """A stream that upserts its results into a keyed table.

    Each micro-batch reads the table state from before that batch and writes under its own batch id,
    so replays are idempotent regardless of where the earlier attempt failed.
    """

    schema: str
    keys: Sequence[str]

    def __init__(self, store: Store):
        super().__init__(store)
        self.result = UpsertTable(
            self.spark, f"{self.folder}/result", self.schema, self.keys
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.result.read()

    def stored_for(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Look up earlier batches' rows for the keys in the already materialized `updates_df`."""

        def filter_to_updated_keys(versions_df: DataFrame) -> DataFrame:
            if "report_date" in self.keys:
                versions_df = select_days(
                    versions_df, collect_distinct_days(updates_df)
                )
            return versions_df.join(
                updates_df.select(*self.keys), list(self.keys), "left_semi"
            )

        return self.result.read(batch_id, filter_to_updated_keys)


class DeduplicationState:
    """The distinct rows a stream has seen, used to detect redelivered rows.

    Streaming `dropDuplicates` would shuffle all duplicates of a row to one task and keep every id
    in state. This deduplicates before the shuffle, and each batch looks up only its own dates.
    """

    def __init__(self, stream: Stream, schema: str, key: str, day: str):
        merge = partial(in_key_order, keys=[day, key])
        self._journal = Journal(stream.spark, f"{stream.folder}/seen", schema, merge)
        self._key = key
        self._day = day

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, list[date]]:
        """Record rows not seen in earlier batches and return them with the batch's dates."""
        distinct_df = materialize(
            batch_df.select(*self._journal.schema.names).distinct()
        )
        days = collect_distinct_days(distinct_df, self._day)
        new_df = filter_new_rows(distinct_df, self.before(batch_id, days), [self._key])
        return self._journal.append(new_df, batch_id), days

    def before(self, batch_id: int, days: Sequence[date]) -> DataFrame:
        """Return the rows for `days` that were recorded before `batch_id`."""
        return select_days(self._journal.read(before=batch_id), days, self._day)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` to unset session configs while a query starts; the query keeps a copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
