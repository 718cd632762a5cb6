"""Tables with atomic batch commits, so an interrupted job never exposes a partial write.

Plain Parquet cannot be updated in place. Each batch is written to its own numbered folder and
becomes visible only once Spark writes its `_SUCCESS` marker. Earlier folders are never modified.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from casewire.storage.tables import conform_to_schema, read_parquet
from casewire.workspace.folders import Folder


class _BatchRange(NamedTuple):
    """The inclusive range of batch ids stored in one folder."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:010}-{self.last:010}"


class Journal:
    """A table with atomic appends and overwrites.

    Compaction is tiered: every `fan_in` batches are rewritten through `merge` into one folder,
    every `fan_in` of those into another, and so on. This keeps read and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._merge = merge
        self._fan_in = fan_in

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state before batch `before`. Empty if never written."""
        return self._load(self._live(before))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append the next batch, or replay the latest one, and return its rows as stored."""
        next_batch_id = self.next_batch()
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id - 1:
            raise ValueError(
                f"{self.path} is past batch {batch_id}; was its checkpoint replaced?"
            )
        self._write(rows, _BatchRange(batch_id, batch_id))
        self._compact(before=batch_id)
        return self._load([_BatchRange(batch_id, batch_id)])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        self._write(rows, _BatchRange(0, self.next_batch()))

    def next_batch(self) -> int:
        return max((span.last + 1 for span in self._live()), default=0)

    def superseded(self) -> list[str]:
        """List the folders that are no longer read. Cleanup is left to the storage owner."""
        active = self._live()
        return sorted(
            self._location(span)
            for span in set(self._spans()).difference(active)
            if any(
                outer.first <= span.first and span.last <= outer.last
                for outer in active
            )
        )

    def _compact(self, before: int) -> None:
        """Compact batches when due, except the latest, which may be replayed on the prior state."""
        tier_size = 1
        while before and before % (tier_size * self._fan_in) == 0:
            tier_size *= self._fan_in
        spans = [
            span for span in self._live(before) if span.first >= before - tier_size
        ]
        if len(spans) > 1:
            self._write(
                self._merge(self._load(spans)),
                _BatchRange(spans[0].first, spans[-1].last),
            )

    def _spans(self) -> list[_BatchRange]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name) for name in self._folder.child_names()
        )
        return [_BatchRange(int(match[1]), int(match[2])) for match in matches if match]

    def _live(self, before: int | None = None) -> list[_BatchRange]:
        """Return the committed ranges in order, skipping superseded ones without opening them."""
        active: list[_BatchRange] = []
        for span in sorted(self._spans(), key=lambda span: (span.first, -span.last)):
            past_cutoff = before is not None and span.last >= before
            superseded = active and span.first <= active[-1].last
            if (
                not past_cutoff
                and not superseded
                and self._folder.holds(f"{span.name}/_SUCCESS")
            ):
                active.append(span)
        return active

    def _location(self, span: _BatchRange) -> str:
        return f"{self.path}/{span.name}"

    def _load(self, spans: Sequence[_BatchRange]) -> DataFrame:
        return read_parquet(
            self.spark, self.schema, [self._location(span) for span in spans]
        )

    def _write(self, rows: DataFrame, span: _BatchRange) -> None:
        writer = conform_to_schema(rows, self.schema).write.mode("overwrite")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._location(span))


class UpsertTable:
    """A merge-on-read table: batches store only changed rows; reads return the latest per key.

    Compacted batches are clustered by key. With a date as the leading key, reads of recent days
    can skip the files of other days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 16,
    ):
        versioned_schema = f"{schema}, _batch bigint, _deleted boolean"
        self.journal = Journal(spark, path, versioned_schema, self._merge, fan_in)
        self.columns = self.journal.schema.names[:-2]
        self.keys = list(keys)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, or the state before batch `before`.

        `narrow` filters the stored versions before the shuffle. If it keeps a version of a key, it
        must keep all later versions too, as any filter on key columns does.
        """
        return self._visible(self._newest(narrow(self.journal.read(before))))

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, delete: Column | None = None
    ) -> DataFrame:
        """Upsert one row per changed key, or delete the key where `delete` is true.

        Returns the upserted rows. Streams pass their batch id so that a replayed batch overwrites
        its earlier attempt.
        """
        batch_id = self.journal.next_batch() if batch_id is None else batch_id
        meta = {
            "_batch": lit(batch_id),
            "_deleted": lit(False) if delete is None else delete,
        }
        return self._visible(self.journal.append(rows.withColumns(meta), batch_id))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in df.columns if name not in self.keys)
        return df.groupBy(*self.keys).agg(
            *(max_by(c, "_batch").alias(c) for c in value_columns)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where("NOT _deleted").select(*self.columns)

    def _merge(self, df: DataFrame) -> DataFrame:
        return in_key_order(self._newest(df), self.keys)


def in_key_order(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `keys` so each file covers a narrow range, for data skipping."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
