"""Size-balanced sharding using a fixed ring of virtual slots.

Each record is hashed to a slot, and a small versioned map assigns each slot to a shard. Rebalancing
updates the map, so only the records in reassigned slots have to be rewritten.

Records are hashed by text, which co-locates duplicates in one shard. A text whose duplicates would
skew the shards is listed in the map, and its records are hashed by `doc_id` instead.
"""

import heapq
import json
from bisect import bisect_right, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from casewire.llm.corpus import doc_id, text_or_empty
from casewire.llm.numbering import add_group_row_number
from casewire.workspace.folders import Folder
from casewire.workspace.scratch import materialize
from casewire.workspace.task_files import TaskFolder

_RECORD_HEADER_BYTES = 8
# Duplicates stay co-located unless their total size exceeds the mean shard size divided by this.
_GROUPS_PER_SHARD = 8


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, plus the hashes of skewed texts distributed by `doc_id`."""

    version: int
    n_shards: int
    shards: list[int]
    spread: list[int]

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots assigned to a different shard than in `previous`."""
        return [
            slot
            for slot, shard in enumerate(previous.shards)
            if self.shards[slot] != shard
        ]


class SlotMapStore:
    """Stores each version of a corpus's slot map as a JSON file. Unsafe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.child_names())
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def read(self, version: int) -> SlotMap:
        with TaskFolder(self._folder.uri).open(f"{version:06}.json") as stream:
            return SlotMap(**json.loads(stream.read()))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, slot_map: SlotMap) -> None:
        if slot_map.version in self.versions():
            raise FileExistsError(
                f"{self._folder.uri} already has version {slot_map.version}"
            )
        with TaskFolder(self._folder.uri).create(f"{slot_map.version:06}.json") as out:
            out.write(json.dumps(asdict(slot_map)).encode())


def build_shard_manifest(
    docs: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Update the slot map for `docs` and return each document's shard assignment.

    Returns `doc_id`, `size` (UTF-8 bytes plus 8; null text is empty), `text_crc32`, `virtual_slot`,
    `shard`, `position` (in the shard, gapless from 0) and `map_version`. Duplicates are separate
    records, and ties are broken by slot and shard number. Texts are read once and never shuffled.

    Slots move only while the largest and smallest shard differ by more than `tolerance` times the
    mean, and a version is added only if the map changes. `n_slots` applies to the first version.
    """
    records = materialize(
        docs.select(
            doc_id(),
            (octet_length(text_or_empty()).cast("bigint") + _RECORD_HEADER_BYTES).alias(
                "size"
            ),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            xxhash64(text_or_empty()).alias("text_hash"),
        )
    )
    slot_map = store.latest()
    prev_shards = slot_map.shards if slot_map else [None] * n_slots
    if not 0 < n_shards <= len(prev_shards):
        raise ValueError(f"{len(prev_shards)} slots cannot fill {n_shards} shards")
    skewed_hashes = _find_skewed_text_hashes(records, n_shards)
    with_slot = records.withColumn(
        "virtual_slot", _hash_to_slot(col("text_hash"), len(prev_shards), skewed_hashes)
    )
    bytes_by_slot = dict(with_slot.groupBy("virtual_slot").sum("size").collect())
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(len(prev_shards))]
    layout = (
        n_shards,
        rebalance_slots(slot_bytes, prev_shards, n_shards, tolerance),
        skewed_hashes,
    )
    if not slot_map or slot_map != SlotMap(slot_map.version, *layout):
        slot_map = SlotMap(slot_map.version + 1 if slot_map else 1, *layout)
        store.add(slot_map)

    assigned = with_slot.withColumn("shard", _lookup_shard(slot_map))
    numbered = add_group_row_number(
        assigned, "shard", ["doc_id", "text_hash"], "position"
    )
    columns = ("doc_id", "size", "text_crc32", "virtual_slot", "shard", "position")
    return numbered.select(*columns, lit(slot_map.version).alias("map_version"))


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot` and `shard` columns using `slot_map`, without a shuffle."""
    slot = _hash_to_slot(
        xxhash64(text_or_empty()), len(slot_map.shards), slot_map.spread
    )
    return docs.withColumn("virtual_slot", slot).withColumn(
        "shard", _lookup_shard(slot_map)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write Parquet partitions `shard=S/virtual_slot=V`, so moving a slot is a directory move."""
    assigned = assign_shards(docs, slot_map).hint("rebalance", "virtual_slot")
    assigned.write.partitionBy("shard", "virtual_slot").parquet(path)


def rebalance_slots(
    slot_bytes: Sequence[int],
    prev_shards: Sequence[int | None],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Assign every slot to a shard, making few changes to `prev_shards`.

    Slots without a valid shard go to the least loaded one, largest first. Slots then move from the
    most to the least loaded shard while the gap exceeds the tolerance and the move narrows it.
    """
    shards = [
        None if shard is None or shard >= n_shards else shard for shard in prev_shards
    ]
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        shards[slot] = shard
        loads[shard] += slot_bytes[slot]
        if slot_bytes[slot]:
            insort(shard_slots[shard], (slot_bytes[slot], slot))

    for slot, shard in enumerate(shards):
        if shard is not None or not slot_bytes[slot]:
            # Distribute unassigned empty slots round-robin so future records are balanced too.
            assign_slot(slot, slot % n_shards if shard is None else shard)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    unassigned_slots = [slot for slot, shard in enumerate(shards) if shard is None]
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_bytes[slot]):
        shard = load_heap[0][1]
        assign_slot(slot, shard)
        heapq.heapreplace(load_heap, (loads[shard], shard))

    mean = sum(loads) / n_shards
    while (gap := max(loads) - min(loads)) > tolerance * mean:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        bytes_to_move = min(loads[source] - mean, mean - loads[target])
        i = max(
            bisect_right(shard_slots[source], bytes_to_move, key=lambda entry: entry[0])
            - 1,
            0,
        )
        size, slot = shard_slots[source].pop(i)
        if size >= gap:
            break
        loads[source] -= size
        assign_slot(slot, target)
    return shards


def _find_skewed_text_hashes(records: DataFrame, n_shards: int) -> list[int]:
    """Return the hashes of duplicate groups too large to co-locate (fewer than eight per shard)."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("text_hash").agg(
        F.sum("size").alias("bytes"), count("*").alias("n")
    )
    is_skewed = (col("n") > 1) & (
        col("bytes") > total_bytes / (n_shards * _GROUPS_PER_SHARD)
    )
    return sorted(row.text_hash for row in groups.where(is_skewed).collect())


def _hash_to_slot(text_hash: Column, n_slots: int, skewed_hashes: list[int]) -> Column:
    key = when(text_hash.isin(skewed_hashes), xxhash64(doc_id())).otherwise(text_hash)
    return pmod(key, lit(n_slots)).cast("int")


def _lookup_shard(slot_map: SlotMap) -> Column:
    return from_json(lit(json.dumps(slot_map.shards)), "array<int>")[
        col("virtual_slot")
    ]
