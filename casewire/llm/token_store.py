"""Store token ids in raw binary shards, with constant-time lookup by `doc_id`.

A store is a folder containing:
* `tokens/NNNNNN.bin`: raw little-endian token ids, sorted by ascending `doc_id` across files.
* `index/NNNNNN.mph`: one hash partition of the index, stored as a minimal perfect hash followed by
  one `ENTRY_DTYPE` record per slot. Keys are not stored; a 32-bit fingerprint rejects unknown keys
  with a false positive rate of one in four billion.
* `manifest.json`: the token dtype, index partition count and token count per shard. It is written
  last, so its presence marks the store as complete.

Files are named after their partition and committed by rename, so tasks are safe to retry.
"""

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, struct, xxhash64

from casewire.llm.arrays import mix_hash64, sizes_to_offsets
from casewire.llm.byte_bpe import ByteBpe
from casewire.llm.corpus import doc_id, text_or_empty
from casewire.llm.perfect_hash import PerfectHash
from casewire.workspace.folders import Folder
from casewire.workspace.scratch import materialize
from casewire.workspace.task_files import TaskFolder

ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)

_LOCATIONS_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
_RECORDS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_KEYS_PER_PART = 1 << 20
_IDS_PER_READ = 1 << 21
# The seed used by Spark's `xxhash64`.
_SPARK_SEED = 42


def write_token_files(docs: DataFrame, path: str, tokenizer: ByteBpe) -> DataFrame:
    """Write each document's token ids and separator to flat files in a new or empty folder.

    Writes one file per partition, preserving row order, so no shuffle is needed. Returns
    `doc_id`, `shard`, `offset` (in tokens) and `n_tokens` for each row.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.child_names():
        raise FileExistsError(f"{folder.uri} is not empty")
    folder.create()
    uri = folder.uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        n_written = 0
        with TaskFolder(uri).create(_shard_name(shard)) as out:
            for batch, ids, offsets in tokenizer.encode_batches(
                chain([first_batch], batches)
            ):
                out.write(ids)
                shards = np.full(len(batch), shard)
                yield _build_location_batch(
                    batch["doc_id"], shards, n_written + offsets[:-1], np.diff(offsets)
                )
                n_written += len(ids)

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return materialize(texts.mapInArrow(write_shard, _LOCATIONS_SCHEMA))


def write_token_store(
    docs: DataFrame, path: str, tokenizer: ByteBpe, n_shards: int | None = None
) -> "TokenStore":
    """Write the shards, index and manifest. Spark picks the shard count unless `n_shards` is set.

    All rows are written, sorted by `doc_id` with nulls first and ties broken by a hash of the text.
    A duplicate `doc_id` is indexed to its first record, and null ids are not indexed.
    """
    uri = Folder(docs.sparkSession, path).uri
    sort_keys = ("doc_id", xxhash64(text_or_empty()))
    partitioned = docs.select(doc_id(), "text").repartitionByRange(
        *filter(None, [n_shards]), *sort_keys
    )
    locations = write_token_files(
        partitioned.sortWithinPartitions(*sort_keys), f"{uri}/tokens", tokenizer
    )
    shard_stats = (
        locations.groupBy("shard").agg(F.sum("n_tokens"), count("doc_id")).collect()
    )
    token_counts = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
    n_parts = max(
        len(shard_stats),
        1 + sum(n_keys for _, _, n_keys in shard_stats) // _KEYS_PER_PART,
    )

    def write_index_partition(rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        entries = np.zeros(len(keys), ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = _compute_fingerprints(keys)
        for field in ("shard", "offset", "n_tokens"):
            entries[field][slots] = rows[field].to_numpy()
        with TaskFolder(uri).create(_index_file_name(rows["part"][0].as_py())) as out:
            out.write(perfect_hash.to_bytes() + entries.tobytes())
        return rows.select(["part"]).slice(0, 1)

    written_parts = (
        locations.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(struct("shard", "offset", "n_tokens")).alias("first"))
        .select("doc_id", "first.*", _index_partition(n_parts))
        .groupBy("part")
        .applyInArrow(write_index_partition, "part bigint")
    )
    manifest = {
        "dtype": tokenizer.dtype.str,
        "n_parts": n_parts,
        "empty_parts": sorted(
            {*range(n_parts)} - {row.part for row in written_parts.collect()}
        ),
        "shard_tokens": [
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        ],
    }
    with TaskFolder(uri).create("manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return TokenStore(uri)


class TokenStore:
    """Reader for a complete store at a fully qualified URI.

    `get` does not require Spark, so it can be called from a data loader.
    """

    def __init__(self, uri: str):
        self._files = TaskFolder(uri)
        with self._files.open("manifest.json") as manifest_file:
            manifest = json.loads(manifest_file.read())
        self.dtype = np.dtype(manifest["dtype"])
        self._n_parts = manifest["n_parts"]
        self._empty_parts = set(manifest["empty_parts"])
        self._shard_starts = sizes_to_offsets(manifest["shard_tokens"])
        self._hashes: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        Takes two small reads once the index partition's perfect hash is cached.
        """
        digest = xxhash.xxh64_digest(
            key.to_bytes(8, "little", signed=True), _SPARK_SEED
        )
        part = int.from_bytes(digest, "big", signed=True) % self._n_parts
        if part in self._empty_parts:
            return None
        keys = np.array([key], np.int64)
        with self._files.open(_index_file_name(part)) as index_file:
            if part not in self._hashes:
                self._hashes[part] = (PerfectHash.read(index_file), index_file.tell())
            perfect_hash, entries_offset = self._hashes[part]
            if (slot := perfect_hash.slots(keys)[0]) < 0:
                return None
            buffer = index_file.read_at(
                ENTRY_DTYPE.itemsize, entries_offset + slot * ENTRY_DTYPE.itemsize
            )
        fingerprint, *location = np.frombuffer(buffer, ENTRY_DTYPE)[0].tolist()
        return (
            self._read_ids(*location)
            if fingerprint == _compute_fingerprints(keys)[0]
            else None
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Fetch the record for each distinct `doc_id` in `keys` that exists in the store.

        Returns `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as little-endian
        unsigned 32-bit integers. Only keys and locations are shuffled, and nearby records are
        fetched in a single read.
        """
        lookup_keys = (
            keys.select(doc_id())
            .dropna()
            .distinct()
            .select("doc_id", _index_partition(self._n_parts))
        )
        locations = (
            lookup_keys.where(~col("part").isin(self._empty_parts))
            .groupBy("part")
            .applyInArrow(lambda rows: self._locate(rows), _LOCATIONS_SCHEMA)
            .withColumn("stretch", floor(col("offset") / _IDS_PER_READ))
        )
        # Set the partition count explicitly: location rows are much smaller than the data they
        # point to, so Spark must not size these tasks by shuffle volume.
        partitioned = locations.repartition(len(self._shard_starts), "shard", "stretch")
        read_groups = partitioned.groupBy("shard", "stretch")
        return read_groups.applyInArrow(lambda rows: self._fetch(rows), _RECORDS_SCHEMA)

    def _locate(self, rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        with self._files.open(_index_file_name(rows["part"][0].as_py())) as index_file:
            slots = PerfectHash.read(index_file).slots(keys)
            entries = np.frombuffer(index_file.read(), ENTRY_DTYPE)[slots]
        is_match = (slots >= 0) & (
            entries["fingerprint"] == _compute_fingerprints(keys)
        )
        matches = entries[is_match]
        return pa.table(
            _build_location_batch(
                keys[is_match], matches["shard"], matches["offset"], matches["n_tokens"]
            )
        )

    def _fetch(self, rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        offsets = rows["offset"].to_numpy()
        starts = offsets - offsets.min()
        ends = starts + rows["n_tokens"].to_numpy()
        ids = self._read_ids(shard, offsets.min(), ends.max()).astype("<u4")
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "start": self._shard_starts[shard] + offsets,
                "n_tokens": rows["n_tokens"],
                "ids": [ids[start:end].tobytes() for start, end in zip(starts, ends)],
            }
        )

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = self.dtype.itemsize
        with self._files.open(f"tokens/{_shard_name(shard)}") as shard_file:
            buffer = shard_file.read_at(n_tokens * itemsize, offset * itemsize)
        return np.frombuffer(buffer, self.dtype, n_tokens)


def _build_location_batch(
    doc_ids: pa.Array | np.ndarray,
    shards: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        shards.astype(np.int32),
        offsets.astype(np.int64),
        lengths.astype(np.int64),
    ]
    return pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens"])


def _index_partition(n_parts: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_parts)).alias("part")


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix_hash64(keys, 0).astype(np.uint32)


def _shard_name(shard: int) -> str:
    return f"{shard:06}.bin"


def _index_file_name(part: int) -> str:
    return f"index/{part:06}.mph"
