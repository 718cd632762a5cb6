"""Near-duplicate detection using SimHash, with exact Hamming distances computed in tiles.

Fingerprints are deduplicated first, so exact duplicates add no cost. The distinct ones are sorted
by bit count and split into tiles. The Hamming distance between two fingerprints is at least the
difference of their bit counts, so only tiles whose bit count ranges are within the radius are
compared, pairwise, using XOR and popcount.

That alone would be quadratic. Large inputs are therefore first hashed into buckets of a fixed
target size, once per bit mask, such that any two fingerprints within the radius share a bucket.
"""

from collections.abc import Iterator
from itertools import combinations, count
from math import comb
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from casewire.llm.arrays import iter_bounded_slices, flatten_lists, list_array
from casewire.llm.corpus import (
    broadcast_if_small,
    doc_id,
    get_temp_column_name,
    text_or_empty,
    word_ngrams,
    words,
)
from casewire.operators.graph import connected_components
from casewire.operators.skew import salted_join
from casewire.workspace.scratch import materialize, materialize_and_count

_TILES_PER_BUCKET = 8
_HASHES_PER_SLICE = 1 << 16
_TILES_SCHEMA = "bucket bigint, low int, high int, prints array<bigint>"


def simhash(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the bitwise majority of each row's shingle `xxhash64`s.

    ASCII letters are lowercased, and repeated shingles count every time. A text with fewer than
    `shingle` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(hash_lists: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(hash_lists), np.int64)
        for row_slice in iter_bounded_slices(hash_lists, _HASHES_PER_SLICE):
            fingerprints[row_slice] = _majority_bits(hash_lists[row_slice])
        return pa.array(fingerprints)

    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    is_short = size("words").between(1, shingle - 1)
    single_shingle = array(concat_ws(" ", "words"))
    shingles = when(is_short, single_shingle).otherwise(
        word_ngrams(col("words"), shingle)
    )
    hashes = transform(shingles, lambda ngram: xxhash64(ngram))
    return docs.select("doc_id", words(lowercased).alias("words")).select(
        "doc_id", compute_fingerprints(hashes).alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`; see `group_fingerprints`."""
    return group_fingerprints(materialize(simhash(docs, shingle)), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest `doc_id` (nulls last).

    Ties are broken by text hash, and rows equal in both are interchangeable. Texts are shuffled
    only if the list of rows to drop is too large to broadcast.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        doc_id(),
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize(
        simhash(docs.select(row_key.alias("doc_id"), "text"), shingle)
    )
    key_col = get_temp_column_name(docs, "identity")
    is_canonical = (col("doc_id") == col("component_id")).alias("leads")
    key_counts = (
        group_fingerprints(fingerprints, radius)
        .groupBy(col("doc_id").alias(key_col), is_canonical)
        .count()
    )
    duplicate_keys = key_counts.where("count > 1 OR NOT leads")
    duplicate_keys, n_tied_keys = materialize_and_count(duplicate_keys, col("leads"))

    keyed_docs = docs.withColumn(key_col, row_key)
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    )
    if n_tied_keys:
        tied_docs = keyed_docs.join(duplicate_keys.where("leads"), key_col, "left_semi")
        deduplicated = deduplicated.unionByName(
            materialize(tied_docs).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def group_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = 1024
) -> DataFrame:
    """Add `component_id` to materialized rows of `doc_id` and a non-null `fingerprint`.

    It is the smallest `doc_id` reachable through edges of Hamming distance at most `radius`, and
    is null only if all ids in the component are null. `tile_size` does not affect the result.
    """
    min_doc_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    distinct, n_distinct = materialize_and_count(min_doc_ids)
    tiles = _build_tiles(
        _assign_buckets(distinct, n_distinct, radius, tile_size * _TILES_PER_BUCKET),
        tile_size,
    )
    components = connected_components(_build_edges(tiles, radius))
    members = materialize(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    lookup = salted_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, lookup, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def build_bucket_masks(n_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    When split into `radius + k` blocks, such fingerprints have at least `k` equal blocks. A larger
    `k` allows more buckets but needs more masks; the `k` with the fewest comparisons is chosen.
    """
    n_buckets = max(1, -(-n_fingerprints // bucket_size))

    def estimate_cost(k: int) -> float:
        return comb(radius + k, k) / min(n_buckets, 2 ** (64 * k / max(radius + k, 1)))

    n_equal_blocks = next(
        k for k in count() if estimate_cost(k + 1) >= estimate_cost(k)
    )
    n_blocks = radius + n_equal_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, n_equal_blocks)]


def _assign_buckets(
    distinct: DataFrame, n_fingerprints: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return one row per `fingerprint` and mask, with its `bucket` and bit count (`bits`)."""
    n_buckets = max(1, -(-n_fingerprints // bucket_size))
    masks = np.array(
        build_bucket_masks(n_fingerprints, radius, bucket_size), np.uint64
    ).view(np.int64)
    masked = [col("fingerprint").bitwiseAND(mask) for mask in masks.tolist()]
    bucket = col("pos").cast("bigint") * n_buckets + pmod(
        xxhash64("col"), lit(n_buckets)
    )
    return distinct.select("fingerprint", posexplode(array(*masked))).select(
        bucket.alias("bucket"), bit_count("fingerprint").alias("bits"), "fingerprint"
    )


def _build_tiles(bucketed: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket's sorted fingerprints into tiles with their `low` and `high` bit counts.

    Range partitioning spreads a skewed bucket over as many tasks as it needs.
    """

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch["bucket"].to_numpy()
            bit_counts = batch["bits"].to_numpy()
            pos_in_bucket = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            offsets = np.append(
                np.flatnonzero(pos_in_bucket % tile_size == 0), len(bucket)
            )
            first_idx = offsets[:-1]
            last_idx = offsets[1:] - 1
            fingerprints = list_array(batch["fingerprint"], offsets)
            columns = [
                bucket[first_idx],
                bit_counts[first_idx],
                bit_counts[last_idx],
                fingerprints,
            ]
            yield pa.record_batch(columns, ["bucket", "low", "high", "prints"])

    ordered = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )
    tiles = ordered.mapInArrow(split_into_tiles, _TILES_SCHEMA)
    return materialize(tiles.withColumn("tile", monotonically_increasing_id()))


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return same-bucket tile pairs (`one`, `other`) whose bit count ranges are within `radius`."""
    ranges = tiles.select("bucket", "tile", "low", "high")
    gap = greatest(col("a.low") - col("b.high"), col("b.low") - col("a.high"))
    return (
        ranges.alias("a")
        .join(ranges.alias("b"), "bucket")
        .where((col("a.tile") <= col("b.tile")) & (gap <= radius))
        .select(col("a.tile").alias("one"), col("b.tile").alias("other"))
    )


def _build_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius`."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = []
            for left_tile, right_tile in zip(*batch.columns):
                left = left_tile.values.to_numpy()
                right = right_tile.values.to_numpy()
                diff_bits = np.bitwise_xor.outer(left, right).view(np.uint64)
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
                forests.append(
                    _to_star_edges(
                        left[matches // len(right)], right[matches % len(right)]
                    )
                )
            yield pa.record_batch(
                list(_to_star_edges(*np.concatenate(forests, axis=1))), ["a", "b"]
            )

    # Each pair of tile ids expands to about a million comparisons, so partition by pair count.
    pairs, n_pairs = materialize_and_count(find_candidate_tile_pairs(tiles, radius))
    n_partitions = max(
        tiles.sparkSession.sparkContext.defaultParallelism, n_pairs // 1024
    )
    left, right = (
        tiles.select("tile", "prints").toDF(side, f"{side}s") for side in pairs.columns
    )
    joined = (
        pairs.join(left, "one").repartition(n_partitions, "other").join(right, "other")
    )
    return joined.select("ones", "others").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Replace the edges with one edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _majority_bits(hash_lists: pa.ListArray) -> np.ndarray:
    hashes, offsets = flatten_lists(hash_lists)
    sizes = np.diff(offsets)
    byte_planes = np.ascontiguousarray(
        hashes.to_numpy().view(np.uint8).reshape(-1, 8).T
    )
    votes = np.zeros((len(hash_lists), 8, 8), np.int64)
    for bit in range(8):
        is_set = (byte_planes >> bit) & 1
        votes[sizes > 0, :, bit] = np.add.reduceat(
            is_set, offsets[:-1][sizes > 0], 1, np.int32
        ).T
    has_majority = 2 * votes.reshape(-1, 64) > sizes[:, None]
    return np.packbits(has_majority, axis=1, bitorder="little").view(np.int64).ravel()
