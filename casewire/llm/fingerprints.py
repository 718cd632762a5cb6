"""Document fingerprints that can be subtracted to identify changed paragraphs.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Its size
depends on the number of changes it can recover, not on the length of the text. A paragraph is a
line with surrounding whitespace trimmed; blank lines, duplicates and order are ignored. Null and
empty texts have no paragraphs and an all-zero fingerprint.

A *difference* is a struct with these fields:
* `decoded`: whether peeling recovered the full difference; if not, the next three fields are null.
* `removed` and `added`: the digests found only in the old or only in the new text, ascending.
* `likeness`: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
* `width`: the width of the tables that were peeled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

from casewire.llm import bloom_tables
from casewire.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
)
from casewire.llm.bloom_tables import CELL_DTYPE, N_ROWS, Keys
from casewire.llm.corpus import doc_id, text_or_empty

# 24 cells (384 bytes), usually enough to recover a dozen changed paragraphs.
DEFAULT_WIDTH = 8

_DIFFERENCE_SCHEMA = (
    "struct<decoded: boolean, removed: array<bigint>, added: array<bigint>,"
    " likeness: double, width: int>"
)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct `xxhash64` values of a text's paragraphs."""
    paragraphs = regexp_extract_all(text_or_empty(text), lit(r"\S(?:[^\n]*\S)?"), 0)
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(digests: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Build an IBLT from `paragraph_digests` output, serialized as 48 * `width` bytes."""

    @arrow_udf("binary")
    def build_fingerprints(digest_lists: pa.Array) -> pa.Array:
        cell_bytes = _build_bloom_tables(digest_lists, width).reshape(-1).view(np.uint8)
        return to_binary_array(
            cell_bytes,
            np.arange(len(digest_lists) + 1) * N_ROWS * width * CELL_DTYPE.itemsize,
        )

    return build_fingerprints(digests)


def fingerprint_difference(
    old: Column, new: Column, width: int = DEFAULT_WIDTH
) -> Column:
    """Compute the difference of two stored fingerprints, without needing the source texts.

    A null fingerprint is treated as that of an empty text. A width mismatch raises an error.
    """
    n_bytes = N_ROWS * width * CELL_DTYPE.itemsize

    def deserialize_tables(fingerprints: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(fingerprints.fill_null(bytes(n_bytes)))
        if np.any(np.diff(offsets) != n_bytes):
            raise ValueError(f"a fingerprint of width {width} has {n_bytes} bytes")
        return data.view(CELL_DTYPE).reshape(-1, N_ROWS, width)

    @arrow_udf(_DIFFERENCE_SCHEMA)
    def decode_difference(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        old_tables = deserialize_tables(old_fingerprints)
        keys, decoded = bloom_tables.peel(
            bloom_tables.subtract(old_tables, deserialize_tables(new_fingerprints))
        )
        old_sizes = old_tables["count"][:, 0].sum(axis=1)
        return _build_difference_array(
            keys, decoded, old_sizes, np.full(len(old_tables), width)
        )

    return decode_difference(old, new)


def full_difference(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Compute the fully decoded difference of two `paragraph_digests` arrays.

    Starts from their fingerprints and retries failed pairs at double the width until all decode.
    """

    @arrow_udf(_DIFFERENCE_SCHEMA)
    def decode_with_retries(old_digests: pa.Array, new_digests: pa.Array) -> pa.Array:
        widths = np.full(len(old_digests), width)
        pending, current_width, recovered_keys = np.arange(len(old_digests)), width, []
        while len(pending) or not recovered_keys:
            tables = (
                _build_bloom_tables(digests.take(pending), current_width)
                for digests in (old_digests, new_digests)
            )
            keys, decoded = bloom_tables.peel(bloom_tables.subtract(*tables))
            recovered_keys.append(keys._replace(table=pending[keys.table]))
            pending, current_width = pending[~decoded], 2 * current_width
            widths[pending] = current_width
        old_sizes = np.diff(flatten_lists(old_digests)[1])
        return _build_difference_array(
            Keys.joined(recovered_keys), np.ones(len(widths), bool), old_sizes, widths
        )

    return decode_with_retries(old, new)


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return each `doc_id` with its `full_difference` fields between two versions of a corpus.

    Only digests are shuffled. A document missing from one version is treated as empty there. Rows
    with a null `doc_id` cannot be joined and are dropped. Rows that share a `doc_id` are
    deduplicated by keeping the lexicographically greatest digest array.
    """

    def get_doc_digests(docs: DataFrame, output_col: str) -> DataFrame:
        digests_df = docs.select(
            doc_id(), paragraph_digests(col("text")).alias(output_col)
        )
        return (
            digests_df.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.max(output_col).alias(output_col))
        )

    joined_df = get_doc_digests(old_df, "old").join(
        get_doc_digests(new_df, "new"), "doc_id", "full"
    )
    difference = full_difference(col("old"), col("new"), width).alias("difference")
    return joined_df.select("doc_id", difference).select("doc_id", "difference.*")


def _build_bloom_tables(digest_lists: pa.ListArray, width: int) -> np.ndarray:
    digests, offsets = flatten_lists(digest_lists)
    return bloom_tables.build(digests.to_numpy(), offsets, width)


def _build_difference_array(
    keys: Keys, decoded: np.ndarray, old_sizes: np.ndarray, widths: np.ndarray
) -> pa.StructArray:
    keys = keys.where(np.lexsort((keys.key, keys.table)))
    removed = keys.where(keys.sign > 0)
    added = keys.where(keys.sign < 0)
    n_removed, n_added = (
        np.bincount(k.table, minlength=len(decoded)) for k in (removed, added)
    )
    union_sizes = old_sizes + n_added
    decoded_fields = {
        "removed": list_array(removed.key, sizes_to_offsets(n_removed)),
        "added": list_array(added.key, sizes_to_offsets(n_added)),
        "likeness": np.where(
            union_sizes > 0, (old_sizes - n_removed) / np.maximum(union_sizes, 1), 1.0
        ),
    }
    fields = {
        "decoded": pa.array(decoded),
        **{
            name: pc.if_else(decoded, values, None)
            for name, values in decoded_fields.items()
        },
        "width": pa.array(widths, pa.int32()),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())
