"""Stage documents in scratch storage so that their distinct words can be processed separately.

Joining per-word results to every occurrence would shuffle the corpus several times, with heavy skew
on frequent words. Instead, documents are grouped into *blocks*, each dictionary-encoded against its
own vocabulary. Only the vocabularies are shuffled, so each word has at most one row per block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark.sql import DataFrame

from casewire.llm.arrays import (
    iter_bounded_slices,
    flatten_lists,
    list_array,
    sizes_to_offsets,
)
from casewire.workspace.scratch import materialize
from casewire.workspace.task_files import TaskFolder

# Splits texts into a flat array of words and the offsets of each text in that array.
WordSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_SLICE_BYTES = 1 << 20
_ROWS_PER_READ = 512


def write_word_blocks(
    texts: DataFrame,
    folder: str,
    splitter_factory: Callable[[], WordSplitter],
    block_bytes: int,
) -> DataFrame:
    """Write the rows in blocks and return `block`, `number` and `word` for each vocabulary entry.

    `texts` must have a non-null `text` column and no `ids` column. Each task attempt generates new
    block ids, so blocks from failed attempts are never referenced.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = splitter_factory()
        for block in _iter_blocks(batches, block_bytes):
            block_id = uuid4().int % 2**62
            words = _write_block(block, splitter, folder, block_id)
            yield pa.record_batch(
                {"block": [block_id], "words": list_array(words, [0, len(words)])}
            )

    vocabularies = materialize(
        texts.mapInArrow(write_partition, "block bigint, words array<string>"), "zstd"
    )
    return vocabularies.selectExpr("block", "posexplode(words) AS (number, word)")


def encode_block(
    folder: str, block_id: int, word_token_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    """Yield a block's rows with word indices expanded to token ids. Runs inside a task.

    The last column, `ids`, holds the concatenated `word_token_ids` of each row's words.
    """
    with TaskFolder(folder).open(f"{block_id}.parquet") as block_file:
        for batch in parquet.ParquetFile(block_file).iter_batches(
            _ROWS_PER_READ, use_threads=False
        ):
            word_indices, word_offsets = flatten_lists(batch["ids"])
            token_ids, token_offsets = flatten_lists(word_token_ids.take(word_indices))
            token_lists = list_array(token_ids, token_offsets[word_offsets])
            yield batch.set_column(batch.num_columns - 1, "ids", token_lists)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group small batch slices into blocks of about `block_bytes`, without buffering."""

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch["text"], min(block_bytes, _SLICE_BYTES)
            ):
                yield bytes_read // block_bytes, batch[row_slice]
                bytes_read += batch[row_slice].nbytes

    return (
        (batch for _, batch in block)
        for _, block in groupby(iter_indexed_slices(), itemgetter(0))
    )


def _write_block(
    block: Iterable[pa.RecordBatch], splitter: WordSplitter, folder: str, block_id: int
) -> pa.Array:
    """Write a block with `text` replaced by word indices, and return its vocabulary."""
    passthrough_batches = []
    encoded_chunks = []
    offsets = []
    for batch in block:
        words, word_offsets = splitter(batch["text"])
        # Copy the other columns so that the buffer they share with `text` can be freed.
        passthrough_batches.append(pa.concat_batches([batch.drop_columns("text")]))
        encoded_chunks.append(words.dictionary_encode())
        offsets.append(word_offsets)
    vocabulary, word_indices = _dictionary_encode_by_frequency(encoded_chunks)
    table = pa.Table.from_batches(
        pa.record_batch([*batch.columns, index_lists], [*batch.column_names, "ids"])
        for batch, index_lists in zip(
            passthrough_batches, map(list_array, word_indices, offsets)
        )
    )
    with TaskFolder(folder).create(f"{block_id}.parquet") as out:
        # Most indices are small, so with byte stream splitting they compress to about 12 bits each.
        encodings = {"ids.list.element": "BYTE_STREAM_SPLIT"}
        parquet.write_table(
            table,
            out,
            compression="zstd",
            use_dictionary=False,
            column_encoding=encodings,
        )
    return vocabulary


def _dictionary_encode_by_frequency(
    chunks: list[pa.DictionaryArray],
) -> tuple[pa.Array, Iterator[np.ndarray]]:
    """Return the merged vocabulary, most frequent word first, and each chunk's indices into it.

    The empty string is always included so that joins do not drop a block of only empty texts.
    """
    combined = pa.chunked_array(
        [*(chunk.dictionary for chunk in chunks), [""]]
    ).combine_chunks()
    encoded = combined.dictionary_encode()
    chunk_counts = [
        np.bincount(chunk.indices.to_numpy(), minlength=len(chunk.dictionary))
        for chunk in chunks
    ]
    counts = np.bincount(
        encoded.indices.to_numpy(), np.concatenate([*chunk_counts, [0]])
    )
    # Break frequency ties alphabetically for better compression.
    sort_keys = pa.table({"rarity": -counts, "word": encoded.dictionary})
    order = pc.sort_indices(
        sort_keys, [("rarity", "ascending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
    offsets = sizes_to_offsets([len(chunk.dictionary) for chunk in chunks])
    word_indices = (
        ranks[offset:][chunk.indices.to_numpy()]
        for offset, chunk in zip(offsets, chunks)
    )
    return encoded.dictionary.take(order), word_indices
