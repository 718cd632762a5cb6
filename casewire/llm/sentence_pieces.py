"""SentencePiece encoding of a corpus using a relational lattice, and the matching decoder.

Texts are split into *words* at boundaries that no piece of the model can span, so words can be
encoded independently. Each distinct word in the corpus is segmented once (`lattice`), and the
documents, staged in blocks (`word_blocks`), are reassembled from the results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    make_valid_utf8,
    row_number,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from casewire.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    split_words,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
)
from casewire.llm.corpus import text_or_empty
from casewire.llm.lattice import segment_words
from casewire.llm.piece_model import PieceModel
from casewire.llm.word_blocks import WordSplitter, write_word_blocks, encode_block
from casewire.workspace.scratch import new_scratch_folder

_WORD_INDEX_DTYPE = np.dtype(">u4")
_IDS_PER_SLICE = 1 << 19
_WORDS_PER_TASK = 100_000


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    decoded_as: str | None = None,
    block_bytes: int = 64 << 20,
    max_word_len: int = 256,
) -> DataFrame:
    """Replace `text` with its token `ids`, matching the output of the `sentencepiece` library.

    Null and empty texts have no ids. `decoded_as` names an extra column holding `decode_pieces` of
    the ids, which is cheap here because the ids are not serialized to Python a second time.

    Lattice cost is quadratic in word length, so the rare words longer than `max_word_len`
    characters fall back to the library. Neither that limit nor `block_bytes` affects the result.
    With a unigram model, paths whose scores differ only by rounding may be ranked differently.
    """
    spark = docs.sparkSession
    folder = new_scratch_folder(spark, "blocks")
    replaced_cols = {"ids", decoded_as} - {None, "text"}
    texts = docs.drop(*replaced_cols).withColumn("text", text_or_empty())
    block_words = write_word_blocks(
        texts, folder, _create_word_splitter_factory(spark, model), block_bytes
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, block_words.count() // _WORDS_PER_TASK
    )
    block_words = block_words.where(col("word").isNotNull()).repartition(
        n_partitions, "word"
    )

    # Deduplicate with `row_number` instead of `distinct` so both join sides reuse one shuffle.
    row_num = row_number().over(Window.partitionBy("word").orderBy("block", "number"))
    segmented = segment_words(
        block_words.withColumn("nth", row_num).where("nth = 1"), model, max_word_len
    )
    packed = segmented.withColumn("ids", _pack_big_endian(col("ids"), model.id_dtype))
    # A single binary value takes far less shuffle space than an integer plus an array.
    entry = concat(
        _pack_big_endian(array("number"), _WORD_INDEX_DTYPE), coalesce("ids", lit(b""))
    )
    resolved = block_words.join(packed.hint("shuffle_hash"), "word", "left").select(
        "block",
        when(col("ids").isNull(), col("word")).alias("word"),
        entry.alias("entry"),
    )
    return _assemble_documents(
        resolved, model, folder, texts.drop("text").schema, decoded_as
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids to text; null is treated as empty, and an out-of-range id is an error.

    The result is the normalized text, with the model's space marker `▁` replaced by a space.
    Control ids produce no output, and invalid UTF-8 bytes decode to U+FFFD.
    """
    return _decode_utf8(arrow_udf(_create_decoder(model), "binary")(ids))


def _create_word_splitter_factory(
    spark: SparkSession, model: PieceModel
) -> Callable[[], WordSplitter]:
    model_bc = spark.sparkContext.broadcast(model.serialized)
    boundaries = model.word_borders().ravel()

    def is_word_start(data: np.ndarray) -> np.ndarray:
        return boundaries[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def create_splitter() -> WordSplitter:
        normalize = SentencePieceProcessor(model_proto=model_bc.value).normalize
        return lambda texts: split_words(
            pa.array(normalize(texts.to_pylist())), is_word_start
        )

    return create_splitter


def _assemble_documents(
    resolved: DataFrame,
    model: PieceModel,
    folder: str,
    base_schema: StructType,
    decoded_as: str | None,
) -> DataFrame:
    """Group the word entries by block and use them to encode each block's documents."""
    model_bc = resolved.sparkSession.sparkContext.broadcast(model.without_normalizer())
    unknown_id = model.unknown_id
    has_byte_fallback = model.first_byte_id is not None
    id_dtype = model.id_dtype
    decode = _create_decoder(model) if decoded_as else None

    def assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.Table.from_batches(batches)
        word_ids = _resolve_word_ids(
            words, id_dtype, SentencePieceProcessor(model_proto=model_bc.value)
        )
        for batch in encode_block(folder, words["block"][0].as_py(), word_ids):
            if not has_byte_fallback:
                collapsed_ids = _collapse_repeated_id(batch["ids"], unknown_id)
                batch = batch.set_column(batch.num_columns - 1, "ids", collapsed_ids)
            yield (
                batch.append_column(decoded_as, decode(batch["ids"]))
                if decoded_as
                else batch
            )

    blocks = resolved.groupBy("block")
    schema = StructType([*base_schema]).add("ids", ArrayType(IntegerType()))
    if not decoded_as:
        return blocks.applyInArrow(assemble_block, schema)
    assembled = blocks.applyInArrow(assemble_block, schema.add(decoded_as, "binary"))
    return assembled.withColumn(decoded_as, _decode_utf8(col(decoded_as)))


def _resolve_word_ids(
    words: pa.Table, dtype: np.dtype, processor: SentencePieceProcessor
) -> pa.ListArray:
    """Return a block's token ids by word index, encoding `word` where an `entry` has no ids."""
    entries = words["entry"].combine_chunks()
    index_bytes, _ = flatten_bytes(
        pc.binary_slice(entries, 0, _WORD_INDEX_DTYPE.itemsize)
    )
    id_bytes, offsets = flatten_bytes(
        pc.binary_replace_slice(entries, 0, _WORD_INDEX_DTYPE.itemsize, b"")
    )
    ids = list_array(id_bytes.view(dtype).astype(np.int32), offsets // dtype.itemsize)
    fallback_ids = pa.array(
        map(processor.encode, words["word"].drop_null().to_pylist()), ids.type
    )
    positions = np.arange(len(ids))
    positions[words["word"].is_valid().to_numpy()] = len(ids) + np.arange(
        len(fallback_ids)
    )
    return pa.concat_arrays([ids, fallback_ids]).take(
        positions[np.argsort(index_bytes.view(_WORD_INDEX_DTYPE))]
    )


def _collapse_repeated_id(id_lists: pa.ListArray, repeated_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of `repeated_id` within each list into one."""
    flat_ids, offsets = flatten_lists(id_lists)
    is_match = flat_ids.to_numpy() == repeated_id
    keep_mask = ~(is_match & np.roll(is_match, 1))
    keep_mask[offsets[offsets < len(keep_mask)]] = True
    return list_array(flat_ids.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets])


def _create_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = model.surfaces()
    has_surface = np.array([bool(surface) for surface in surfaces])
    # The second half of the lookup table holds each piece's form at the start of a text.
    initial_forms = (
        s[1:] if has_space else s
        for s, has_space in zip(surfaces, model.opens_with_space())
    )
    surface_lookup = pa.array([*surfaces, *initial_forms], pa.large_binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.binary())]
        for row_slice in iter_bounded_slices(id_lists, _IDS_PER_SLICE):
            flat_ids, offsets = flatten_lists(id_lists[row_slice])
            ids = flat_ids.to_numpy().astype(np.int64)
            visible_positions = np.append(np.flatnonzero(has_surface[ids]), len(ids))
            first_visible = visible_positions[
                np.searchsorted(visible_positions, offsets[:-1])
            ]
            ids[first_visible[first_visible < offsets[1:]]] += len(has_surface)
            data, piece_offsets = flatten_bytes(surface_lookup.take(ids))
            texts.append(to_binary_array(data, piece_offsets[offsets]))
        return pa.concat_arrays(texts)

    return decode


def _pack_big_endian(values: Column, dtype: np.dtype) -> Column:
    """Pack an array of non-negative integers into bytes as big-endian `dtype` values."""
    hex_values = transform(
        values, lambda value: lpad(F.hex(value), 2 * dtype.itemsize, "0")
    )
    return unhex(concat_ws("", hex_values))


def _decode_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))
