"""Encode texts with a byte-level BPE tokenizer from the `tokenizers` library.

Byte-level BPE encodes each word independently, and most words repeat. Texts are therefore split at
guaranteed pre-tokenizer boundaries, and only uncached words are passed to the library. The token
ids are identical to those from encoding the whole text.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from casewire.llm.arrays import (
    iter_bounded_slices,
    split_words,
    flatten_bytes,
    flatten_lists,
)

_SLICE_BYTES = 1 << 20
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """A tokenizer loaded once and broadcast, so executors need no local copy of its file.

    Special-token strings in the input are encoded as ordinary text. `dtype` is the narrowest
    little-endian unsigned type that holds every id, and `end_id` is appended to each document.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        max_token_id = max(end_id, *config["model"]["vocab"].values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (batch slice, flat token ids, offsets) inside a task. `text` must be non-null."""
        # Python workers keep broadcast values between tasks, so the word cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachedWordEncoder(
                worker_state["definition"], self.dtype
            )
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = worker_state["encoder"].encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
                yield batch[row_slice], ids_with_eos, offsets + np.arange(len(offsets))


class _CachedWordEncoder:
    """A `Tokenizer` wrapper with a bounded cache of encoded words."""

    def __init__(self, definition: str, dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = split_words(texts, _starts_word)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [word for word in unique_words if word not in self._known]
        new_entries = dict(zip(cache_misses, self._encode_each(cache_misses)))
        packed_ids = pa.array(
            [new_entries.get(w) or self._known[w] for w in unique_words],
            pa.large_binary(),
        )
        self._known.update(
            islice(new_entries.items(), _REMEMBERED_WORDS - len(self._known))
        )
        data, word_offsets = flatten_bytes(packed_ids.take(dict_encoded.indices))
        return (
            data.view(self._dtype),
            word_offsets[text_offsets] // self._dtype.itemsize,
        )

    def _encode_each(self, words: list[str]) -> list[bytes]:
        """Return packed ids per word. Encoding is lossless, so byte counts locate word boundaries."""
        chunks = [
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = flatten_lists(pa.array([e.ids for e in encodings], pa.list_(pa.int64())))[
            0
        ].to_numpy()
        _, word_offsets = flatten_bytes(pa.array(words, pa.string()))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, "right"
        )
        packed_ids = ids.astype(self._dtype).tobytes()
        byte_offsets = (token_offsets * self._dtype.itemsize).tolist()
        return [
            packed_ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


def _starts_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that the byte-level pre-tokenizer splits before in any context.

    A run of letters ends at any other ASCII character. The last whitespace before a visible
    character is split from its run: a space attaches to that character, and a newline is separate.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # 0xC2 and 0xE1 to 0xE3 are the UTF-8 lead bytes of non-ASCII whitespace characters.
    is_visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_last_space = (data[:-1] == ord(" ")) & is_visible[1:]
    is_last_newline = (data[:-1] == ord("\n")) & is_visible[1:]
    is_start = np.zeros(len(data), bool)
    is_start[1:] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    ) | is_last_newline
    is_start[:-1] |= is_last_space | is_last_newline
    return is_start
