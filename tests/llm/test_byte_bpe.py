"""Check that per-word encoding matches the tokenizers library's full-text encoding exactly."""

import random

import numpy as np
import pytest

from casewire.llm import byte_bpe
from casewire.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from casewire.llm.plans import load_training_tokenizer
from tests.support import make_arrow_table

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85    　",
    *[
        "  ",
        " ",
        " ",
        "\n",
        "'s",
        "'ll",
        "'",
        "a",
        "The",
        "é",
        "ß",
        "漢",
        "あ",
        "😀",
        "7",
        "42",
        ".",
    ],
    *["!?", "[", "`", "@", "́", "<|endoftext|>"],
]


@pytest.mark.parametrize("remembered_words", [50, 500_000])
def test_matches_reference_tokenizer_on_random_unicode_text(
    spark, library_ids, monkeypatch, remembered_words
):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_WORDS", remembered_words)
    monkeypatch.setattr(byte_bpe, "_SLICE_BYTES", 5000)
    rng = random.Random(remembered_words)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)]
    batches = make_arrow_table("text string", zip(texts)).to_batches(700)
    actual = [
        doc_tokens.tolist()
        for _, token_ids, offsets in load_training_tokenizer(spark).encode_batches(
            batches
        )
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == list(map(library_ids, texts))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
