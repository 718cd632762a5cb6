"""Test the relational encoder and the decoder against the sentencepiece library."""

import random

import pytest
from pyspark.sql.functions import size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from casewire.llm import plans
from casewire.llm.byte_bpe import resolve_tokenizer_path
from casewire.llm.piece_model import PieceModel
from casewire.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, read_sample_rows
from tests.support import evaluate, sort_records, physical_plan, rows


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def generate_adversarial_texts(processor, seed, count):
    """Generate concatenated pieces and small-alphabet strings to maximize competing merges."""
    rng = random.Random(seed)
    alphabets = ["ab", "ing ", "  x", "-=", "*/ ", "eéß\n𠀀😀", "0. ", "othen"]
    decoded = (
        processor.decode(rng.choices(range(259, 32_000), k=4)) for _ in range(count)
    )
    char_runs = (
        rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)) for _ in range(count)
    )
    return [*(text.replace(" ", "") for text in decoded), *map("".join, char_runs)]


def test_bpe_ids_match_sentencepiece(spark, model, library, many_partitions):
    padded = [" " * n + "a" for n in range(40)]
    records = [
        *EDGE_CASE_ROWS,
        *enumerate(generate_adversarial_texts(library, 1, 2500) + padded, 100),
    ]
    docs = make_corpus(spark, records, clashing=True)
    encoded = encode_pieces(docs, model, block_bytes=50_000)
    assert set(encoded.columns) == set(docs.columns) - {"text"}
    expected = sort_records(
        (doc_id, library.encode(text or ""), "own") for doc_id, text in records
    )
    assert rows(encoded, "doc_id", "ids", "word") == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_sentencepiece(
    spark, tmp_path, model, library, byte_fallback
):
    # Reuse the vocabulary with synthetic scores that are exact in float32, so sums are not rounded.
    proto = ModelProto.FromString(model.serialized)
    rng = random.Random(2)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(2048, 12_288) / 1024
    if not byte_fallback:
        del proto.pieces[3:259]
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    unigram = PieceModel(str(tmp_path / "unigram.model"))
    texts = generate_adversarial_texts(library, 2, 300)
    expected = SentencePieceProcessor(model_proto=unigram.serialized).encode(texts)
    encoded = encode_pieces(make_corpus(spark, list(enumerate(texts))), unigram)
    assert rows(encoded, "doc_id", "ids") == list(enumerate(expected))


def test_decoding_matches_sentencepiece(spark, model, library):
    rng = random.Random(3)
    id_lists = [
        rng.choices(range(259, 32_000), k=rng.randint(0, 9)) for _ in range(300)
    ]
    id_lists += [library.encode(text or "") for _, text in EDGE_CASE_ROWS]
    id_lists += [[1, 272, 272, 2], [0, 272], [1], [3 + 0xFF, 272]]
    actual = evaluate(
        spark, lambda ids: decode_pieces(ids, model), [*id_lists, None], "array<int>"
    )
    assert actual == [*map(library.decode, id_lists), ""]


@pytest.mark.parametrize(
    "records", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_produces_no_tokens(spark, model, records):
    encoded = encode_pieces(make_corpus(spark, records), model)
    assert rows(encoded, "doc_id", size("ids")) == [
        (doc_id, 0) for doc_id, _ in records
    ]


def test_sample_round_trips_and_plan_reuses_word_shuffle(spark, sample_dir, library):
    result = plans.sentence_piece_ids(spark, sample_dir)
    actual = sorted((row.doc_id, row.ids, row.round_trip) for row in result.collect())
    assert actual == [
        (n, library.encode(text), True)
        for n, text in sorted(read_sample_rows(sample_dir))
    ]
    assert "ReusedExchange" in physical_plan(result)
