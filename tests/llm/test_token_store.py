"""Test the minimal perfect hash and token store round trips."""

import io
from itertools import accumulate

import numpy as np
import pytest

from casewire.llm import plans
from casewire.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from casewire.llm.perfect_hash import PerfectHash
from casewire.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, ids_crc32, read_sample_rows
from tests.support import make_df, sort_records, rows


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 100_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys = np.arange(n_keys) * 4096 - 2**40
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(n_keys)
    )
    assert 8 * len(serialized) <= 3.5 * n_keys + 1000


def test_edge_case_rows_are_written_in_order_and_retrieved_by_key(
    spark, tmp_path, tokenizer, library_ids
):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    write_token_store(docs, str(tmp_path), tokenizer, n_shards=9)
    records = [
        (doc_id, library_ids(text)) for doc_id, text in sort_records(EDGE_CASE_ROWS)
    ]
    payload = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("tokens/*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        i for _, ids in records for i in ids
    ]

    store, expected = TokenStore(str(tmp_path)), {}
    offsets = accumulate((len(ids) for _, ids in records), initial=0)
    for (doc_id, ids), offset in zip(records, offsets):
        if doc_id is not None:
            assert store.get(doc_id).tolist() == ids
            expected.setdefault(
                doc_id, (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
            )
    missing_keys = range(100, 1100)
    assert all(store.get(key) is None for key in missing_keys)
    keys = docs.select("doc_id").union(
        make_df(spark, "doc_id bigint", zip(missing_keys))
    )
    assert rows(store.lookup(keys)) == list(expected.values())


def test_ids_over_16_bits_use_wider_dtype(spark, tmp_path):
    wide_tokenizer = ByteBpe(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    store = write_token_store(
        make_corpus(spark, [(1, "a")]), str(tmp_path), wide_tokenizer
    )
    assert store.get(1).tolist() == [64, 70_000]
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, [(2, "b")]), str(tmp_path), wide_tokenizer)


def test_empty_store_has_no_keys(spark, tmp_path, tokenizer):
    store = write_token_store(make_corpus(spark, []), str(tmp_path), tokenizer)
    assert (
        store.get(1) is None
        and rows(store.lookup(make_corpus(spark, [(1, "a")]))) == []
    )


def test_stored_sample_matches_reference_tokenizer(spark, sample_dir, library_ids):
    encoded = [
        (doc_id, library_ids(text))
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (n, offset, len(ids), ids_crc32(ids))
        for (n, ids), offset in zip(encoded, offsets)
    ]
    assert rows(plans.stored_tokens(spark, sample_dir)) == expected
