"""Test the separator scan against a sequential pass over all token IDs."""

import numpy as np
import pytest

from casewire.errors import InputError
from casewire.llm.plans import load_training_tokenizer
from casewire.llm.token_counts import count_tokens
from casewire.llm.token_store import write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import sort_records, rows

EOS_ID = 2


def read_one_epoch(files):
    documents, start, position = [], 0, 0
    for name, ids in sorted(files.items()):
        for token in ids:
            if token == EOS_ID:
                documents.append((len(documents), name, start, position - start, True))
                start = position + 1
            position, last_file = position + 1, name
    if start < position:
        documents.append((len(documents), last_file, start, position - start, False))
    return documents


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "ending"),
    [("<u2", 1, [EOS_ID]), ("<u2", 7, [5, 5]), ("<u4", 1000, [])],
)
def test_counts_documents_spanning_blocks_and_files(
    spark, tmp_path, many_partitions, dtype, block_tokens, ending
):
    rng = np.random.default_rng(block_tokens)
    files = {
        # Adjacent IDs 512 and 0 contain the separator's byte pattern at an unaligned offset.
        "a.bin": [EOS_ID, EOS_ID, 512, 0, *rng.integers(0, 12, 200)],
        "b é%20.bin": [9] * 50,
        "c.bin": [],
        "d/e.bin": [EOS_ID, *rng.integers(0, 40, 300), 9, *ending],
    }
    (tmp_path / "d").mkdir()
    (tmp_path / "notes.txt").write_text("odd")
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    assert rows(
        count_tokens(spark, str(tmp_path), EOS_ID, dtype, block_tokens)
    ) == read_one_epoch(files)


def test_empty_directory_has_no_documents_and_truncated_file_raises(spark, tmp_path):
    assert rows(count_tokens(spark, str(tmp_path), EOS_ID)) == []
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(InputError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), EOS_ID)


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_counts_match_written_documents(spark, tmp_path, library_ids, records):
    token_dir = str(tmp_path / "tokens")
    eos_id = 50256
    docs = (
        make_corpus(spark, records)
        .repartitionByRange(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_token_files(docs, token_dir, load_training_tokenizer(spark, eos_id))
    counts = count_tokens(spark, token_dir, eos_id, block_tokens=4096)
    lengths = [len(library_ids(text)) - 1 for _, text in sort_records(records)]
    assert rows(counts, "document", "n_tokens") == list(enumerate(lengths))
