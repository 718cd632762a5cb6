"""Check differences decoded from fingerprints against a set-based reference implementation."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from casewire.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
)
from casewire.workspace.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import evaluate, make_df, rows


def paragraph_hashes(text):
    paragraphs = filter(
        None, (line.strip() for line in (text or "").encode().split(b"\n"))
    )
    return {
        int.from_bytes(xxhash.xxh64_digest(p, 42), "big", signed=True)
        for p in paragraphs
    }


def reference_diff(old_text, new_text):
    old = paragraph_hashes(old_text)
    new = paragraph_hashes(new_text)
    jaccard = len(old & new) / len(old | new) if old | new else 1.0
    return sorted(old - new), sorted(new - old), pytest.approx(jaccard)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_exact_differences_of_any_size(spark):
    rng = random.Random(5)
    sizes = [*(rng.randint(0, 60) for _ in range(400)), 20_000]
    old, new = (
        {
            n: make_paragraphs(rng.sample(range(size * 5 // 4), size))
            for n, size in enumerate(sizes)
        }
        for _ in range(2)
    )
    del old[0], new[1]
    diff_df = compare_versions(
        make_corpus(spark, old.items()), make_corpus(spark, new.items())
    )
    actual = rows(diff_df, "doc_id", "removed", "added", "likeness", "width")
    expected = [(n, *reference_diff(old.get(n), new.get(n))) for n in range(len(sizes))]
    assert [row[:4] for row in actual] == expected
    assert {8, 16, 4096} <= {row[4] for row in actual}


def test_recovers_small_diff_in_long_text_from_stored_fingerprints(spark):
    text = make_paragraphs(range(50_000))
    pairs = [
        (0, text, make_paragraphs(range(1, 50_002))),
        (1, text, make_paragraphs(range(100, 50_000))),
    ]
    fingerprints = {
        name: fingerprint(paragraph_digests(col(name))) for name in ("old", "new")
    }
    stored = materialize(
        make_df(spark, "n int, old string, new string", pairs).withColumns(fingerprints)
    )
    diff_df = stored.select(
        "n", fingerprint_difference(col("old"), col("new")).alias("d")
    )
    assert rows(diff_df, "n", "d.*") == [
        (0, True, *reference_diff(*pairs[0][1:]), 8),
        (1, False, None, None, None, 8),
    ]


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = [None, "", " \n", "a\nb", " b\r\n\na\na", "a\nB"]
    fingerprints = evaluate(
        spark, lambda text: fingerprint(paragraph_digests(text)), texts
    )
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == bytes(384)
    assert fingerprints[3] == fingerprints[4] != fingerprints[5]


def test_self_comparison_handles_edge_cases_and_empty_input(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    empty_df = make_corpus(spark, [])
    doc_ids = sorted({doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None})
    assert rows(compare_versions(docs, docs), "doc_id", "likeness") == [
        (n, 1.0) for n in doc_ids
    ]
    assert rows(compare_versions(empty_df, empty_df)) == []
