"""Test SimHash fingerprints against a reference and groups against brute-force comparison."""

import random

import numpy as np
import pytest
import xxhash

from casewire.llm import plans
from casewire.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    find_candidate_tile_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_prose,
    read_sample_rows,
)
from tests.support import make_df, sort_records, rows


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, updated := np.where(adjacency, labels, len(fingerprints)).min(axis=1)
    ):
        labels = updated
    return labels.tolist()


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 1024), (4, 8), (0, 8)])
def test_groups_match_reference_with_chains_dense_cluster_and_duplicates(
    spark, many_partitions, radius, tile_size
):
    rng = random.Random(radius + tile_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints += [
        flip_random_bits(rng, bits, rng.randint(3, 6)) for bits in fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[5], rng.randint(1, 5)) for _ in range(300)
    ] + [fingerprints[6]] * 600
    for _ in range(30):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))
    rng.shuffle(fingerprints)
    input_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    actual = rows(
        group_fingerprints(input_df, radius, tile_size), "doc_id", "component_id"
    )
    assert actual == list(enumerate(reference_components(fingerprints, radius)))


@pytest.mark.parametrize(
    ("n_prints", "n_masks"), [(10, 1), (10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_at_least_one_mask_excludes_any_four_differing_bits(n_prints, n_masks):
    masks = build_bucket_masks(n_prints, radius=4, bucket_size=8192)
    rng = random.Random(n_prints)
    assert len(masks) == n_masks
    for diff_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(mask & diff_bits == 0 for mask in masks)


def test_prunes_tile_pairs_when_bit_count_gap_exceeds_radius(spark):
    ranges = [(0, 1, 20, 26), (0, 2, 30, 31), (0, 3, 31, 40), (1, 4, 30, 31)]
    tiles = make_df(spark, "bucket bigint, tile bigint, low int, high int", ranges)
    assert rows(find_candidate_tile_pairs(tiles, 4)) == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (3, 3),
        (4, 4),
    ]


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    near_duplicate = (
        9,
        generate_prose(8, 30_000).replace("ba", "BA") + " and a little more",
    )
    records = [*EDGE_CASE_ROWS, near_duplicate, (None, "ONE")]
    docs = make_corpus(spark, records, clashing=True)
    components = [1, 1, 1, 4, 5, 6, 6, 6, -8, 2**62, None, -8, 4]
    assert rows(find_near_duplicate_groups(docs)) == sort_records(
        (doc_id, signed(plain_simhash(text)), component)
        for (doc_id, text), component in zip(records, components)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == sort_records(
        {r for r in EDGE_CASE_ROWS if r[0] not in (2, 3, 7)}
    )


def test_empty_corpus_has_no_groups(spark):
    empty_docs = make_corpus(spark, [])
    assert (
        rows(find_near_duplicate_groups(empty_docs))
        == rows(drop_near_duplicates(empty_docs))
        == []
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    doc_ids, texts = zip(*sorted(read_sample_rows(sample_dir)))
    fingerprints = list(map(plain_simhash, texts))
    component_ids = (doc_ids[i] for i in reference_components(fingerprints, 4))
    expected = zip(doc_ids, (f"{bits:016x}" for bits in fingerprints), component_ids)
    assert rows(plans.simhash_groups(spark, sample_dir)) == list(expected)
