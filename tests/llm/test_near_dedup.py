"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.minhash import BitMinHash
from tallyhouse.llm.near_dedup import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_by_id,
    make_documents,
    write_sample_with_texts,
    split,
)


def brute_force_near_duplicates(texts, width, percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = split(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": label,
            "kept": doc_id == label,
        }
        for doc_id, label in components.items()
    }


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for replacement in random_words(10_000 + seed, num_edits):
        edited[rng.randrange(len(edited))] = replacement
    return edited


def test_report_links_exactly_the_pairs_at_or_above_threshold(spark, tmp_path):
    words = random_words(1, 102)
    at_threshold = words[:87]
    below_threshold = words[-86:]
    sliding_windows = [
        random_words(2, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    injected = [
        words,
        at_threshold,
        below_threshold,
        *sliding_windows,
        ["A", "b"],
        ["a", "B"],
        ["b", "a"],
    ]
    data_dir, texts = write_sample_with_texts(
        tmp_path, *map(" ".join, injected), *EDGE_CASE_TEXTS
    )
    report = collect_by_id(jobs.near_duplicate_report(spark, data_dir))

    assert report == brute_force_near_duplicates(texts, width=3, percent=85)
    base_id = len(texts) - len(injected) - len(EDGE_CASE_TEXTS)
    assert [report[base_id + n]["component_id"] for n in range(3)] == [
        base_id,
        base_id,
        base_id + 2,
    ]


def test_splitting_large_cluster_into_small_blocks_preserves_components(at_scale):
    base = random_words(3, 150)
    cluster = [apply_random_edits(base, seed % 7, seed) for seed in range(140)]
    # Each of these matches only one document, which is itself outside the cluster's core.
    outliers = [[*words, "more"] for words in cluster[6::7]]
    texts = list(map(" ".join, cluster + outliers + [base] * 40))
    random.Random(0).shuffle(texts)
    actual = collect_by_id(
        near_duplicates(make_documents(at_scale, texts), block_rows=16)
    )

    expected = brute_force_near_duplicates(dict(enumerate(texts)), width=5, percent=80)
    assert actual == expected
    assert 20 < sum(row["kept"] for row in expected.values()) < 120


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("size", [10, 500])
def test_estimates_are_corrected_for_random_collisions(bits, size):
    minhash = BitMinHash(shingle_words=1, bits=bits)
    for similarity in (0, 0.4, 0.8, 1):
        estimates = []
        num_unshared = round(size * (1 - similarity) / 2)
        for seed in range(25):
            words = random_words(seed, size)
            pair = pa.array(
                [" ".join(words[: size - num_unshared]), " ".join(words[num_unshared:])]
            )
            _, signatures = minhash.sketch(minhash.shingle_sets(pair))
            assert signatures[0].nbytes == 8 + 256 * bits // 8
            estimates.append(minhash.estimate(signatures[0], signatures[1:])[0])
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.04)
        assert similarity < 0.8 or min(estimates) >= minhash.lowest_estimate()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_lsh_false_negative_rate_at_threshold_is_at_most_one_in_a_million(threshold):
    bands, rows = BitMinHash(threshold=threshold).band_shape()
    assert bands * rows <= 256 and (1 - threshold**rows) ** bands <= 1e-6
