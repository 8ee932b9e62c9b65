"""b-bit MinHash (Li and König, 2010) over word shingles. Runs on executors."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import Words, mix64, not_space, window_hashes

# Takes a row index and candidate row indices, and returns the candidates similar to that row.
Matcher = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BitMinHash:
    """Similarity parameters and MinHash sketching for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A signature keeps the low ``bits`` of each of ``minima``
    MinHash values. LSH bands and signatures are each tuned for a false negative rate of at most
    ``miss`` on pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 2
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or self.shingle_words < 1
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "threshold must be between 0 and 1, words at least 1, and bits 1 to 8"
            )
        if self.minima % 64 or self._bands_needed(1) > self.minima:
            raise ValueError(
                "minima must be a multiple of 64, and enough for the threshold"
            )

    def _bands_needed(self, rows_per_band: int) -> int:
        return math.ceil(
            math.log(self.miss) / math.log1p(-(self.threshold**rows_per_band))
        )

    def band_shape(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that still satisfy ``miss``."""
        rows_per_band = 1
        while (rows_per_band + 1) * self._bands_needed(
            rows_per_band + 1
        ) <= self.minima:
            rows_per_band += 1
        return self._bands_needed(rows_per_band), rows_per_band

    def lowest_estimate(self) -> float:
        """Return the cutoff for estimated similarity.

        A pair at the threshold falls below this cutoff with probability at most ``miss``.
        """
        collision_prob, n = 0.5**self.bits, self.minima
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        log_odds = math.log(match_prob / (1 - match_prob))
        binomial_pmf = (
            math.exp(
                math.log(math.comb(n, k)) + k * log_odds + n * math.log1p(-match_prob)
            )
            for k in range(n + 1)
        )
        min_matches = sum(cdf <= self.miss for cdf in accumulate(binomial_pmf))
        return ((min_matches - 0.5) / n - collision_prob) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = Words(texts, not_space)
        width = self.shingle_words
        hashes = words.hashes()
        shingles = window_hashes(hashes, width)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < width:
                sets.append(window_hashes(hashes[start:stop], max(stop - start, 1)))
            else:
                sorted_hashes = np.sort(shingles[start : stop - width + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute LSH band keys and a signature for each set. Both are meaningless for empty sets.

        A signature holds the set size followed by one packed bit plane per retained bit.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        values = np.concatenate(sets).astype(np.uint32)
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        min_hashes = np.zeros((self.minima, len(sets)), np.uint64)
        permuted = np.empty_like(values)
        for row, factor in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        # Rehash so the low bits of unequal minima collide only by chance, independently per hash.
        rehashed = mix64(min_hashes.T + seeds)

        num_bands, rows_per_band = self.band_shape()
        band_keys = window_hashes(
            rehashed[:, : num_bands * rows_per_band].reshape(
                -1, num_bands, rows_per_band
            ),
            rows_per_band,
        )[..., 0]
        low_bytes = rehashed.astype(np.uint8)
        bit_planes = [
            np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)
        ]
        packed = np.ascontiguousarray(np.hstack(bit_planes)).view(np.uint64)
        return band_keys, np.column_stack([sizes.astype(np.uint64), packed])

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the MinHash match rate, corrected for collisions."""
        diff_bits = (candidates[:, 1:] ^ signature[1:]).reshape(
            -1, self.bits, self.minima // 64
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_bits, axis=1)).sum(
            axis=1
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)


class MinHashMatcherFactory:
    """Build matchers over payloads: a signature, followed by the shingle set for exact checks."""

    def __init__(self, minhash: BitMinHash) -> None:
        self._minhash = minhash
        self._lowest = minhash.lowest_estimate()
        self._part, self._whole = (
            Fraction(minhash.threshold).limit_denominator().as_integer_ratio()
        )
        self._signature_bytes = 8 + minhash.bits * minhash.minima // 8

    def plausible(self, payloads: Sequence[bytes]) -> Matcher:
        """Return a matcher that prunes candidates by set size ratio and estimated similarity."""
        packed = b"".join(payload[: self._signature_bytes] for payload in payloads)
        signatures = np.frombuffer(packed, np.uint64).reshape(len(payloads), -1)

        def match(row: int, candidates: np.ndarray) -> np.ndarray:
            row_sig = signatures[row]
            candidate_sigs = signatures[candidates]
            min_sizes = np.minimum(row_sig[0], candidate_sigs[:, 0])
            max_sizes = np.maximum(row_sig[0], candidate_sigs[:, 0])
            size_mask = self._whole * min_sizes >= self._part * max_sizes
            return candidates[
                size_mask
                & (self._minhash.estimate(row_sig, candidate_sigs) >= self._lowest)
            ]

        return match

    def confirmed(self, payloads: Sequence[bytes]) -> Matcher:
        """Return a matcher that verifies prefiltered candidates by exact Jaccard similarity.

        The threshold comparison uses integer arithmetic.
        """
        prefilter = self.plausible(payloads)
        sets = [
            np.frombuffer(data, np.uint64, offset=self._signature_bytes)
            for data in payloads
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        shingle_ids = np.split(
            encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
        )
        membership_mask = np.zeros(len(encoded.dictionary), bool)

        def match(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(row, candidates)
            if not len(candidates):
                return candidates
            membership_mask[shingle_ids[row]] = True
            hits = membership_mask[
                np.concatenate([shingle_ids[i] for i in candidates.tolist()])
            ]
            membership_mask[shingle_ids[row]] = False
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            return candidates[self._whole * intersection >= self._part * union]

        return match
