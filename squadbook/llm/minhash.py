"""b-bit MinHash signatures (Li and König, "b-bit minwise hashing", WWW 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from squadbook.llm.arrays import combine_hashes, mix_hash

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for sets of ``width``-word shingles with Jaccard similarity >= ``threshold``.

    Each band has ``rows`` min-hashes, and a signature keeps the low ``bits`` of each min-hash. The
    band count and the estimate cut-off are each chosen to keep the false negative rate below
    ``miss`` for a pair exactly at the threshold. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    width: int = 5
    rows: int = 5
    bits: int = 2
    miss: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.rows, self.miss)
        return math.ceil(math.log(self.miss) / math.log(band_miss_rate))

    @property
    def length(self) -> int:
        return self.bands * self.rows

    def minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's min-hash under every permutation, or zeros for an empty set."""
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(bounds) - 1, self.length), np.uint32)
        keys = (
            mix_hash(np.arange(1, self.length + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        for index, (xor_mask, multiplier) in enumerate(keys):
            np.bitwise_xor(values, xor_mask, out=permuted)
            permuted *= multiplier | 1
            min_hashes[non_empty, index] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per set and band."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            keys = combine_hashes(keys, min_hashes[:, row :: self.rows])
        return mix_hash(keys).view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the min-hashes into 64-bit words, with one plane per bit."""
        padded = np.pad(min_hashes, ((0, 0), (0, -self.length % 64)))
        bit_planes = np.stack([padded >> bit & 1 for bit in range(self.bits)], axis=1)
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from signatures, correcting for random bit collisions."""
        num_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ other_signatures, axis=-2)
        ).sum(axis=-1)
        return self._corrected(1 - num_mismatches / self.length)

    def cut_off(self) -> float:
        """Return the lowest similarity estimate at which a pair still needs an exact comparison."""
        n, p = self.length, self.threshold
        if p == 1:
            return 1.0

        def binomial_pmf(k: int) -> float:
            log_coefficient = (
                math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            )
            return math.exp(
                log_coefficient + k * math.log(p) + (n - k) * math.log(1 - p)
            )

        min_matches = sum(
            tail < self.miss for tail in accumulate(map(binomial_pmf, range(n)))
        )
        return self._corrected((min_matches - 0.5) / n)

    def alike(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        collision_rate = 2.0**-self.bits
        return (match_rate - collision_rate) / (1 - collision_rate)
