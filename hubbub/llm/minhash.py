"""MinHash signatures and Bayesian pruning of candidate pairs by incremental signature comparison.

Pruning follows BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search".
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hubbub.llm.arrays import mix64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, shingling, LSH banding and pruning parameters.

    With the defaults, a pair exactly at the threshold shares no band with probability 1.3e-7 and is
    pruned with probability below 1e-6. Both false negative rates drop sharply as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 5
    tolerance: float = 1e-8
    hashes_per_step: int = 25

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie strictly between 0 and 1")
        if not 0 < self.bands < 64:
            raise ValueError(
                "there must be 1 to 63 bands, so that a set of them fits in one number"
            )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of 32-bit MinHash values per text. Texts without shingles get all zeros."""
        hashes = (shingles >> 32).astype(np.uint32) | 1
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        min_hashes = np.empty(
            (len(self._multipliers), len(nonempty_indices)), np.uint32
        )
        starts = offsets[nonempty_indices]
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(min_hashes, self._multipliers):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(offsets) - 1, len(min_hashes)), np.uint32)
        signatures[nonempty_indices] = min_hashes.T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute an LSH bucket key for each text and band by hashing the band's index and values."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_size)
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for i in range(self.band_size):
            keys = mix64(keys + banded[:, :, i])
        return keys

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose probability of meeting the threshold is at least ``tolerance`` at every step."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self._steps:
            matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
        return left, right

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) given that ``matches`` of ``num_compared`` hashes agree.

        With a uniform prior, the posterior is a beta distribution with integer parameters, so its tail
        is a binomial sum.
        """
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(
                np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )

    @cached_property
    def _steps(self) -> list[tuple[int, int]]:
        """The pruning schedule, as ``(hashes compared, minimum matches)`` pairs."""
        num_hashes = self.bands * self.band_size
        min_matches = 0
        steps = []
        for num_compared in [
            *range(self.hashes_per_step, num_hashes, self.hashes_per_step),
            num_hashes,
        ]:
            while (
                min_matches < num_compared
                and self.posterior(min_matches, num_compared) < self.tolerance
            ):
                min_matches += 1
            steps.append((num_compared, min_matches))
        return steps
