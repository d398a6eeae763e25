"""Odd sketches (Mitzenmacher, Pagh and Pham, 2014): MinHash samples compressed into a small parity bitmap.

Each sample flips one bit. Samples shared by two sets cancel in the XOR of their sketches, so its population count
measures only the symmetric difference. The estimate is most precise for highly similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, greatest, lit, log


@dataclass(frozen=True)
class OddSketch:
    """Builds and compares sketches that encode ``samples`` MinHash samples in ``words`` 64-bit words."""

    samples: int
    words: int = 8

    @property
    def bits(self) -> int:
        return 64 * self.words

    def fold(self, hashes: np.ndarray) -> np.ndarray:
        """Build the sketch of one set from the 64-bit hashes of its (sample, position) pairs."""
        flip_counts = np.bincount(
            ((hashes >> 32) * self.bits >> 32).astype(np.intp), minlength=self.bits
        )
        return np.packbits(flip_counts & 1).view(np.int64)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two sketches, returning 0 if they differ too much for an estimate."""
        hamming_distance = sum(
            bit_count(left[i].bitwiseXOR(right[i])) for i in range(self.words)
        )
        return greatest(
            1
            + self.bits
            / (4 * self.samples)
            * log(1 - 2 * hamming_distance / self.bits),
            lit(0.0),
        )

    def lowest_estimate(self, similarity: float, false_negative_rate: float) -> float:
        """Return the estimate threshold with at most ``false_negative_rate`` for sets of this true ``similarity``.

        The number of differing samples is binomially distributed, and each flips two random bits of the XOR.
        """
        distances = np.arange(self.bits + 1)
        conditional_pmf = (distances == 0).astype(float)
        marginal_pmf = np.zeros(len(distances))
        for n_differing in range(self.samples + 1):
            binomial_coeff = math.comb(self.samples, n_differing)
            marginal_pmf += conditional_pmf * (
                binomial_coeff
                * (1 - similarity) ** n_differing
                * similarity ** (self.samples - n_differing)
            )
            for _ in range(2):
                bit_clear_probs = conditional_pmf * distances / self.bits
                conditional_pmf = np.roll(bit_clear_probs, -1) + np.roll(
                    conditional_pmf - bit_clear_probs, 1
                )
        max_distance = np.flatnonzero(
            marginal_pmf[::-1].cumsum()[::-1] > false_negative_rate
        ).max()
        parity_bias = 1 - 2 * (max_distance + 0.5) / self.bits
        return (
            1 + self.bits / (4 * self.samples) * math.log(parity_bias)
            if parity_bias > 0
            else 0.0
        )
