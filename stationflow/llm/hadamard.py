"""Exact nearest-neighbour search in the Walsh-Hadamard domain, using integer arithmetic only.

The unnormalised transform of length ``P`` needs only additions and subtractions, and scales every squared distance by
exactly ``P``. In sequency order, the low-frequency coefficients come first and hold most of a smooth vector's energy,
so accumulating squared differences in that order prunes candidates early (partial distance search).
"""

import numpy as np


def sequency_transform(rows: np.ndarray) -> np.ndarray:
    """Compute the sequency-ordered Walsh-Hadamard transform of each row, zero-padded to a power of two.

    ``result[s, i]`` is the dot product of row ``i`` with the Walsh function that has ``s`` sign changes.
    """
    n_rows, width = rows.shape
    blocks = np.zeros((1 << (width - 1).bit_length(), 1, n_rows), rows.dtype)
    blocks[:width, 0] = rows.T
    while len(blocks) > 1:
        sums = blocks[0::2] + blocks[1::2]
        differences = blocks[0::2] - blocks[1::2]
        blocks = np.empty((len(sums), 2 * sums.shape[1], n_rows), rows.dtype)
        # An odd-sequency function ends on the opposite sign, so repeating it adds a sign change at the boundary.
        blocks[:, 0::4], blocks[:, 1::4] = sums[:, 0::2], differences[:, 0::2]
        blocks[:, 2::4], blocks[:, 3::4] = differences[:, 1::2], sums[:, 1::2]
    return blocks[0]


def nearest_entries(
    vectors: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each vector's nearest codebook entry. Ties go to the lowest index."""
    if _may_overflow(vectors, codebook):
        vectors = vectors.astype(object)
        codebook = codebook.astype(object)
    points = sequency_transform(vectors)
    centroids = sequency_transform(codebook)
    nearest = np.zeros(len(vectors), np.int64)
    min_dist = ((points - centroids[:, :1]) ** 2).sum(axis=0)
    for index in range(1, len(codebook)):
        partial_dist = (points[0] - centroids[0, index]) ** 2
        active_rows = np.flatnonzero(partial_dist < min_dist)
        partial_dist = partial_dist[active_rows]
        for point_coeffs, centroid_coeff in zip(
            points[1:], centroids[1:, index], strict=True
        ):
            if not active_rows.size:
                break
            partial_dist += (point_coeffs[active_rows] - centroid_coeff) ** 2
            is_closer = partial_dist < min_dist[active_rows]
            active_rows = active_rows[is_closer]
            partial_dist = partial_dist[is_closer]
        nearest[active_rows], min_dist[active_rows] = index, partial_dist
    return nearest, min_dist // len(points)


def _may_overflow(vectors: np.ndarray, codebook: np.ndarray) -> bool:
    """Check whether a scaled distance, or a sum of a million distances or components, could overflow int64."""
    value_range = max(int(vectors.max()), int(codebook.max()), 0) - min(
        int(vectors.min()), int(codebook.min()), 0
    )
    return (vectors.shape[1] * value_range) ** 2 >= 2**42
