"""Letter-count trie used within a task to find word pairs at edit distance 1.

Letters are bucketed into groups, and level ``i`` of the trie branches on a word's count of letters in group ``i``. An
edit adds at most one letter and removes at most one, so a search can deviate from the query word's path twice: once to
a count that is one higher (a *surplus*) and once to a count that is one lower (a *deficit*). A surplus for one word of
a pair is a deficit for the other, so requiring the surplus to come first finds each pair in exactly one direction.

An edit also leaves one half of a word unchanged. Each leaf therefore indexes its words by both halves, and only
candidates that share a prefix or suffix with the query are verified. This avoids comparing all pairs of anagrams.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

GROUPS = 12
HEAD, TAIL = 0, 1

# Counts are taken modulo the fan-out, which only causes path collisions for very long words.
_FAN_OUT = 16
_PLACE_VALUES = _FAN_OUT ** np.arange(GROUPS - 1, -1, -1, dtype=np.int64)
# Bits left in a signed 64-bit sort key after the path, used to order a leaf's words by their half hashes.
_HALF_BITS = 15
_LETTERS_PER_STEP = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """A batch of non-empty words stored as NumPy arrays.

    ``counts[group]`` holds the letter counts that form the trie paths. ``halves[length_diff, side]`` holds the hash of
    each word's prefix or suffix of length ``(len(word) + length_diff) // 2``.
    """

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(self.lengths)
        self.starts = ends - self.lengths
        rows, offsets = expand_runs(self.lengths)
        counts = np.bincount(
            self.letters.astype(np.int64) % GROUPS * len(words) + rows,
            minlength=GROUPS * len(words),
        )
        self.counts = (counts % _FAN_OUT).astype(np.int8).reshape(GROUPS, -1)

        head_sums, tail_sums = (
            _prefix_hashes(self.letters, pos)
            for pos in (offsets, offsets - self.lengths[rows])
        )
        self.halves = np.array(
            [
                (
                    head_sums[self.starts + half] - head_sums[self.starts],
                    tail_sums[ends] - tail_sums[ends - half],
                )
                for half in (self.lengths // 2, (self.lengths + 1) // 2)
            ]
        )

    def paths(self) -> np.ndarray:
        return _PLACE_VALUES @ self.counts

    def places(self) -> np.ndarray:
        """Return each word's sort key for each side. The keys follow the trie's depth-first order."""
        return _path_sort_keys(self.paths(), self.halves[0])

    def reachable_places(self) -> np.ndarray:
        """Return all sort keys each word's search can reach, with one row per surplus/deficit combination and side."""
        plus, minus = (
            ((self.counts + step) % _FAN_OUT - self.counts) * _PLACE_VALUES[:, None]
            for step in (1, -1)
        )
        edits = [(0, 0), *((delta, 1) for delta in plus)]
        edits += [(plus[i] + minus[j], 0) for i, j in combinations(range(GROUPS), 2)]
        paths = self.paths()
        return np.concatenate(
            [
                _path_sort_keys(paths + delta, self.halves[length_diff])
                for delta, length_diff in edits
            ]
        )

    def one_edit_apart(
        self, left: np.ndarray, right: np.ndarray, length_diff: int
    ) -> np.ndarray:
        """Return a mask of the pairs at edit distance 1. ``right`` words must be longer by ``length_diff`` (0 or 1)."""
        lengths = self.lengths[left]
        pairs, offsets = expand_runs(lengths)
        left_letters = self.letters[self.starts[left][pairs] + offsets]
        right_pos = self.starts[right][pairs] + offsets
        is_mismatch = left_letters != self.letters[right_pos]
        starts = np.cumsum(lengths) - lengths
        if not length_diff:
            return np.add.reduceat(is_mismatch, starts, dtype=np.int64) == 1
        first_mismatch = np.minimum.reduceat(
            np.where(is_mismatch, offsets, lengths[pairs]), starts
        )
        last_mismatch = np.maximum.reduceat(
            np.where(left_letters != self.letters[right_pos + 1], offsets, -1), starts
        )
        return last_mismatch < first_mismatch


class CountTrie:
    """Letter-count trie over ``words``. The mask ``index_mask[side]`` selects the words to index for each side."""

    def __init__(self, words: WordBatch, index_mask: np.ndarray):
        self._words = words
        rows = np.flatnonzero(index_mask.any(axis=0))
        nodes, n_nodes = np.zeros(len(rows), np.int64), 1
        self._children = []
        for counts in words.counts:
            branches, nodes = np.unique(
                nodes * _FAN_OUT + counts[rows], return_inverse=True
            )
            children = np.full(n_nodes * _FAN_OUT, -1, np.int32)
            children[branches] = np.arange(len(branches))
            self._children.append(children.reshape(-1, _FAN_OUT))
            n_nodes = len(branches)

        self._leaves = []
        for side in (HEAD, TAIL):
            side_mask = index_mask[side, rows]
            keys = _leaf_hash_keys(
                nodes[side_mask], words.halves[0, side, rows[side_mask]]
            )
            order = np.argsort(keys)
            self._leaves.append((keys[order], rows[side_mask][order]))

    def near_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the verified pairs at edit distance 1 for the query words, as bounded batches of row indices."""
        words = self._words
        for leaf_queries, leaves, length_diff in self._descend(
            queries, np.zeros(len(queries), np.int32)
        ):
            for side in (HEAD, TAIL):
                for left, right in self._candidates(
                    leaf_queries, leaves, length_diff, side
                ):
                    is_candidate = (
                        words.lengths[right] == words.lengths[left] + length_diff
                    )
                    if side == TAIL:
                        is_candidate &= (
                            words.halves[length_diff, HEAD, left]
                            != words.halves[0, HEAD, right]
                        )
                    left = left[is_candidate]
                    right = right[is_candidate]
                    is_match = words.one_edit_apart(left, right, length_diff)
                    yield left[is_match], right[is_match]

    def _descend(
        self,
        queries: np.ndarray,
        nodes: np.ndarray,
        level: int = 0,
        surplus: int = 0,
        deficit: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Traverse the trie depth-first for queries that share the same surplus and deficit.

        Yields the queries that reach a leaf, the leaves they reach and the length difference.
        """
        if level == GROUPS:
            yield queries, nodes, surplus - deficit
            return
        counts = self._words.counts[level, queries]
        for step in (0,) if deficit else (0, -1) if surplus else (0, 1):
            children = self._children[level][nodes, (counts + step) % _FAN_OUT]
            if (found := np.flatnonzero(children >= 0)).size:
                deviations = surplus + (step > 0), deficit + (step < 0)
                yield from self._descend(
                    queries[found], children[found], level + 1, *deviations
                )

    def _candidates(
        self, queries: np.ndarray, leaves: np.ndarray, length_diff: int, side: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, rows = self._leaves[side]
        query_keys = _leaf_hash_keys(
            leaves, self._words.halves[length_diff, side, queries]
        )
        starts = np.searchsorted(keys, query_keys)
        sizes = np.searchsorted(keys, query_keys, "right") - starts
        hits = np.flatnonzero(sizes)
        batch_ids = (
            np.cumsum(sizes[hits] * self._words.lengths[queries[hits]])
            // _LETTERS_PER_STEP
        )
        for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            hit_indices, offsets = expand_runs(sizes[batch])
            yield queries[batch][hit_indices], rows[
                starts[batch][hit_indices] + offsets
            ]


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(sizes) - sizes)[run_indices],
    )


def _prefix_hashes(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return prefix sums of (letter, offset) hashes. The difference between two sums is a substring's hash."""
    hashes = ((offsets << 21) + letters).astype(np.uint64)
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return np.cumulative_sum(hashes, include_initial=True)


def _leaf_hash_keys(leaves: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    return leaves.astype(np.uint64) * _HASH_MULTIPLIER + half_hashes


def _path_sort_keys(paths: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    return (paths << _HALF_BITS) + (half_hashes >> (64 - _HALF_BITS)).astype(np.int64)
