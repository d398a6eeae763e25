"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
from collections.abc import Hashable, Mapping
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def reference_component_ids(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_cluster_ids(
    sets: Mapping[Hashable, set], threshold_percent: int = 80
) -> dict:
    """Map each key to the smallest key in its cluster, using all-pairs Jaccard similarity."""
    pairs = combinations([key for key in sets if sets[key]], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    )
    return reference_component_ids(sets, edges)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(
    counts: Mapping[str, int], min_length=7, min_count=2, ratio=10
) -> list[tuple]:
    """Compute ``word, form, root, n, n_near, form_n`` rows from word counts by comparing all pairs."""
    words = [
        word for word, n in counts.items() if len(word) >= min_length and n >= min_count
    ]
    neighbours = {
        word: [other for other in words if one_edit_apart(word, other)]
        for word in words
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in words
        if neighbours[word]
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in words
    ]
