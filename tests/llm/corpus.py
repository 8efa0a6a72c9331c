"""Helpers for synthetic text generation and null-safe result comparison."""

import random
from collections import Counter

DOCUMENTS = "doc_id long, text string"

_SYLLABLES = "ba co di fe gu ha ji ko lu me ni po ré sa tü vo".split()


def generate_words(seed, n_words):
    """Generate random words in which n-grams longer than two words are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(words, seed, n_edits):
    """Apply random word substitutions, insertions or deletions and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{edit_index}"], [words[pos], "also"], []]
        )
    return " ".join(words)


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def connected_component_ids(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
