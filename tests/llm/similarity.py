"""Synthetic near-duplicates and an all-pairs reference implementation for finding their connected components."""

import itertools
import random
from collections import Counter
from fractions import Fraction

from tests.llm.corpus import generate_text


def compare_all_pairs(
    documents: list[tuple], shingle_size: int, min_similarity: str
) -> Counter:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in documents]
    threshold = Fraction(min_similarity)
    components = [{row} for row in range(len(shingle_sets))]
    degrees = Counter()
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            degrees.update([i, j])
            for row in (merged := components[i] | components[j]):
                components[row] = merged
    ids = [doc_id for doc_id, _ in documents]
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return Counter(
        (ids[row], len(shingle_sets[row]), min_ids[row], degrees[row])
        for row in range(len(shingle_sets))
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains and clusters of near-duplicates, texts sharing a long passage, and threshold boundary pairs."""
    rng, texts = random.Random(seed), []
    for group_index in range(6):
        versions = [generate_text(group_index + 40, rng.choice([12, 60, 150])).split()]
        for _ in range(50):
            words = list(rng.choice(versions) if group_index % 2 else versions[-1])
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = [
                f"edit{rng.randrange(30)}"
            ] * rng.randint(0, 1)
            versions.append(words or ["gone"])
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(99, 100)} {generate_text(100 + n, n)}" for n in range(30)
    ]
    texts += [generate_text(200, n) for n in (23, 20, 19)] + [
        generate_text(201, n) for n in (24, 20, 19)
    ]
    texts += ["A b", "a\tB", "a b c", "É", "é", "b a"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))
