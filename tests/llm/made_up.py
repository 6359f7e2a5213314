"""Synthetic text generators for tests."""

from __future__ import annotations

import random

SYLLABLES = "ba ko mi tu re sa lo ne vi da pu ge".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))
