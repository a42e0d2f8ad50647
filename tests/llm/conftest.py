"""Helpers for tests that build their own small tables."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def prose():
    """prose(n, seed): n made-up words as a list."""

    def make(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
        rng = random.Random(seed)
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    return make
