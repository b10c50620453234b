"""Shared rows: small texts with the odd cases that every corpus operator must accept."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def frame(spark):
    """Build a documents table from ids and texts; the other columns are filled in."""
    def make(rows, partitions=4):
        full = [(i, t, None if i is None or i % 3 else "en", None if i == 1 else "site", len(t) if t else None) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)
    return make


@pytest.fixture
def babble():
    """Made-up words drawn from a small alphabet, so that passages repeat by chance."""
    rng = random.Random(7)
    return lambda n, words=40: " ".join(f"w{rng.randrange(words)}" for _ in range(n))
