import random

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture
def prose():
    """Made-up prose: a function of (seed, number of words)."""

    def make(seed, n):
        r = random.Random(seed)
        return " ".join("".join(r.choice("abdeghilmnorstu") for _ in range(r.randint(2, 8))) for _ in range(n))

    return make
