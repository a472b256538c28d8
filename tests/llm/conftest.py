"""Documents made up for the tests: a small vocabulary, so that passages repeat by chance, and odd rows."""

from __future__ import annotations

import random

import pytest

#: Columns named like those the operators work with inside; they must pass through or be ignored.
SCHEMA = "doc_id long, text string, lang string, key long, part int, _id string"


def made_up_texts(seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    words = ["River", "river", "stone", "éclair", "Ärger", "İz", "cloud", "the", "the", "the", "a", "x1", "#tag", "ends."]

    def passage(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))

    shared = [passage(30) for _ in range(4)]
    texts = [passage(rng.randint(0, 60)) + rng.choice(["", *shared]) + passage(rng.randint(0, 40)) for _ in range(60)]
    texts += texts[:8] + [t + " more" for t in texts[8:16]]  # exact and near copies
    texts += [None, "", " \n\t", "\n\n", "one", "one two", "é", "1234 5678", "\u00a0", "word " * 3000, shared[0] * 40]
    rows = [(i, text, rng.choice(["en", "de", None]), 1, 1, "x") for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (5, "another text under a used id", "en", None, None, None), (None, shared[1], None, None, None, None)]


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
