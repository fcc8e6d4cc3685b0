import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "ra", "so", "te", "vi") for b in ("ban", "dor", "fel", "gim", "hus", "jet", "kol")]


@pytest.fixture(scope="session")
def prose():
    """Invented sentences: prose(seed, n) gives n words in lines of ten."""
    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        words = [rng.choice(WORDS) for _ in range(n)]
        return "\n".join(" ".join(words[i:i + 10]).capitalize() + "." for i in range(0, n, 10))

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Rows made up for these tests: nulls, blank and long texts, a repeated row and extra columns."""
    rows = [(None, prose(1, 60)), (1, None), (2, ""), (3, " \n\t\n "), (4, "one two"), (5, prose(5, 30_000)),
            (6, prose(6, 80)), (6, prose(6, 80)), (7, "né " * 70), (8, "x" * 5000)]
    return spark.createDataFrame([(i, t, "left", 1.5, [1]) for i, t in rows],
                                 "doc_id long, text string, row string, score double, words array<int>").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
