import random

import pytest

# Invented words, so that texts are unlike any real document.
WORDS = [a + b + c for a in ("ba", "do", "fi", "ku", "le", "mo") for b in ("ra", "ne", "ti", "so") for c in ("", "n", "st", "la")]


@pytest.fixture
def prose():
    """Invented text of a given length, the same for the same seed."""
    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) for _ in range(words))

    return make


@pytest.fixture
def odd_documents(spark, prose):
    """Made-up rows with NULLs, empty, blank and very long texts, repeats, and columns with clashing names."""
    rows = [(1, "", "x"), (2, None, None), (3, " \n\t ", "x"), (None, None, "x"), (None, prose(40, 1), None),
            (4, prose(40, 1), "x"), (4, prose(40, 1), "x"), (5, prose(60_000, 2), "x"), (6, "İ ﬁ ▁ \U0001F600\r\n", "x"), (7, "-!-", "x")]
    return spark.createDataFrame([(i, t, "en", s, 0, 5, 6) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, id int, kept int")
