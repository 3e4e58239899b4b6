import random

import pytest

#: Columns that clash with names the operators use inside or return.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, row long, found string, kept boolean"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words; nothing here is real text."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: nulls, blanks, repeats, one very long text, odd characters."""
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "É", "!!! 12", prose(rng, 60_000), "a\x00b ퟿\U0001f600 İΣ", "x" * 5000]
    texts += [prose(rng, 80)] * 3 + [prose(rng, 40, "klmnop") for _ in range(20)]
    langs = [None, "aa", "bb"]
    sources = [None, "s1", "s2", "S3"]
    return [(i, t, langs[i % 3], sources[i % 4], len(t or ""), 0.5, 7, 1, "x", False) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, CLASHING)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], CLASHING)
