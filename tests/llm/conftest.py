import os
import random

import pytest

# Made-up rows for the tests: nulls in every column, empty and blank texts,
# repeated rows, a very long text, one of a single character, and extra columns
# whose names the operators use themselves.
EXTRA = "size long, shard int, language string, secrets string, kept boolean, words string, text_ string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    rng = random.Random(5)
    words = ["the", "of", "and", "a", *("".join(rng.choices("abcdeionst", k=rng.randint(3, 9))) for _ in range(300))]
    plain = [" ".join(rng.choices(words, k=rng.randint(5, 80))) for _ in range(40)]
    texts = [*plain, plain[0], plain[0] + " more", None, "", " \n\t ", "a", "x" * 50_000, "é ñ ß 漢字 " * 40, " ".join(rng.choices(words, k=9_000))]
    rows = [(i, t, "en" if i % 3 else None, "site" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0]]
    extra = (1, 2, "x", "y", True, "z", "t")
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + EXTRA
    return spark.createDataFrame([r + extra for r in rows], schema)


@pytest.fixture(scope="session")
def no_documents(spark, odd_documents):
    return spark.createDataFrame([], odd_documents.schema)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
