import os

import pytest

LONG = "lorem ipsum dolor " * 20_000


@pytest.fixture
def odd_docs(spark):
    """Documents with missing values, empty and long texts, copies, and columns named like the operators' own."""
    texts = [None, "", "   \n", "!?", "one", "one", "the quick brown fox jumps over the lazy dog", LONG, LONG, "é́ 漢字 😀", None]
    rows = [(i, t, None if i % 3 else "en", i, i, "x", i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fp long, keep_id long, digest string, position long, words long")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
