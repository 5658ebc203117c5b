import os

import pytest

# Texts made up for the tests: empty, blank, odd white space, other scripts, repeats.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", " a  b ", "don't  stop", "x<|endoftext|>y z", "日本語 テスト。", "12 34", "foo). bar).\n\tbaz",
    "one two three " * 60, "one two three " * 60, "ONE two three\n" * 20, "z" * 500, "é à " * 200, "tail " + "one two three " * 50,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i * 100, t, "en" if i % 2 else None, i) for i, t in enumerate(ODD_TEXTS)]
    rows += [(i * 100 + 7, f"w{i} " + " ".join(f"w{i * j % 97}" for j in range(120)), "fr", i) for i in range(20)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
