import os

import pytest

from farebox.llm.pieces import load_pieces


@pytest.fixture(scope="session")
def vocabulary():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows: nulls, empty, blank and very long texts, repeats, and columns named like helpers' own."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "word " * 40_000), (5, "x" * 30_000), (None, "a text without an id"),
            (6, "one and the same text"), (6, "one and the same text"), (7, "one and the same text")]
    return spark.createDataFrame([(i, t, "c", "d", "e") for i, t in rows],
                                 "doc_id long, text string, _row string, hash string, Component string")
