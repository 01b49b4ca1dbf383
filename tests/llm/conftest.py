"""Helpers for the tests of text preparation."""

from __future__ import annotations

import os

import pytest

#: Made up for the tests: null, empty, blank, repeated, non-Latin and control characters.
ODD_TEXTS = [None, "", " ", "\n\n", "a  b", "tail  ", " \n x", "don't we'll", "naïve café 東京 ١٢³", "🙂🙂 ok",
             "x" * 3000, "<|endoftext|> twice <|endoftext|>", "tab\tnext\x0bline\x85end", "same text here", "same text here"]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with columns whose names clash with those of results."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0.5, 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, size int")
