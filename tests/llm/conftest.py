"""Text tables for the tests: samples from the data folder and odd rows made up for them."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root

#: Made-up texts: empty, blank, wordless, repeated, very long, odd white space and letters beyond the BMP.
ODD_TEXTS = [None, "", " \n\t ", "...", "one", "One two", "a b c", "a b c", "\u00c9t\u00e9 \U0001d4d0\U0001d4d1 na\u00efve\x0b\x0cx\rz",
             "the same line\nthe same line\n\nthe same line ", "x y z x y z x y z", "word " * 30_000,
             " ".join(f"w{i}" for i in range(20_000)), "no\x00zero \x01 mark \x1c sep", "\u0130stanbul \u03a3\u03a3"]


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a NULL id, a repeated id, and columns named like results."""
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id here", "x", 1), (3, "one id, another text", None, None), (4, "one", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")


@pytest.fixture(scope="session")
def texts(spark, tiny_dir) -> dict:
    rows = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] for r in rows}
