"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, node string, body string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with columns named like the operators' own intermediate ones."""

    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, None, None, "x", "y", "z") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
