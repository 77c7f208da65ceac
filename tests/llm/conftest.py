"""A small table of documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``{doc_id: text}`` or rows of ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    def make(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else f"s{i % 3}", None if r[1] is None else len(r[1]))
                for i, r in enumerate(rows)]
        return spark.createDataFrame([Row(*r) for r in full], DOCUMENTS)
    return make
