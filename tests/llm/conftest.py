"""Small corpora, invented for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a documents table from texts, or from (id, text) pairs, with clashing extra columns."""

    def build(texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        docs = spark.createDataFrame([(i, t, lang, f"s{(i or 0) % 3}", None) for i, t in rows], DOCUMENTS)
        return docs.selectExpr("*", "7 AS score", "'x' AS component", "1 AS node", "2 AS cell_source", "3 AS bits")

    return build


ODD = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (None, "a text without an id"), (5, "same words here again"),
       (5, "same words here again"), (6, "same words here again"), (7, "long " * 30_000), (8, "x" * 50_000)]
