"""Small document tables with odd rows."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    # Invented texts: missing, empty, blank, accents, other scripts, repeated rows and one very long.
    words = [f"word{i * 7919 % 5003}" for i in range(30_000)]
    return [None, "", " \n\t ", "Été à la plage, 日本語 and　more!", "same text here", "same text here", " ".join(words), "x" * 20_000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Columns of documents, and some whose names the operators use inside."""
    rows = [(i, t, None, "s", None, "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, items string, fingerprint int"
    )


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
