"""Small document tables made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture
def documents(spark):
    """Build a table of documents from texts; ids count from 1, other columns are odd on purpose."""

    def build(texts, first=1):
        rows = [(first + i, t, None if i % 3 else "en", f"s{i % 2}", None, "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
