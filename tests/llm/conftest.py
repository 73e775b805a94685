"""Rows and tables for the tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table, with a column whose name the operators use themselves."""

    def make(rows: list[tuple[int | None, str | None]], lang: str | None = "en", source: str | None = "web"):
        full = [(doc_id, text, lang, source, len(text or ""), "x", 1) for doc_id, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, node string, n long")

    return make
