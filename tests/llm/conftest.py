"""Tables for the corpus tests: invented rows, and the bundled documents."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (doc_id, text, source) rows."""

    def make(rows, **extra):
        rows = [r if isinstance(r, tuple) else (k, r, "a") for k, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
