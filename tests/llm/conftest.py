import os

import pytest

# Spark already runs a task on every core; matrix products in them need no threads of their own.
os.environ.setdefault("OMP_NUM_THREADS", "1")
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with an extra column whose name results also use."""

    def build(texts, langs=None):
        rows = [(i, text, (langs or ["en"] * len(texts))[i], "site", len(text or ""), True) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept boolean")

    return build


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
