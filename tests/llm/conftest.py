from __future__ import annotations

import pytest

from tidewater.llm.common import share_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """Builds documents from texts, or from (id, text) pairs."""
    share_package(spark)

    def make(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", None if i % 3 == 0 else "web", 0) for i, t in rows], DOCS)

    return make
