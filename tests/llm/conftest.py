from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def texts(frame: Callable) -> Callable[[Sequence[str | None]], DataFrame]:
    """Return a factory that builds documents from texts, with sequential IDs from 0 and a fixed language and source."""
    return lambda values: frame(
        SCHEMA, [(doc_id, text, "en", "web") for doc_id, text in enumerate(values)]
    )


@pytest.fixture(scope="session")
def odd_docs(frame: Callable) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with the ``CONFLICTING_COLUMNS`` added, each filled with its own column name."""
    return frame(SCHEMA, EDGE_CASE_ROWS).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )
