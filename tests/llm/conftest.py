"""Sessions and small tables for the corpus tests."""

from __future__ import annotations

import tempfile

import pytest

from cohortlens.session import build_session

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, conf={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text, lang, source) rows."""

    def make(rows):
        full = [(i, r, "en", f"site{i % 3}") if r is None or isinstance(r, str) else r
                for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENTS)

    return make
