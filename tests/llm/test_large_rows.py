"""Tables whose rows hold whole blocks of texts: readers must not get all rows of a file at once."""

from __future__ import annotations

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.llm import decontamination, ngram_model


@pytest.fixture
def tables(monkeypatch):
    """Tables that were written, by name, with row groups of 64 kB."""
    found = {}
    fresh = session.fresh_path

    def noted(spark, *parts):
        found[parts[-1]] = fresh(spark, *parts)
        return found[parts[-1]]

    monkeypatch.setattr(session, "fresh_path", noted)
    monkeypatch.setitem(session.LARGE_ROWS, "parquet.block.size", 64 << 10)
    return found


@pytest.fixture
def docs(spark):
    """Made-up texts of 100 kB each, so that few fit into a block."""
    words = F.expr("transform(sequence(1, 12000), i -> conv(pmod(xxhash64(i, id), 1000000), 10, 16))")
    return spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))


def most_rows(path: str) -> int:
    parts = [group for file in ds.dataset(path.removeprefix("file:")).get_fragments() for group in file.row_groups]
    return max(group.num_rows for group in parts)


def test_index_is_read_in_small_parts(spark, docs, tables):
    items = spark.createDataFrame([("a", "no such words")], "item_id string, text string")
    assert decontamination.find_contamination(docs, items).count() == 60
    assert most_rows(tables["positional_index"]) == 1


def test_text_blocks_are_read_in_small_parts(docs, tables, monkeypatch):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 1 << 20)
    assert ngram_model.score_documents(docs, "doc_id % 5 = 1", "doc_id % 7 = 0").count() == 60
    assert most_rows(tables["text_blocks"]) == 1
