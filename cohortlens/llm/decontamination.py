"""Benchmark passages in training text, found through a positional inverted index.

The index is partitioned by document, as in search engines: a row holds the postings of one block of
documents, ordered by term and position. Every block answers the whole test set, which is small, so
no posting list of a frequent term ever meets in one task. A phrase starts from its rarest term in
the block; the lists of its other terms, shifted by their offsets, are intersected in order of
rarity. A large test set is searched in parts of bounded size, each against the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import (LOWER, byte_table, expand, flat_bytes, span_hashes, text_slices,
                                      word_spans)
from cohortlens.session import materialize

WINDOW_WORDS = 10
NEAR_TERMS = 3
NEAR_SPAN = 20
PART_BYTES = 8 << 20  # test text that goes to every task at once

# Word bytes: digits, letters and every byte of a non-ASCII character.
WORD_BYTES = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

INDEX_SCHEMA = ("block long, doc_id array<long>, n_words array<int>, term array<long>, frequency array<int>, "
                "gap array<int>")
SPANS = "array<struct<item_id: string, start: long, end: long>>"
MATCH_SCHEMA = f"block long, place long, doc_id long, n_words long, phrases {SPANS}, near {SPANS}"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts in order, and the number of words of each text."""
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    return span_hashes(data, starts, ends), np.diff(first)


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of all words: one row per block of documents.

    Positions count through the block. `gap` is the difference between neighbouring postings in
    (term, position) order, so that running sums give the positions back and small numbers are
    stored; `frequency` is the length of each term's list. `block` numbers the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, limit=2 << 20)):
            words, sizes = terms_of(part["text"])
            order = np.argsort(words, kind="stable")
            terms, frequency = np.unique(words, return_counts=True)
            gap = np.diff(order, prepend=0)
            row = [part["doc_id"].to_pylist(), sizes.astype(np.int32), terms.view(np.int64),
                   frequency.astype(np.int32), gap.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + number]), pa.array([row[0]], pa.list_(pa.int64())),
                 *(pa.array([x], pa.list_(pa.from_numpy_dtype(x.dtype))) for x in row[1:])],
                ["block", "doc_id", "n_words", "term", "frequency", "gap"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, INDEX_SCHEMA)


class TestSet:
    """All windows of the test items, as hashed terms, grouped by length."""

    def __init__(self, items: pd.DataFrame, window: int):
        words, sizes = terms_of(pa.array(items["text"], pa.string()))
        self.names = items["item_id"].to_numpy(object)
        self.terms, ids = np.unique(words, return_inverse=True)
        ids = ids.astype(np.int32)
        begins, widths = np.cumsum(sizes) - sizes, np.minimum(sizes, window)
        self.windows = []
        for width in np.unique(widths[widths > 0]).tolist():
            own = np.flatnonzero(widths == width)
            item, start = expand(begins[own], sizes[own] - width + 1)
            self.windows.append((own[item], np.lib.stride_tricks.sliding_window_view(ids, width)[start]))
        self.items = [np.unique(x) for x in np.split(ids, begins[1:])] if len(sizes) else []
        self.rare: list[tuple[int, np.ndarray]] = []

    def choose_rare(self, frequency: dict[int, int], count: int) -> None:
        """Keep the `count` rarest terms of each item that has so many, the rarest first."""
        own = np.array([frequency.get(t, 0) for t in self.terms.view(np.int64).tolist()], np.int64)
        self.rare = [(i, x[np.argsort(own[x], kind="stable")[:count]]) for i, x in enumerate(self.items)
                     if len(x) >= count]


def term_frequencies(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """Occurrences of the given hashed terms in the whole index."""
    wanted = index.sparkSession.sparkContext.broadcast(terms.view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term = pc.list_flatten(batch["term"]).to_numpy()
            kept = np.isin(term, wanted.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(term[kept]), pa.array(pc.list_flatten(batch["frequency"]).to_numpy()[kept].astype(np.int64))],
                ["term", "count"])

    counts = index.select("term", "frequency").mapInArrow(run, "term long, count long")
    return dict(counts.groupBy("term").agg(F.sum("count")).toPandas().itertuples(index=False, name=None))


class Block:
    """Postings of the test terms in one block of documents."""

    def __init__(self, row: dict[str, np.ndarray], terms: np.ndarray):
        self.ends = np.cumsum(row["n_words"], dtype=np.int64)
        self.span = int(self.ends[-1]) + 1 if len(self.ends) else 1
        stored, frequency = row["term"].view(np.uint64), row["frequency"].astype(np.int64)
        at = np.searchsorted(stored, terms)
        there = np.zeros(len(terms), dtype=bool)
        inside = at < len(stored)
        there[inside] = stored[at[inside]] == terms[inside]
        self.count = np.where(there, frequency[np.minimum(at, len(stored) - 1)] if len(stored) else 0, 0)
        begin = np.cumsum(frequency) - frequency
        position = np.cumsum(row["gap"], dtype=np.int64)
        owner, index = expand(begin[at[there]], self.count[there])
        self.position = position[index]
        self.start = np.cumsum(self.count) - self.count
        # Sorted, since lists are in term order and positions rise within a list.
        self.key = np.flatnonzero(there)[owner] * self.span + self.position

    def has(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Whether each position is in its term's list."""
        key = term.astype(np.int64) * self.span + position
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return (position >= 0) & (position < self.span - 1) & (self.key[at] == key)

    def phrases(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window number and start of every exact occurrence of equally long windows."""
        full = np.flatnonzero((self.count > 0)[terms].all(axis=1))
        terms = terms[full]
        rarity = np.argsort(self.count[terms], axis=1, kind="stable")
        rarest = np.take_along_axis(terms, rarity[:, :1], axis=1)[:, 0]
        window, index = expand(self.start[rarest], self.count[rarest])
        start = self.position[index] - rarity[window, 0]
        for k in range(1, terms.shape[1]):
            offset = rarity[window, k]
            kept = self.has(terms[window, offset], start + offset)
            window, start = window[kept], start[kept]
        doc = np.searchsorted(self.ends, start, side="right")
        kept = (start >= 0) & (start + terms.shape[1] <= self.ends[np.minimum(doc, len(self.ends) - 1)])
        return full[window[kept]], start[kept]

    def near(self, rare: np.ndarray, span: int) -> np.ndarray:
        """Positions of the first given term with all others within `span` words, one per document."""
        if not self.count[rare].all():
            return np.empty(0, dtype=np.int64)
        at = self.position[self.start[rare[0]]:self.start[rare[0]] + self.count[rare[0]]]
        doc = np.searchsorted(self.ends, at, side="right")
        low = np.maximum(at - span, np.concatenate([[0], self.ends])[doc])
        high = np.minimum(at + span, self.ends[doc] - 1)
        kept = np.ones(len(at), dtype=bool)
        for term in rare[1:]:
            kept &= (np.searchsorted(self.key, int(term) * self.span + low)
                     < np.searchsorted(self.key, int(term) * self.span + high, side="right"))
        return at[kept][np.unique(doc[kept], return_index=True)[1]]


def joined_spans(item: np.ndarray, start: np.ndarray, end: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each item in order of start, overlapping and adjoining ones joined; an item's spans are equally long."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True)[:len(item)]
    return item[new], start[new], end[last]


def span_lists(names: np.ndarray, spans: list[tuple[np.ndarray, ...]], begins: np.ndarray) -> pa.Array:
    """For each document, its (item, start, end) spans, numbered from the document's first word."""
    item, start, end = (np.concatenate([s[i] for s in spans] or [[]]).astype(np.int64) for i in range(3))
    order = np.argsort(start, kind="stable")
    item, start, end = item[order], start[order], end[order]
    doc = np.searchsorted(begins, start, side="right") - 1
    entries = pa.StructArray.from_arrays(
        [pa.array([str(n) for n in names[item]], pa.string()), pa.array(start - begins[doc]),
         pa.array(end - begins[doc])], ["item_id", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(begins) + 1)).astype(np.int32)), entries)


def search_block(row: dict[str, np.ndarray], tests: TestSet, near_span: int) -> tuple[pa.Array, pa.Array]:
    """Phrase and proximity matches of every document of one block."""
    sizes = row["n_words"].astype(np.int64)
    phrases, near = [], []
    if sizes.sum() and len(tests.terms):
        block = Block(row, tests.terms)
        if len(block.key):
            ends = block.ends
            for item, terms in tests.windows:
                window, start = block.phrases(terms)
                # Spans of one item in different documents may adjoin, so a document's number is part of the item.
                doc = np.searchsorted(ends, start, side="right")
                key, start, end = joined_spans(item[window] * len(ends) + doc, start, start + terms.shape[1])
                phrases.append((key // len(ends), start, end))
            for item, rare in tests.rare:
                at = block.near(rare, near_span)
                near.append((np.full(len(at), item), at, at + 1))
    # An empty document begins where the next one does; the last of these holds the words.
    begins = np.cumsum(sizes) - sizes
    return span_lists(tests.names, phrases, begins), span_lists(tests.names, near, begins)


def search_part(index: DataFrame, items: DataFrame, window: int, near_terms: int, near_span: int) -> DataFrame:
    """Matches of a test set of bounded size, which goes to every task."""
    test_set = TestSet(pd.DataFrame([tuple(r) for r in items.collect()], columns=["item_id", "text"]), window)
    test_set.choose_rare(term_frequencies(index, test_set.terms), near_terms)
    tests = index.sparkSession.sparkContext.broadcast(test_set)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].values.to_numpy(zero_copy_only=False)
                       for name in ("n_words", "term", "frequency", "gap")}
                size = len(row["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, batch["block"][i].as_py())), pa.array(np.arange(size)),
                     batch["doc_id"][i].values, pa.array(row["n_words"].astype(np.int64)),
                     *search_block(row, tests.value, near_span)],
                    ["block", "place", "doc_id", "n_words", "phrases", "near"])

    return index.mapInArrow(run, MATCH_SCHEMA)


def search_index(index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, near_terms: int = NEAR_TERMS,
                 near_span: int = NEAR_SPAN, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, n_words, phrases and near of every indexed document.

    `phrases` holds the item and the words (from `start` up to, not including, `end`) of each exact match,
    overlapping windows of an item joined. `near` holds one place per item whose `near_terms` rarest terms
    stand within `near_span` words of the rarest. Items are dealt by hash over parts of about `part_bytes`
    of text; each part searches the whole index.
    """
    items = (benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .where("item_id is not null"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // part_bytes) or 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [search_part(index, items.where(number == i), window, near_terms, near_span) for i in range(parts)]
    if parts == 1:
        return found[0].drop("block", "place")
    stored = [materialize(f, "benchmark_matches") for f in found]
    return (reduce(DataFrame.unionAll, stored).groupBy("block", "place")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                 *(F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("phrases", "near")))
            .drop("block", "place"))


def covered_words(spans: str) -> Column:
    """Number of words inside any of the spans."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(ordered, none, lambda done, s: F.struct(
        (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("words"),
        F.greatest(done["reach"], s["end"]).alias("reach")), lambda done: done["words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: words, words inside an exact benchmark window, and the items these come from.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A
    window is `window` consecutive words of an item, or a whole shorter item. `items_sha256` is the
    digest of the item ids, sorted as text and joined by commas. `n_near_items` counts items whose
    rarest three terms stand close together, a hint at rephrased copies. `phrases` and `near` say where
    the matches are (see search_index). Null and empty texts, and items without words, match nothing;
    item rows without id are left out. Repeated items count once, repeated documents each give a row.
    """
    index = materialize(build_index(docs), "positional_index", large_rows=True)
    matches = search_index(index, benchmark, window, part_bytes=part_bytes)
    items = F.array_sort(F.array_distinct("phrases.item_id"))
    return matches.select(
        "doc_id", "n_words", covered_words("phrases").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("phrases") > 0).alias("contaminated"),
        F.size(F.array_distinct("near.item_id")).cast("long").alias("n_near_items"), "phrases", "near")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark matches of all documents."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
