"""Token counts under a unigram vocabulary, without encoding every word of every text.

The distinct pre-tokens of a batch form a trie. The best segmentation of a prefix does not depend on
what follows, so the forward scores (best log probability and its number of tokens) are computed once
per trie node and shared by all words below it; a word's count is what its last node holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import WHITE_SPACE, flat_bytes, span_hashes, text_slices, word_spans
from cohortlens.llm.vocabulary import Vocabulary, read_vocabulary


def prefix_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two words share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low = 0
    while a[low] == b[low]:
        low += 1
    return low


def count_tokens(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Tokens in the best segmentation of each word; the words are distinct and sorted.

    Sorted words walk the trie depth first: `score` and `tokens` are the nodes from the root to the
    current one, and a new word keeps those of the prefix that it shares with the one before. A byte
    outside all pieces is one token. Of equally good segmentations the one with fewer tokens counts.
    """
    pieces, longest, fallback = vocabulary.scores, vocabulary.longest, vocabulary.byte_score
    score, tokens = [0.0], [0]
    counts = np.zeros(len(words), np.int64)
    before = b""
    for n, word in enumerate(words):
        shared = prefix_length(before, word)
        del score[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, least = score[end - 1] + fallback, tokens[end - 1] + 1
            for start in range(max(0, end - longest), end):
                piece = pieces.get(word[start:end])
                if piece is not None:
                    total = score[start] + piece
                    if total > best or total == best and tokens[start] < least - 1:
                        best, least = total, tokens[start] + 1
            score.append(best)
            tokens.append(least)
        counts[n] = tokens[-1]
        before = word
    return counts


def document_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_pretokens and n_tokens of every document.

    Pre-tokens are runs without ASCII white space, each with a leading word mark; white space itself
    is not counted. Null and empty texts have 0 of both. Rows are kept as they are, repeats and
    missing ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    mark = vocabulary.word_mark

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=8 << 20):
            data, offsets = flat_bytes(part["text"])
            starts, ends, first = word_spans(data, offsets, ~WHITE_SPACE)
            _, at, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            text = data.tobytes()
            words = [mark + text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            order = sorted(range(len(words)), key=words.__getitem__)
            counts = np.zeros(len(words), np.int64)
            counts[order] = count_tokens([words[i] for i in order], shared.value)
            sums = np.concatenate([[0], np.cumsum(counts[inverse])])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(first)), pa.array(np.diff(sums[first]))],
                ["doc_id", "n_pretokens", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_pretokens long, n_tokens long"))


def token_counts_job(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    return document_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 read_vocabulary(vocabulary_path))
