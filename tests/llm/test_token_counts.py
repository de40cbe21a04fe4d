"""Token counts against a plain forward pass over every word."""

from __future__ import annotations

import random

import pytest

from cohortlens.llm.token_counts import document_token_counts
from cohortlens.llm.vocabulary import Vocabulary, read_vocabulary


def plain_count(word, vocabulary):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + vocabulary.byte_score, -best[end - 1][1] - 1)]
        for start in range(end):
            if word[start:end] in vocabulary.scores:
                options.append((best[start][0] + vocabulary.scores[word[start:end]], -best[start][1] - 1))
        score, tokens = max(options)
        best.append((score, -tokens))
    return best[-1][1]


@pytest.fixture(scope="module")
def small():
    pieces = ["a", "b", "ab", "aba", "ba", "▁", "▁a", "é", "bé"]
    return Vocabulary(scores={p.encode(): -1.0 - 0.25 * i for i, p in enumerate(pieces)},
                      ids={p.encode(): i for i, p in enumerate(pieces)}, byte_ids=[0] * 256, byte_score=-20.0)


def test_counts_equal_plain_forward_pass(documents, small):
    rng = random.Random(2)
    texts = [None, "", "  \n", "a", "ü", "ab" * 3000]
    texts += [" ".join("".join(rng.choice("abéx") for _ in range(rng.randrange(1, 9)))
                       for _ in range(rng.randrange(60))) for _ in range(80)]
    got = document_token_counts(documents(texts).withColumnRenamed("lang", "n_tokens"), small).collect()
    want = {(i, len((t or "").split()), sum(plain_count(b"\xe2\x96\x81" + w.encode(), small) for w in (t or "").split()))
            for i, t in enumerate(texts)}
    assert {tuple(r) for r in got} == want


def test_model_file_counts_common_words_as_few_tokens(documents):
    texts = ["the house and the river", "zzqxk jjvvq"]
    got = {r.doc_id: r.n_tokens for r in document_token_counts(documents(texts), read_vocabulary()).collect()}
    assert got[0] == 5 and got[1] > 4
    assert document_token_counts(documents([]), read_vocabulary()).count() == 0
