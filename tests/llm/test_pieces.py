"""Piece ids against a plain Viterbi search, and the exact way back."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import pieces
from cohortlens.llm.pieces import Encoder, decode_documents, encode_documents
from cohortlens.llm.token_counts import document_token_counts
from cohortlens.llm.vocabulary import Vocabulary, read_vocabulary


@pytest.fixture(scope="module")
def small():
    names = ["▁", "▁▁", "▁a", "a", "b", "ab", "aba", "bab", "é", "ба"]
    return Vocabulary(scores={p.encode(): -2.0 - (i * 7 % 5) / 4 for i, p in enumerate(names)},
                      ids={p.encode(): 300 + i for i, p in enumerate(names)},
                      byte_ids=list(range(256)), byte_score=-30.0)


def best_score(text, vocabulary):
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max([best[end - 1] + vocabulary.byte_score] + [
            best[start] + vocabulary.scores[piece] for start in range(end)
            if (piece := text[start:end].replace(b" ", b"\xe2\x96\x81")) in vocabulary.scores]))
    return best[-1]


def test_ids_have_the_best_score(small):
    rng = random.Random(4)
    encoder = Encoder(small)
    texts = ["".join(rng.choice("  abéбаx") for _ in range(rng.randrange(40))) for _ in range(150)]
    ids, counts = encoder.encode(pa.array(texts))
    score = {i: small.scores[p] for p, i in small.ids.items()}
    at = 0
    for text, count in zip(texts, counts):
        text = text and " " + text
        total = sum(score.get(i, small.byte_score) for i in ids[at:at + count].tolist())
        # Units start at spaces, so no piece joins a letter to a space after it.
        assert total == pytest.approx(best_score(text.encode(), small), abs=1e-3)
        at += count


def test_round_trip_of_odd_texts(documents):
    texts = [None, "", " ", "\n\t  two  spaces \r\n", "▁ mark", "naïve 東京 🙂", "x" * 70_000, "a\u0000b", "The house, the river."]
    docs = documents(texts).withColumnRenamed("lang", "token_ids")
    vocabulary = read_vocabulary()
    encoded = encode_documents(docs, vocabulary)
    rows = encoded.collect()
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in rows) and len(rows) == len(texts)
    assert {r.doc_id: r.text for r in decode_documents(encoded, vocabulary).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert rows[-1].n_tokens <= 8
    assert encode_documents(documents([]), vocabulary).count() == 0


def test_first_word_has_a_word_mark(documents):
    vocabulary = read_vocabulary()
    words = ["international", "the", "Rivers", "東京都", "zqxv", "x1y2", "naïve", "unbelievably"]
    rows = encode_documents(documents(words), vocabulary).collect()
    assert rows[0].token_ids == [vocabulary.ids["▁international".encode()]]
    counts = {r.doc_id: r.n_tokens for r in document_token_counts(documents(words), vocabulary).collect()}
    assert {r.doc_id: r.n_tokens for r in rows} == counts


def test_long_words_are_searched_in_parts(small, monkeypatch):
    rng = random.Random(9)
    texts = ["".join(rng.choice(letters) for _ in range(n))
             for letters in ("ab", "abéб", "аxéб") for n in (65, 130, 700)]
    monkeypatch.setattr(pieces, "WINDOW", 50)
    encoder = Encoder(small)
    ids, counts = encoder.encode(pa.array(texts))
    score = {i: small.scores[p] for p, i in small.ids.items()}
    at = 0
    for text, count in zip(texts, counts):
        total = sum(score.get(i, small.byte_score) for i in ids[at:at + count].tolist())
        assert total == pytest.approx(best_score(b" " + text.encode(), small), rel=1e-6)
        at += count
    assert encoder.decode(ids, counts).to_pylist() == texts


def test_text_without_spaces_is_cut_between_pieces():
    encoder = Encoder(read_vocabulary())
    text = "東京都は日本の首都であり世界でも大きな都市の一つです。" * 20_000
    ids, counts = encoder.encode(pa.array([text]))
    assert encoder.decode(ids, counts).to_pylist() == [text]
    data = (" " + text[:2000]).encode()
    assert len(encoder.fixed_cuts(np.frombuffer(data, np.uint8))) > 500
