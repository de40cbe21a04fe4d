"""Word baseline against plain sums, and the n-gram model as a probability over texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import ngram_model
from cohortlens.llm.ngram_model import Spelling, fit_weights, score_documents

HELD_OUT, TUNING = "crc32(cast(doc_id as string)) % 5 = 1", "doc_id % 7 = 0"


def made_up_texts(n=160):
    rng = random.Random(6)
    syllables = ["ta", "ri", "mo", "né", "lus", "ke"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(90)]
    texts = [None, "", " \n", "Unseen! TOKENS, here", "x" * 9000]
    return texts + [" ".join(rng.choice(words[:rng.randrange(1, 90)]) for _ in range(rng.randrange(1, 80)))
                    for _ in range(n)]


def tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


@pytest.mark.parametrize("size", [16 << 20, 5000])
def test_baseline_equals_plain_sums(documents, monkeypatch, size):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", size)
    texts = made_up_texts()
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(t for text, h in zip(texts, held) if not h for t in tokens(text))
    total = sum(counts.values())
    got = score_documents(documents(texts).withColumnRenamed("lang", "score"), HELD_OUT, TUNING).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0
    known = [r for r in got if r.held_out and r.n_known == r.n_tokens > 5]
    assert known and sum(r.score for r in known) > 1.3 * sum(r.base_score for r in known)


def test_score_equals_a_plain_model(documents, monkeypatch):
    """Every token's chance from plain counts, with the weights that the job has found."""
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 3000)
    found = {}
    for name in ("tuned_weights", "learn_spelling"):
        monkeypatch.setattr(ngram_model, name, lambda *a, name=name, real=getattr(ngram_model, name): found.setdefault(name, real(*a)))
    texts = made_up_texts()
    rows = score_documents(documents(texts), HELD_OUT, TUNING).collect()
    weights, spelling = found["tuned_weights"], found["learn_spelling"]
    assert not np.allclose(weights, 0.5)
    learned = [tokens(t) for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(t for text in learned for t in text)
    pairs = Counter(p for text in learned for p in zip([b"\n", *text], text))

    def spelled(word):
        data = [32, 32, *word, 32]
        place = spelling.place[data]
        return math.exp(max(sum(float(spelling.logs[a, b, c]) for a, b, c in zip(place, place[1:], place[2:])), -700))

    def mixed(count, total, lower, weight):
        share = weight[int(math.log2(total))] if total else 0
        return share * count / max(total, 1) + (1 - share) * lower

    for r in rows:
        text, score = tokens(texts[r.doc_id]), 0
        for before, word in zip([b"\n", *text], text):
            single = mixed(words[word], sum(words.values()), spelled(word), weights[0])
            score += math.log10(mixed(pairs[before, word], words[before], single, weights[1]))
        assert r.score == pytest.approx(score, rel=1e-5)


def test_next_bytes_have_probabilities_that_sum_to_one():
    triples = np.array([0x202061, 0x206162, 0x616220, 0x206120])
    model = Spelling(triples, np.array([9, 5, 5, 4]), np.array([2, 1, 1, 1]))
    unseen = 256 - (len(model.logs) - 1)
    sums = np.exp(model.logs[..., 1:]).sum(axis=-1) + unseen * np.exp(model.logs[..., 0])
    assert np.allclose(sums, 1, atol=1e-5)


def test_weights_are_the_likeliest_ones():
    rng = np.random.default_rng(3)
    ratio, held, bucket = rng.exponential(2, 400), rng.integers(1, 9, 400).astype(float), rng.integers(2, 5, 400)
    weight = fit_weights(ratio, held, bucket)

    def likelihood(w):
        return (held * np.log(w[bucket] * ratio + 1 - w[bucket])).sum()

    for change in (-0.02, 0.02):
        for b in (2, 3, 4):
            other = weight.copy()
            other[b] = np.clip(other[b] + change, 1e-4, 0.9999)
            assert likelihood(other) <= likelihood(weight) + 1e-3
    assert weight[0] == weight[2] and weight[60] == weight[4]


def test_order_of_words_counts(documents):
    rng = random.Random(4)
    follows = {f"w{i}": [f"w{(7 * i + k) % 60}" for k in (1, 2)] for i in range(60)}
    texts = []
    for _ in range(300):
        text = ["w1"]
        while len(text) < 40:
            text.append(rng.choice(follows[text[-1]]))
        texts.append(" ".join(text))
    shuffled = [" ".join(rng.sample(t.split(), 40)) for t in texts[:50]]
    rows = {r.doc_id: r.score for r in score_documents(documents(texts[:50] + shuffled + texts[50:]), "doc_id < 100", TUNING).collect()}
    assert all(rows[i] > rows[i + 50] + 10 for i in range(50))


def test_repeated_rows_and_rows_without_id(documents):
    docs = documents([(None, "one two", "en", "a"), (None, "one two", "en", "a"), (3, "two one", "en", "a")])
    rows = score_documents(docs, "false", TUNING).collect()
    assert sorted(map(str, (r.doc_id for r in rows))) == ["3", "None", "None"]
    assert len({r.score for r in rows if r.doc_id is None}) == 1 and rows[0].train_tokens == 9


def test_no_rows_and_nothing_to_learn_from(documents):
    assert score_documents(documents([]), HELD_OUT, TUNING).count() == 0
    rows = score_documents(documents(["one two"]), "true", TUNING).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0)] and math.isfinite(rows[0].score)
