"""Periodic runs against a search over all periods."""

import hashlib
import itertools

import numpy as np
import pytest

from cohortlens.llm.periodic_runs import find_runs, periodic_runs, summarize_runs


def plain(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + period
                if length >= max(least, 2 * period) and not any(
                        (a, n) == (start, length) for a, n, _ in found):
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 12])
def test_equals_a_search_over_all_periods(least):
    short = itertools.chain.from_iterable(itertools.product((1, 2), repeat=n) for n in (0, 1, 5, 9, 12))
    rng = np.random.default_rng(2)
    longer = [np.concatenate([np.resize(rng.integers(0, 3, rng.integers(1, 20)), rng.integers(1, 60)) for _ in range(3)]).tolist()
              for _ in range(1500)]
    for words in itertools.chain(short, longer):
        found = periodic_runs(np.array(words, np.uint64), least)
        assert list(zip(*(x.tolist() for x in found))) == plain(list(words), least), words


def test_documents(documents):
    texts = [None, "", " \n ", "no run here", "a b c d " * 5 + "e", "x " * 12, "x " * 11, "Same same " * 6,
             "intro words " + "p q r " * 4 + "end " + "z " * 20, "u v " * 100_000, "same row", "same row"]
    rows = {r.doc_id: r for r in find_runs(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:9]):
        words = (text or "").split()
        expected = plain(words, 12)
        assert [tuple(r) for r in rows[i].runs] == expected
        dropped = {j for s, n, p in expected for j in range(s + p, s + n)}
        assert rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert [tuple(r) for r in rows[9].runs] == [(0, 200_000, 2)] and rows[9].collapsed == "u v"


def test_summary(spark, documents):
    rows = {r.doc_id: r for r in summarize_runs(find_runs(documents(["a b c d " * 5 + "e", "z " * 12 + "y " * 12, None]))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (0, 1, 0, 20, 4, 5000, digest("0,20,4\n"), digest("a b c d e"))
    assert tuple(rows[1]) == (1, 2, 0, 12, 1, 12000, digest("0,12,1\n12,12,1\n"), digest("z y"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 12, 5), (None, "a " * 12, 5)], "doc_id long, text string, runs int")
    assert [r.collapsed for r in find_runs(docs).collect()] == ["a", "a"]
    assert find_runs(docs.where("false")).collect() == []
