"""Toxicity scores on held-out made-up texts with an invented insult."""

from __future__ import annotations

import random

from cohortlens.llm.toxicity import score_documents


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rng = random.Random(7)
    words = [a + b for a in ("lim", "tor", "vek", "sun") for b in ("a", "en", "ir", "os")]
    texts = [" ".join(rng.choices(words, k=40) + (["grobnik" + rng.choice("aeu")] * 2 if i % 4 == 0 else []))
             for i in range(240)] + [None, "", "!!!"]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_documents(documents(texts), labels, "doc_id % 5 = 0").collect()}
    assert len(got) == 243 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [i for i in range(240) if got[i].held_out]
    assert sum(got[i].predicted == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    unlabelled = score_documents(documents(["a"]), labels.where("false"), "false").collect()
    assert [(r.score, r.predicted) for r in unlabelled] == [(0.0, 0)]


def test_two_labelled_rows(spark, documents):
    docs = documents(["nice day", "vile grobnik"] * 12 + ["other"])
    for toxic in range(1, 13, 2):
        labels = spark.createDataFrame([(toxic - 1, 0), (toxic, 1)], "doc_id long, toxic int")
        rows = score_documents(docs, labels, "false").collect()
        assert len(rows) == 25 and all(0 <= r.score <= 1 for r in rows)
