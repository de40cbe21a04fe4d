"""Benchmark matches against a plain scan over all positions."""

from __future__ import annotations

import hashlib
import random
import re

from cohortlens.llm.decontamination import find_contamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def near_items(found, items, terms=3, span=20):
    """Needs the rarest terms to be unambiguous, so it is used on texts without repeated words."""
    count = 0
    for _, text in items:
        own = set(words(text))
        if len(own) >= terms and own <= set(found) and len(own) == terms:
            at = [found.index(w) for w in own]
            count += max(at) - min(at) <= span
    return count


def plain_matches(rows, items, window=10):
    out = set()
    for doc_id, text in rows:
        found, hit, names = words(text), set(), set()
        for item_id, passage in items:
            own = words(passage)
            width = min(window, len(own))
            for i in range(len(own) - width + 1) if width else ():
                for j in range(len(found) - width + 1):
                    if found[j:j + width] == own[i:i + width]:
                        hit.update(range(j, j + width))
                        names.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.add((doc_id, len(found), len(hit), len(names), digest, bool(hit)))
    return out


def test_matches_equal_plain_scan(spark, documents):
    rng = random.Random(1)
    vocabulary = ["the", "of", "Élan", "x9", "und", "a", "lamp", "river"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([30, 12, 10, 4, 9, 15])]
    items += [(10, "only here, once!"), (11, ""), (12, None), (13, "..."), (2, "the of the of a a a lamp und x9 river")]
    texts = [None, "", "?!", "the", items[0][1], items[0][1].upper(), "Only-here ONCE", "only here", "here once only"]
    for _ in range(60):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([5, 40, 300]))]
        if rng.random() < 0.6:
            own = words(rng.choice(items)[1])
            at = rng.randrange(len(text))
            text[at:at] = own[rng.randrange(3):]
        texts.append(rng.choice([" ", ", ", "\n"]).join(text))
    texts += texts[:12] + ["lamp " * 60_000 + items[1][1]]
    docs = documents(texts).withColumnRenamed("lang", "n_hit")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(find_contamination(docs, benchmark).collect(), key=lambda r: r.doc_id)
    short = list(enumerate(texts))[:-1]
    assert {tuple(r)[:6] for r in got if r.doc_id < len(short)} == plain_matches(short, items)
    assert got[-1].n_words == 60_012 and got[-1].n_hit >= 12
    for r in got[:-1]:
        found = words(texts[r.doc_id])
        assert len({i for s in r.phrases for i in range(s.start, s.end)}) == r.n_hit
        for s in r.phrases:
            passage = " ".join(found[s.start:s.start + 10])
            assert any(passage[:len(p)] in p for i, t in items if str(i) == s.item_id for p in [" ".join(words(t))])
    in_parts = find_contamination(docs, benchmark, part_bytes=100).collect()
    assert {tuple(r)[:7] for r in in_parts} == {tuple(r)[:7] for r in got} and len(in_parts) == len(got)


def test_close_terms_count_as_near(spark, documents):
    items = [(1, "amber violin harbour")]
    gap = " ".join(f"f{i}" for i in range(15))
    texts = [f"violin {gap} amber harbour", f"violin {gap} {gap} amber harbour", "amber violin", "harbour violin amber"]
    got = {r.doc_id: (r.contaminated, r.n_near_items) for r in find_contamination(
        documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {0: (False, 1), 1: (False, 0), 2: (False, 0), 3: (False, 1)}
    for i, text in enumerate(texts[:1] + texts[2:]):
        assert near_items(words(text), items) == got[[0, 2, 3][i]][1]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents([]), none).count() == 0
    assert [r.n_hit for r in find_contamination(documents(["a b c"]), none).collect()] == [0]
