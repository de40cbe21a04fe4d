"""SimHash groups against a plain all-pairs version."""

from __future__ import annotations

import random

import pytest
import xxhash

from cohortlens.llm import simhash_dedup
from cohortlens.llm.simhash_dedup import near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=4):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {(i, f"{prints[i]:016x}", group[i]) for i in prints}


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ünder", "a b"]
    texts = [None, "", " \t\n", "one", "One", "one two three four", "x" * 50_000]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy))
    return texts


@pytest.mark.parametrize("group_rows", [4096, 8])
def test_groups_equal_all_pairs_version(documents, monkeypatch, group_rows):
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", group_rows)
    texts = made_up_texts()
    got = near_duplicate_groups(documents(texts).withColumnRenamed("lang", "fingerprint")).collect()
    assert {tuple(r) for r in got} == plain_groups(list(enumerate(texts)))
    assert len(got) == len(texts)


@pytest.mark.parametrize("bits", [0, 12, 20, 27])
def test_links_within_radius_of_close_fingerprints(spark, bits):
    rng = random.Random(3)
    prints = {0}
    for _ in range(200):
        near = rng.choice(sorted(prints))
        for bit in rng.sample(range(63), 4):
            near ^= 1 << bit
        prints |= {near, rng.getrandbits(63)}
    nodes = sorted(prints)
    table = spark.createDataFrame([(n,) for n in nodes], "fingerprint long")
    links = simhash_dedup.connected_components(simhash_dedup.fingerprint_links(table, 4, bits))
    got = {r.node: r.component for r in links.collect()}
    near = {a: [b for b in nodes if (a ^ b).bit_count() <= 4] for a in nodes}
    group = {n: n for n in nodes}
    while any(group[n] != (group := group | {n: min(group[b] for b in near[n])})[n] for n in nodes):
        pass
    assert {n: got.get(n, n) for n in nodes} == group


def test_rows_without_id_link_others(spark, documents, monkeypatch):
    prints = [(5, 0), (None, 0x0F), (2, 0xFF), (None, 0xFF << 40), (None, 0x1FE << 40)]
    monkeypatch.setattr(simhash_dedup, "fingerprints",
                        lambda *_: spark.createDataFrame(prints, "doc_id long, fingerprint long"))
    got = near_duplicate_groups(documents([])).collect()
    assert {(r.fingerprint[-2:], r.component_id) for r in got if r.fingerprint < "00001"} == {("00", 2), ("0f", 2), ("ff", 2)}
    assert [r.component_id for r in got if r.fingerprint > "00001"] == [None, None]


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(7, "same words here now", "en", "s"), (7, "same words here now", "en", "s"),
            (None, "same words here now", None, None), (3, None, None, None)]
    got = near_duplicate_groups(documents(rows)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("3", 3), ("7", 7), ("7", 7), ("None", 7)]
    empty = near_duplicate_groups(documents([]))
    assert empty.columns == ["doc_id", "fingerprint", "component_id"] and empty.count() == 0
