"""Rule counts against a plain version, and verdicts on made-up junk."""

from __future__ import annotations

import random
import re

import pytest

from cohortlens.llm.quality_rules import judge

LABELS = "doc_id long, quality int"


def plain_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_rules_equal_plain_version(spark, documents):
    rng = random.Random(9)
    texts = [None, "", " \n\n", "one two", "a a a a a", "é 🙂 #tag\r\n\r\n|x| y", "spam ham eggs " * 4000]
    texts += [rng.choice([" ", "\n", "\t "]).join(rng.choice("abcde*fgh") for _ in range(rng.choice([3, 60, 90])))
              for _ in range(60)]
    got = judge(documents(texts).withColumnRenamed("lang", "n_words"), spark.createDataFrame([], LABELS)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for row in got.collect():
        assert tuple(row)[1:7] == plain_rules(texts[row.doc_id]), texts[row.doc_id]
        assert row.kept == (not row.base_failed)  # without trusted documents only the rules decide


def test_junk_unlike_trusted_texts_is_rejected(spark, documents):
    rng = random.Random(1)
    prose = lambda: ", ".join(rng.choice(["river", "stone", "and", "the", "walks"]) + str(rng.randrange(99)) for _ in range(80))
    junk = lambda: " ".join(f"w{rng.randrange(10 ** 6)}###" for _ in range(80))
    texts = [prose() for _ in range(60)] + [junk() for _ in range(12)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 40)] + [(70, 0), (None, 1), (3, None)], LABELS)
    verdicts = {r.doc_id: (r.kept, r.ratio_score) for r in judge(documents(texts), labels)
                .select("doc.doc_id", "kept", "ratio_score").collect()}
    assert [i for i, (kept, _) in verdicts.items() if not kept] == list(range(60, 72))
    assert verdicts[0][1] == pytest.approx(verdicts[50][1], abs=0.1)
    assert judge(documents([]), labels).count() == 0
