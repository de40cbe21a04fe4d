"""Boilerplate removal against a plain version."""

from __future__ import annotations

import random
import re

from cohortlens.llm.line_dedup import boilerplate_lines, line_table, remove_boilerplate


def plain_sites(rows):
    sites = {}
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            if len(re.findall(r"[^\x20\x09-\x0D]+", line)) >= 5:
                sites.setdefault(line.strip(" "), set()).add(site or "")
    return {line for line, s in sites.items() if len(s) >= 3}


def test_spread_lines_stay_only_once(documents):
    rng = random.Random(12)
    lines = [f"line {i} has six words here" for i in range(40)] + ["", "short one", "  line 3 has six words here "]
    rows = [(i, "\n".join(rng.choice(lines[:rng.randrange(2, 43)]) for _ in range(rng.randrange(12))), "en",
             rng.choice([None, *(f"s{k}" for k in range(rng.randrange(1, 12)))])) for i in range(90)]
    rows += [(900, None, None, None), (901, "", "en", "s1"), (902, "\n".join(["one two three four five"] * 20_000), "en", "s9")]
    spread = plain_sites(rows)
    assert len(spread) > 5
    before = {r[0]: r[1] for r in rows}
    got = remove_boilerplate(documents(rows).withColumnRenamed("lang", "places")).collect()
    assert [c for c in got[0].asDict()] == ["doc_id", "text", "places", "source", "n_chars", "n_removed_lines"]
    left = []
    for r in got:
        old = [] if before[r.doc_id] is None else before[r.doc_id].split("\n")
        new = [] if r.text is None else r.text.split("\n")
        plain = [x for x in old if x.strip(" ") not in spread]
        assert [x for x in new if x.strip(" ") not in spread] == plain or (r.text == "" and plain == [])
        assert r.n_removed_lines == len(old) - len(new) or r.text == ""
        assert r.n_chars == len(r.text or "")
        left += [x.strip(" ") for x in new if x.strip(" ") in spread]
    assert sorted(left) == sorted(spread)
    assert len(got) == len(rows)


def test_estimates_above_the_margin_agree_with_counts(documents):
    rows = [(i, f"seen on {n} sites by all", "en", f"s{i}") for n in (19, 20, 21, 40) for i in range(n)]
    found = boilerplate_lines(line_table(documents(rows)), 20)
    assert found.count() == 3


def test_repeated_rows_and_no_rows(documents):
    rows = [(1, "one two three four five", "en", f"s{i}") for i in range(3)]
    assert [r.text for r in remove_boilerplate(documents(rows)).collect()] == [rows[0][1]] * 3
    assert remove_boilerplate(documents([])).count() == 0


def test_line_ends_and_tabs_do_not_make_another_line(documents):
    line = "one two three four five"
    texts = [line, f"{line}\r", f"\t{line}", f"{line} \v\f"]
    got = remove_boilerplate(documents([(i, f"{t}\nown {i}", "en", f"s{i}") for i, t in enumerate(texts)])).collect()
    assert sorted(r.n_removed_lines for r in got) == [0, 1, 1, 1]
