"""The byte network: gradients against differences, and accuracy on held-out made-up languages."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.llm.language_id import LanguageNetwork, identify_languages


def test_gradients_equal_finite_differences():
    network = LanguageNetwork(["a", "b", "c"])
    words, language = np.array([[97, 98, 99], [120, 97, 97]], np.uint8), np.array([2, 0])
    for reader in network.readers:
        reader.bytes, reader.state = reader.bytes.astype(float), reader.state.astype(float)
    network.out = network.out.astype(float)
    loss = lambda: -np.log(network.label(words)[0][:, np.arange(2), language]).mean()
    for weight, gradient in zip(network.weights(), network.gradients(words, language)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        assert abs((above - loss()) / 2e-3 - gradient[at]) < 1e-3
        weight[at] += 1e-3


def test_held_out_languages(documents):
    rng = random.Random(2)
    parts = {"xa": ["ka", "lo", "mi"], "xb": ["sch", "ung", "ö"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, make(("xa", "xb")[i % 2]), ("xa", "xb")[i % 2], "s") for i in range(80)]
    rows += [(90, None, "xa", "s"), (91, "12 !?", "xa", "s"), (92, "", None, "s"), (93, "kalo" * 9000, None, None)]
    got = {r.doc_id: r for r in identify_languages(documents(rows), "doc_id % 4 > 1").collect()}
    assert all(got[i].lang_pred == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(80))
    assert [got[i].lang_pred for i in (90, 91, 92, 93)] == ["und", "und", "und", "xa"]
