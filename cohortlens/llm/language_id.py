"""Language of texts from a bidirectional gated recurrent network over bytes.

The network reads a word in both directions and gives every byte a probability for each language; a
document's probabilities are the means over all its letters. The state starts anew at each word, so
equal words of a batch are read once. Training is backpropagation through time in NumPy on a bounded
sample of labelled words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import LOWER, byte_table, flat_bytes, span_hashes, text_slices, word_spans

HIDDEN = 12
LONGEST = 24  # longer words are read in pieces of this length
DOCS_PER_LANGUAGE = 400
WORDS_PER_LANGUAGE = 10_000
EPOCHS = 8
BATCH = 256
NO_LANGUAGE = "und"
# Letters and every byte of a non-ASCII character.
LETTERS = byte_table([*range(0x61, 0x7B), *range(0x80, 0x100)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class GatedReader:
    """One direction: update gate, reset gate and candidate state from the byte and the state."""

    def __init__(self, rng: np.random.Generator):
        self.bytes = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.state = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)).astype(np.float32)

    def read(self, words: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte (length, words, HIDDEN), and what `learn` needs."""
        h = np.zeros((len(words), HIDDEN), np.float32)
        states, steps = [], []
        for column in words.T:
            given, own = self.bytes[column], h @ self.state
            gates = sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            steps.append((column, h, update, reset, new, own[:, 2 * HIDDEN:]))
            h = new + update * (h - new)
            states.append(h)
        return np.stack(states), steps

    def learn(self, steps: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, from the gradient of each state, back through time."""
        by_byte, by_state = np.zeros_like(self.bytes), np.zeros_like(self.state)
        later = np.zeros_like(errors[0])
        for (column, h, update, reset, new, own), error in zip(reversed(steps), errors[::-1]):
            later = later + error
            candidate = later * (1 - update) * (1 - new ** 2)
            gates = np.concatenate([later * (h - new) * update * (1 - update),
                                    candidate * own * reset * (1 - reset)], axis=1)
            np.add.at(by_byte, column, np.concatenate([gates, candidate], axis=1))
            through = np.concatenate([gates, candidate * reset], axis=1)
            by_state += h.T @ through
            later = later * update + through @ self.state.T
        return [by_byte, by_state]


class LanguageNetwork:
    """Both directions and a softmax over the languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [GatedReader(rng), GatedReader(rng)]
        self.out = rng.normal(0, 0.3, (2 * HIDDEN + 1, len(languages))).astype(np.float32)

    def label(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Language probabilities at every byte of equally long words (length, words, languages)."""
        forward, ahead = self.readers[0].read(words)
        backward, back = self.readers[1].read(words[:, ::-1])
        states = np.concatenate([forward, backward[::-1], np.ones((*forward.shape[:2], 1), np.float32)], axis=2)
        logits = states @ self.out
        chances = np.exp(logits - logits.max(axis=2, keepdims=True))
        return chances / chances.sum(axis=2, keepdims=True), states, [ahead, back]

    def weights(self) -> list[np.ndarray]:
        return [self.readers[0].bytes, self.readers[0].state, self.readers[1].bytes, self.readers[1].state, self.out]

    def gradients(self, words: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes."""
        chances, states, steps = self.label(words)
        chances[:, np.arange(len(words)), language] -= 1
        chances /= words.size
        errors = chances @ self.out.T
        return [*self.readers[0].learn(steps[0], errors[:, :, :HIDDEN]),
                *self.readers[1].learn(steps[1], errors[::-1, :, HIDDEN:2 * HIDDEN]),
                np.tensordot(states, chances, axes=([0, 1], [0, 1]))]

    def fit(self, words: list[bytes], language: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> None:
        """Adam steps over batches of equally long words."""
        rng = np.random.default_rng(seed)
        sizes = np.array([len(w) for w in words])
        groups = [(np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), -1), language[at])
                  for at in (np.flatnonzero(sizes == n) for n in np.unique(sizes))]
        mean = [np.zeros_like(w) for w in self.weights()]
        square = [np.zeros_like(w) for w in self.weights()]
        step = 0
        for epoch in range(epochs):
            batches = [(g, at) for g, (w, _) in enumerate(groups)
                       for at in np.array_split(rng.permutation(len(w)), -(-len(w) // BATCH))]
            rate = 0.02 * (1 - epoch / epochs)
            for b in rng.permutation(len(batches)):
                g, at = batches[b]
                step += 1
                for w, m, s, d in zip(self.weights(), mean, square, self.gradients(groups[g][0][at], groups[g][1][at])):
                    m += 0.1 * (d - m)
                    s += 0.01 * (d * d - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)

    def word_sums(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probabilities summed over the bytes of each word."""
        sums = np.zeros((len(starts), len(self.languages)))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for group in np.array_split(at, -(-len(at) // 4096)):
                sums[group] = self.label(data[starts[group][:, None] + np.arange(size)])[0].sum(axis=0)
        return sums


def letter_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as in `word_spans`, those above LONGEST bytes cut into pieces."""
    starts, ends, first = word_spans(data, offsets, LETTERS)
    parts = -(-(ends - starts) // LONGEST)
    owner = np.repeat(np.arange(len(starts)), parts)
    number = np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]
    begin = starts[owner] + number * LONGEST
    return begin, np.minimum(begin + LONGEST, ends[owner]), np.concatenate([[0], np.cumsum(parts)])[first]


def sample_words(docs: DataFrame, learn: str) -> DataFrame:
    """lang, word and count over about DOCS_PER_LANGUAGE labelled documents of each language."""
    rows = docs.where(learn).where("lang is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, size in sizes.items():
        share = int((1 << 30) * min(1.0, DOCS_PER_LANGUAGE / size))
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) < share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = flat_bytes(part["text"])
            data = LOWER[data]
            starts, ends, first = letter_spans(data, offsets)
            text = data.tobytes()
            words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(np.repeat(np.arange(len(part)), np.diff(first)))), pa.array(words, pa.binary())],
                ["lang", "word"])

    return (rows.where(chosen).select("lang", F.col("text").cast("string"))
            .mapInArrow(run, "lang string, word binary").groupBy("lang", "word").count())


def train_network(docs: DataFrame, learn: str) -> LanguageNetwork | None:
    """Fit the network on WORDS_PER_LANGUAGE words drawn by frequency; None without labelled words."""
    table = sample_words(docs, learn).orderBy("lang", "word").toPandas()
    if not len(table):
        return None
    rng = np.random.default_rng(0)
    network = LanguageNetwork(sorted(table["lang"].unique()))
    words, language = [], []
    for number, lang in enumerate(network.languages):
        own = table[table["lang"] == lang]
        drawn = rng.choice(len(own), WORDS_PER_LANGUAGE, p=own["count"] / own["count"].sum())
        words += [bytes(own["word"].iloc[i]) for i in drawn]
        language += [number] * WORDS_PER_LANGUAGE
    network.fit(words, np.array(language))
    return network


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of any script."""
    return any(map(str.isalpha, text or ""))


def identify_languages(docs: DataFrame, held_out: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score (its mean probability) of every document.

    The network learns from text and lang of rows that don't meet the SQL condition `held_out`. Texts
    without a letter, and null, are `und` with score 0, as are all if no row has a language. Repeated
    rows and rows without doc_id get a result each; other columns are ignored.
    """
    held = f"coalesce({held_out}, false)"
    shared = docs.sparkSession.sparkContext.broadcast(train_network(docs, f"not {held}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*(network.languages if network else []), NO_LANGUAGE], dtype=object)
        for part in text_slices(batches, limit=8 << 20):
            data, offsets = flat_bytes(part["text"])
            data = LOWER[data]
            starts, ends, first = letter_spans(data, offsets)
            best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
            if network and len(starts):
                _, at, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                sums = network.word_sums(data, starts[at], (ends - starts)[at])
                doc = np.repeat(np.arange(len(part)), np.diff(first))
                pooled = np.stack([np.bincount(doc, column[inverse], len(part)) for column in sums.T], axis=1)
                letters = np.maximum(1, np.bincount(doc, ends - starts, len(part)))
                found = np.array([n > 0 and has_letter(t) for n, t in zip(np.diff(first), part["text"].to_pylist())])
                best = np.where(found, pooled.argmax(axis=1), best)
                score = np.where(found, np.minimum(1, pooled.max(axis=1) / letters), 0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["held_out"], pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.expr(held).alias("held_out"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              "crc32(cast(doc_id as string)) % 4 = 2")
