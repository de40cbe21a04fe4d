"""Text scores from word pairs, words and their spelling by deleted interpolation, next to a word-frequency baseline.

A text is a sequence of words and one end token. The chance of a token mixes its share after the token
before it, its share among all tokens, and the chance of its spelling from triples of bytes, so words that
were never seen have one too. The weight of an order depends on how often its context occurs;
expectation-maximisation sets the weights on tokens whose counts are taken out of the estimates meanwhile.

No word or pair is left out, and no task holds all of them. Documents lie in blocks. Each block sends the keys
of its own words and pairs with their counts to parts of the key range; there they are summed up, and the totals
go back to the blocks that have the key. Byte triples are few, whatever the corpus, and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import LOWER, WHITE_SPACE, expand, flat_bytes, mix, span_hashes, text_slices, word_spans
from cohortlens.session import materialize

EM_STEPS = 50
RATIO_STEPS = 8  # steps of a ratio between two powers of two, when ratios are counted
NOTHING = -(1 << 20)  # stands for a ratio of zero
BLOCK_BYTES = 4 << 20
HASHED_WORDS = 100_000
PART_BYTES = 32 << 20  # text for each part of the key range
LEAST_PARTS = 128
SPACE = 0x20
END = b"\n"  # white space, so no word is equal to it
END_HASH = span_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1])) | np.uint64(1)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then the second ones, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Odd hash of each word, for some words at a time, since hashing takes many times the space of the text."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), HASHED_WORDS):
        some, low = slice(a, a + HASHED_WORDS), starts[a]
        out[some] = span_hashes(data[low:ends[some][-1]], starts[some] - low, ends[some] - low)
    return out | np.uint64(1)


def frequency_bucket(total: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(total, 1)).astype(np.int64)


def fit_weights(ratio: np.ndarray, held: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Weight of an order's own estimate per bucket of context frequency.

    `ratio` has the own estimate of held-out tokens against that of the order below, `held` their number.
    A bucket without any takes its weight from the nearest ones.
    """
    weight, total = np.full(64, 0.5), np.bincount(bucket, held, 64)
    for _ in range(EM_STEPS):
        part = weight[bucket] * ratio
        share = np.bincount(bucket, held * part / (part + 1 - weight[bucket]), 64)
        weight = np.clip(np.divide(share, total, out=weight.copy(), where=total > 0), 1e-4, 0.9999)
    seen = np.flatnonzero(total > 0)
    return np.interp(np.arange(64), seen, weight[seen]) if len(seen) else weight


def interpolate(count: np.ndarray, total: np.ndarray, lower: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Chances from counts, context totals and the chances of the order below.

    A context that was never seen leaves all to the order below.
    """
    weight = np.where(total > 0, weights[frequency_bucket(total)], 0)
    return weight * count / np.maximum(total, 1) + (1 - weight) * lower


class Spelling:
    """Log chances of each byte after the two before it.

    A word starts after two spaces and ends with a space. Bytes outside the corpus share one place in the
    tables, where each of them has the chance of a single one.
    """

    def __init__(self, triples: np.ndarray, learned: np.ndarray, tuning: np.ndarray):
        codes = np.stack([triples >> 16, triples >> 8 & 255, triples & 255])
        names = np.unique(codes)
        self.place = np.zeros(256, np.int64)
        self.place[names] = np.arange(1, len(names) + 1)
        counts, held = np.zeros((2, *[len(names) + 1] * 3))
        counts[tuple(self.place[codes])], held[tuple(self.place[codes])] = learned, tuning
        weights = np.full((3, 64), 0.5)
        self.chances(counts - held, weights, held)
        self.logs = np.log(self.chances(counts, weights)).astype(np.float32)

    @staticmethod
    def chances(counts: np.ndarray, weights: np.ndarray, held: np.ndarray | None = None) -> np.ndarray:
        """Mixed chances of all triples; with held-out counts, the weights are set on the way."""
        out = np.full(counts.shape[-1], 1 / 256)
        for order in range(3):
            shorter = tuple(range(2 - order))
            own = counts.sum(axis=shorter)
            total = np.broadcast_to(own.sum(axis=-1, keepdims=True), own.shape)
            lower = np.broadcast_to(out, own.shape)
            if held is not None:
                some = (held.sum(axis=shorter) > 0) & (total > 0)
                weights[order] = fit_weights(own[some] / total[some] / lower[some], held.sum(axis=shorter)[some],
                                             frequency_bucket(total[some]))
            out = interpolate(own, total, lower, weights[order])
        return out

    def words(self, triples: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        """Chance of each word's spelling, from its triples."""
        a, b, c = self.place[triples >> 16], self.place[triples >> 8 & 255], self.place[triples & 255]
        return np.exp(np.maximum(np.bincount(owner, self.logs[a, b, c], count), -700))


class Block:
    """Distinct words and neighbouring pairs of some texts, and the sorted keys of both: odd ones and even ones."""

    def __init__(self, texts: pa.Array):
        data, offsets = flat_bytes(texts)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, ~WHITE_SPACE)
        hashes, at, inverse = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.n_tokens = np.diff(first) + 1
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), self.n_tokens)
        self.token = np.insert(inverse.astype(np.int32), first[1:], len(at))
        self.words = np.append(hashes, END_HASH)
        self.sizes = np.append((ends - starts)[at], 1)
        self.data = np.append(data[expand(starts[at], (ends - starts)[at])[1]], np.uint8(END[0]))

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Each byte of the distinct words with the two before it, as one number, and the words they belong to."""
        length = self.sizes + 3
        begin = np.cumsum(length) - length
        flat = np.full(int(length.sum()), SPACE, np.int32)
        flat[expand(begin + 2, self.sizes)[1]] = self.data
        owner, end = expand(begin + 2, self.sizes + 1)
        return flat[end - 2] << 16 | flat[end - 1] << 8 | flat[end], owner

    def find_pairs(self) -> None:
        before = np.roll(self.token, 1)  # a text starts after the end of another one
        pairs, at, self.pair = np.unique(mix(self.words[before]) * np.uint64(3) + self.words[self.token],
                                         return_index=True, return_inverse=True)
        self.before, self.after = before[at], self.token[at]
        keys = np.concatenate([self.words, mix(pairs) & ~np.uint64(255)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """Occurrences of each key in the chosen texts."""
        chosen = texts[self.doc]
        return np.concatenate([np.bincount(self.token, chosen, len(self.words)),
                               np.bincount(self.pair, chosen, len(self.before))])[self.order]

    def split(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Totals of the words and of the pairs, from those in the order of the keys."""
        counts = np.empty(len(totals))
        counts[self.order] = totals
        return counts[:len(self.words)], counts[len(self.words):]

    def word_chances(self, words: np.ndarray, n_tokens: float, spelling: Spelling, weights: np.ndarray) -> np.ndarray:
        return interpolate(words, np.full(len(words), n_tokens), spelling.words(*self.triples(), len(words)), weights)


def text_blocks(docs: DataFrame, held_out: str, tuning: str) -> DataFrame:
    """One row per block of documents, and one with a copy of its texts for tuning."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, limit=BLOCK_BYTES):
            for tuning, rows in ((False, part), (True, part.filter(part["tuning"]))):
                if rows.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([tuning]), pa.array([rows["text"].nbytes]),
                         *(pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows[c]) for c in columns)],
                        ["block", "tuning", "n_bytes", *columns])
                    number += 1

    columns = ["doc_id", "held_out", "text"]
    held = F.expr(f"coalesce({held_out}, false)")
    return (docs.select(F.col("doc_id").cast("long"), held.alias("held_out"),
                        (F.expr(f"coalesce({tuning}, false)") & ~held).alias("tuning"), F.col("text").cast("string"))
            .mapInArrow(run, "block long, tuning boolean, n_bytes long, doc_id array<long>, held_out array<boolean>, "
                             "text array<string>"))


def learned_rows(held_out: pa.ListScalar) -> np.ndarray:
    return ~held_out.values.to_numpy(zero_copy_only=False).astype(bool)


def learn_spelling(blocks: DataFrame) -> Spelling:
    """Spelling model of the corpus. There are at most 2**24 triples, and some 100,000 in plain text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, held_out, tuning in zip(batch["text"], batch["held_out"], batch["tuning"].to_pylist()):
                block = Block(texts.values)
                triples, owner = block.triples()
                words = np.bincount(block.token, learned_rows(held_out)[block.doc], len(block.words))
                found, inverse = np.unique(triples, return_inverse=True)
                counts = np.bincount(inverse, words[owner], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts * (not tuning)), pa.array(counts * tuning)],
                                                 ["triple", "learned", "tuning"])

    found = (blocks.select("tuning", "held_out", "text").mapInArrow(run, "triple int, learned long, tuning long")
             .groupBy("triple").agg(F.sum("learned").alias("learned"), F.sum("tuning").alias("tuning"))
             .where("learned > 0").toArrow())
    return Spelling(*(found[c].to_numpy() for c in ("triple", "learned", "tuning")))


def corpus_totals(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block the corpus counts of its keys, in parts of the key range.

    Blocks for tuning get the counts of all tuning texts as well. `n_distinct`, `n_tokens` and `n_tuning` of a
    part stand in one of its rows.
    """
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, tuning, held_out, texts in zip(*(batch[c] for c in ("block", "tuning", "held_out", "text"))):
                block = Block(texts.values)
                block.find_pairs()
                keys, counts = block.keys, block.counts(learned_rows(held_out)).astype(np.int64)
                part, start = np.unique(keys >> shift, return_index=True)
                ends = np.append(start[1:], len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int64)), pa.array([number.as_py()] * len(part)), pa.array([tuning.as_py()] * len(part)),
                     pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(start, ends)], pa.binary()),
                     pa.array([pack(counts[a:b]) for a, b in zip(start, ends)], pa.binary())],
                    ["part", "block", "tuning", "keys", "counts"])

    def add(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in group["keys"]]
        counts = np.concatenate([unpack(x.as_py(), np.int64) for x in group["counts"]])
        tuning = group["tuning"].to_pylist()
        copied = np.repeat(tuning, [len(k) for k in keys])
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        total, held = (np.bincount(inverse, counts * chosen, len(distinct)).astype(np.int64) for chosen in (~copied, copied))
        places = np.split(inverse, np.cumsum([len(k) for k in keys])[:-1])
        is_word, once = distinct % 2 == 1, np.arange(len(keys)) == 0
        return pa.table({
            "block": group["block"], "part": group["part"], "tuning": group["tuning"],
            "totals": pa.array([pack(total[p]) for p in places], pa.binary()),
            "held": pa.array([pack(held[p]) if t else None for p, t in zip(places, tuning)], pa.binary()),
            "n_distinct": once * np.count_nonzero(total[is_word]), "n_tokens": once * total[is_word].sum(),
            "n_tuning": once * held[is_word].sum()})

    return (blocks.select("block", "tuning", "held_out", "text")
            .mapInArrow(send, "part long, block long, tuning boolean, keys binary, counts binary").groupBy("part")
            .applyInArrow(add, "block long, part long, tuning boolean, totals binary, held binary, n_distinct long, "
                               "n_tokens long, n_tuning long"))


def own_totals(rows: pa.Table, column: str = "totals") -> np.ndarray:
    """Totals of a block's keys, in their order."""
    found = sorted(zip(rows["part"].to_pylist(), rows[column].to_pylist()))
    return np.concatenate([unpack(t, np.int64) for _, t in found])


def tuned_weights(blocks: DataFrame, totals: DataFrame, spelling: Spelling, n_tokens: int, n_tuning: int) -> np.ndarray:
    """Weights of words (first row) and of pairs by context frequency, from the texts for tuning of all blocks.

    Tasks count these texts' tokens by context frequency and by the ratio between an order's estimate and that of the
    order below, which is all that the weights depend on.
    """
    weights = np.full((2, 64), 0.5)

    def run(block: pa.Table, rows: pa.Table) -> pa.Table:
        texts = Block(block["text"][0].values)
        texts.find_pairs()
        words, pairs = texts.split(own_totals(rows) - own_totals(rows, "held"))
        if level == 0:
            count, total, occurs = words, np.full(len(words), n_tokens - n_tuning), np.bincount(texts.token)
            lower = spelling.words(*texts.triples(), len(words))
        else:
            count, total, occurs = pairs, words[texts.before], np.bincount(texts.pair)
            lower = texts.word_chances(words, n_tokens - n_tuning, spelling, weights[0])[texts.after]
        seen = total > 0
        with np.errstate(divide="ignore"):
            ratio = np.log2(count[seen] / total[seen] / lower[seen])
        step = np.where(np.isfinite(ratio), np.round(RATIO_STEPS * ratio), NOTHING).astype(np.int64)
        return pa.table({"bucket": frequency_bucket(total[seen]), "step": step, "held": occurs[seen]})

    for level in range(2):
        sides = [t.where("tuning").groupBy("block") for t in (blocks.select("block", "tuning", "text"), totals)]
        found = (sides[0].cogroup(sides[1]).applyInArrow(run, "bucket long, step long, held long")
                 .groupBy("bucket", "step").agg(F.sum("held").alias("held")).toArrow())
        weights[level] = fit_weights(np.exp2(found["step"].to_numpy() / RATIO_STEPS), found["held"].to_numpy(),
                                     found["bucket"].to_numpy())
    return weights


def score_documents(docs: DataFrame, held_out: str, tuning: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    `held_out` is an SQL condition on rows that nothing is learned from. Of the others, those that meet
    `tuning` also set the mixture weights, by counts without them; a few per cent are enough. A condition that is
    null counts as not met. Words are runs without ASCII white space, A-Z in lower case, and every text ends with
    one end token; null counts as empty. `score` is the log10 chance of the text. `base_score` sums
    log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens, with corpus count c, N tokens and V distinct ones;
    `n_known` counts tokens with c > 0. Repeated rows are scored each, and rows without doc_id too; other
    columns are ignored.
    """
    blocks = materialize(text_blocks(docs, held_out, tuning), "text_blocks", large_rows=True)
    size = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    parts = max(LEAST_PARTS, 1 << (size // PART_BYTES).bit_length())
    totals = materialize(corpus_totals(blocks, parts), "corpus_totals", large_rows=True)
    distinct, n_tokens, n_tuning = totals.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_distinct", "n_tokens", "n_tuning"))).first()
    norm = np.log10(n_tokens + 0.5 * (distinct + 1))
    spelling = learn_spelling(blocks)
    weights = tuned_weights(blocks, totals, spelling, n_tokens, n_tuning)

    def run(block: pa.Table, rows: pa.Table) -> pa.Table:
        texts = Block(block["text"][0].values)
        texts.find_pairs()
        words, pairs = texts.split(own_totals(rows))
        single = texts.word_chances(words, n_tokens, spelling, weights[0])
        logs = np.log10(interpolate(pairs, words[texts.before], single[texts.after], weights[1]))
        known, base, score = (np.bincount(texts.doc, x, len(texts.n_tokens)) for x in (
            (words > 0)[texts.token], np.log10(words + 0.5)[texts.token], logs[texts.pair]))
        return pa.table({
            "doc_id": block["doc_id"][0].values, "held_out": block["held_out"][0].values, "n_tokens": texts.n_tokens,
            "n_known": known.astype(np.int64), "train_tokens": np.full(len(known), n_tokens),
            "base_score": base - texts.n_tokens * norm, "score": score})

    scored = blocks.where("not tuning").select("block", "doc_id", "held_out", "text")
    return (scored.groupBy("block").cogroup(totals.where("not tuning").select("block", "part", "totals").groupBy("block"))
            .applyInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents from a model that learns from four fifths of them."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           "crc32(cast(doc_id as string)) % 5 = 1", "pmod(xxhash64(doc_id), 20) = 0")
