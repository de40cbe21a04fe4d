"""Byte-pair encoding by guess and check, and decoding, with tokenizer files that mark word ends.

Every word is first cut greedily into the longest tokens. Such a guess is right if no merge would have
crossed a boundary between two neighbouring tokens, which is checked for all boundaries at once by undoing
the merges of both sides, latest first. Only words with a failing boundary are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlens.llm.textbatch import WHITE_SPACE, expand, flat_bytes, mix, powers, span_hashes, text_slices, word_spans

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = 256  # symbol after the last byte of a word
FILTER_BITS = 22
LONG_WORD = 64  # symbols


def byte_of_letter() -> dict[int, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves; the other bytes have the letters from U+0100 on.
    """
    visible = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: b for b in visible} | {0x100 + i: b for i, b in enumerate(hidden)}


class Merges:
    """Tokens in the order of their merges: single symbols first, then each merge's result."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str):
        letters = byte_of_letter()
        single = {**{chr(c): [b] for c, b in letters.items()}, **{chr(c) + suffix: [b, WORD_END] for c, b in letters.items()}}
        names = [n for n in single if n in vocabulary]
        if len(names) < len(single):
            raise ValueError("the vocabulary lacks some bytes")
        number = {n: i for i, n in enumerate(names)}
        symbols = [single[n] for n in names]
        self.n_single = len(names)
        self.first, self.second = list(range(len(names))), list(range(len(names)))
        for left, right in merges:
            name = left + right
            if name in number:
                raise ValueError(f"two merges make {name!r}")
            number[name] = len(symbols)
            self.first.append(number[left])
            self.second.append(number[right])
            symbols.append(symbols[number[left]] + symbols[number[right]])
        self.first, self.second = np.array(self.first), np.array(self.second)
        self.size = len(symbols)
        self.ids = np.array([vocabulary[n] for n in number], np.int32)
        self.inner, self.last = (np.array([number[chr(c) + end] for c in sorted(letters, key=letters.get)]) for end in ("", suffix))
        merged = np.arange(self.n_single, self.size)
        keys = self.first[merged] * self.size + self.second[merged]
        order = np.argsort(keys)
        self.pair_keys, self.pair_results = keys[order], merged[order]
        self.pairs = dict(zip(keys.tolist(), merged.tolist()))
        self._index_prefixes(symbols)

    def _index_prefixes(self, symbols: list[list[int]]) -> None:
        """Keys of all beginnings of tokens that merging can make, with the token or -1."""
        makes = np.ones(self.size, bool)
        merged = np.arange(self.n_single, self.size)
        makes[merged] = self.apart(self.first[merged], self.second[merged], merged)
        first, second = self.first.tolist(), self.second.tolist()
        for i in merged.tolist():
            makes[i] &= makes[first[i]] and makes[second[i]]
        sizes = np.array([len(s) for s in symbols])
        flat = np.concatenate([np.array(s, np.uint64) for s in symbols])
        starts = np.cumsum(sizes) - sizes
        used = np.flatnonzero(makes)
        owner, length = expand(np.ones(len(used), np.int64), sizes[used])
        keys = span_hashes(flat, starts[used][owner], starts[used][owner] + length)
        token = np.where(length == sizes[used][owner], used[owner], -1)
        order = np.lexsort((-token, keys))
        first_of = np.append(True, np.diff(keys[order]) != 0)
        self.prefix_keys, self.prefix_tokens = keys[order][first_of], token[order][first_of]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.prefix_keys >> np.uint64(64 - FILTER_BITS)] = True

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the merge of each pair of tokens; `size`, more than any, if there is none."""
        keys = left * self.size + right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_results[place], self.size)

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge before number `until` crosses the boundary between two tokens."""
        out = np.ones(len(left), bool)
        at = np.arange(len(left))
        while len(at):
            crossed = self.joined(left, right) < until
            out[at[crossed]] = False
            go = ~crossed & (np.maximum(left, right) >= self.n_single)
            at, left, right = at[go], left[go], right[go]
            # The later merge is undone; of two equal ones the right one is the later. Before that, a merge with
            # the same number as the right one would have come first, as it lies further left.
            from_left = left > right
            until = np.where(from_left, left, right + 1)
            left, right = np.where(from_left, self.second[left], left), np.where(from_left, right, self.first[right])
        return out

    def longest(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest token from each symbol on and its length; `ends` is each symbol's word end.

        A word's last byte never goes without its end mark.
        """
        up, down = powers(1 << max(20, (len(symbols) + 1).bit_length()))
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)], out=sums[1:])
        token, size = np.zeros(len(symbols), np.int64), np.ones(len(symbols), np.int64)
        at, length = np.arange(len(symbols)), 0
        while len(at):
            length += 1
            at = at[at + length <= ends[at]]
            keys = mix((sums[at + length] - sums[at]) * down[at])
            some = self.maybe[keys >> np.uint64(64 - FILTER_BITS)]
            at, keys = at[some], keys[some]
            place = np.minimum(np.searchsorted(self.prefix_keys, keys), len(self.prefix_keys) - 1)
            some = self.prefix_keys[place] == keys
            at, found = at[some], self.prefix_tokens[place[some]]
            whole = (found >= 0) & (at + length != ends[at] - 1)
            token[at[whole]], size[at[whole]] = found[whole], length
        return token, size

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of words, given as their bytes and lengths, and how many each word has."""
        if not len(sizes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        symbols = np.insert(data.astype(np.int64), np.cumsum(sizes), WORD_END)
        sizes = sizes + 1
        ends = np.cumsum(sizes)
        token, length = self.longest(symbols, np.repeat(ends, sizes))
        # One word's last token ends where the next word starts, so one walk visits all tokens.
        steps, at, places = length.tolist(), 0, []
        while at < len(steps):
            places.append(at)
            at += steps[at]
        places = np.array(places)
        token, word = token[places], np.searchsorted(ends, places, side="right")
        inner = np.flatnonzero(word[1:] == word[:-1])
        fine = self.apart(token[inner], token[inner + 1], np.full(len(inner), self.size))
        failing = np.unique(word[inner[~fine]])
        counts = np.bincount(word, minlength=len(sizes))
        starts = np.cumsum(counts) - counts
        pool = [token]
        short = sizes[failing] <= LONG_WORD
        for some, merge in ((failing[short], self.merge_short), *((np.array([w]), self.merge_long) for w in failing[~short])):
            parts = self.last[symbols[ends[some] - 2]]
            parts = np.insert(self.inner[symbols[expand(ends[some] - sizes[some], sizes[some] - 2)[1]]],
                              np.cumsum(sizes[some] - 2), parts)
            merged, counts[some] = merge(parts, sizes[some] - 1)
            starts[some] = sum(map(len, pool)) + np.cumsum(counts[some]) - counts[some]
            pool.append(merged)
        return np.concatenate(pool)[expand(starts, counts)[1]], counts

    def merge_short(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words: in each round, every word's earliest merge at its leftmost place."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.append(self.joined(parts[:-1], parts[1:]), self.size)
        ranks[np.cumsum(sizes) - 1] = self.size
        while len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, first)
            at = np.flatnonzero((ranks == np.repeat(best, np.diff(first, append=len(word)))) & (ranks < self.size))
            at = at[np.diff(word[at], prepend=-1) > 0]
            if not len(at):
                break
            parts[at] = ranks[at]
            kept = np.ones(len(parts), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            parts, word, ranks = parts[kept], word[kept], ranks[kept]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(parts) - 1)
                ranks[left] = np.where((word[left] == word[right]) & (right > left), self.joined(parts[left], parts[right]), self.size)
        return parts, np.bincount(word, minlength=len(sizes))

    def merge_long(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of one long word, whose next merge comes from a heap."""
        waiting = [(m, i) for i, m in enumerate(self.joined(parts[:-1], parts[1:]).tolist()) if m < self.size]
        heapq.heapify(waiting)
        pairs, parts = self.pairs, parts.tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        while waiting:
            made, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] < 0 or j == len(parts) or pairs.get(parts[i] * self.size + parts[j]) != made:
                continue
            parts[i], parts[j], after[i] = made, -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (m := pairs.get(parts[a] * self.size + parts[b])) is not None:
                    heapq.heappush(waiting, (m, a))
        merged = np.array([p for p in parts if p >= 0])
        return merged, np.array([len(merged)])


class WordEncoder:
    """A tokenizer file's rules: special strings, normal form, words and merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, cutter = content["model"], content["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or content["decoder"] or cutter["type"] != "Split":
            raise ValueError(f"{path} is no byte-pair tokenizer that marks word ends, splits by a pattern and has no decoder")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.word = regex.compile(cutter["pattern"]["Regex"])
        self.newer = self.newer_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_ids = list(special.values())
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        self.special_numbers = {name: i for i, name in enumerate(special)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model["end_of_word_suffix"])
        names = {i: t for t, i in (model["vocab"] | special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def newer_letters(self) -> set[str]:
        """Letters and numbers that the tokenizer's own, older character table takes for other signs."""
        every = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])))
        text = " ".join("." + c for c in every)
        return {text[b - 1] for _, (a, b) in self.cutter.pre_tokenize_str(text) if b - a == 2}

    def cut(self, text: str) -> list[str]:
        if self.newer.isdisjoint(text):
            return self.word.findall(text)
        return [text[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(text)]

    def chunk_words(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct words, the words of all chunks as indices of them, and how many words each chunk has.

        A special string counts as a word; its index is -1 for the first one of the file, -2 for the second.
        Two signs that the chunks don't have stand for the ends of chunks and for special strings.
        """
        text = "".join(chunks)
        end, marked = (c for c, _ in zip((chr(c) for c in range(0xE000, 0xF900) if chr(c) not in text), range(2)))
        text = f" {end} ".join([*chunks, ""])
        special = [-1 - self.special_numbers[s] for s in self.special.findall(text)]
        if special:
            text = self.special.sub(f" {marked} ", text)
        index, words = pd.factorize(np.array(self.cut(self.normalizer.normalize_str(text)), object))
        words = words.tolist()
        if special:
            index[index == words.index(marked)] = special
        ends = np.flatnonzero(index == words.index(end))
        return words, np.delete(index, ends), np.diff(ends - np.arange(len(ends)), prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number of ids per text."""
        data, offsets = flat_bytes(texts)
        starts, ends, first = word_spans(data, offsets, ~WHITE_SPACE)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        _, at, chunk = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words, index, per_chunk = self.chunk_words([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        spelled = [w.encode() for w in words]
        token, counts = self.merges.encode(np.frombuffer(b"".join(spelled), np.uint8), np.array([len(s) for s in spelled]))
        ids = np.concatenate([self.merges.ids[token], self.special_ids[::-1]]).astype(np.int32)
        counts = np.concatenate([counts, np.ones(len(self.special_ids), np.int64)])
        places = np.cumsum(counts) - counts
        # From distinct words to distinct chunks, and from these to texts.
        used = counts[index]
        ids = ids[expand(places[index], used)[1]]
        bounds = np.concatenate([[0], np.cumsum(used)])[np.concatenate([[0], np.cumsum(per_chunk)])]
        sizes = np.diff(bounds)[chunk]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        return ids[expand(bounds[:-1][chunk], sizes)[1]], np.diff(totals[first])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Names of the tokens of each id sequence, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(token_ids.offsets, self.names.take(token_ids.values)), " ")


def encode_words(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, token_ids, n_tokens and `decoded` of every document.

    `decoded` has the names of the text's tokens, joined by spaces: these files keep no white space, so ids
    don't give back the text itself. Special strings of the file count wherever they occur in a text. Null
    and empty texts have no ids. Rows are kept as they are, repeated ones and those without doc_id included;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, counts = shared.value.encode(part["text"])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            token_ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part["doc_id"], token_ids, pa.array(counts), shared.value.decode(token_ids)],
                                             ["doc_id", "token_ids", "n_tokens", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, decoded string"))


def decode_words(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and `decoded` of stored ids; missing ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], shared.value.decode(batch["token_ids"])], ["doc_id", "decoded"])

    return (encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
            .mapInArrow(run, "doc_id long, decoded string"))


def word_tokens_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return (encode_words(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
            .select("doc_id", "n_tokens", F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
