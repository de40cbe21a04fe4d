"""SentencePiece encoding by batched Viterbi search in NumPy, and exact decoding.

Distinct words of equal length advance together: the hashes of all their substrings probe the sorted
piece keys, and one vectorised maximum per byte position stores the length of the best last piece.
Spaces belong to the piece that follows them, and a text starts as if after a space, so that its first
word gets the same pieces as any other. Bytes outside all pieces have pieces of their own, so the ids
give back every text byte for byte.

Scripts without spaces are cut where no piece reaches across, which changes no best path. A run in
which pieces overlap everywhere, such as one letter a million times, is searched byte by byte in
windows: memory stays small, but it takes some 10 seconds a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import expand, flat_bytes, powers, span_hashes, text_slices
from cohortlens.llm.vocabulary import WORD_MARK, Vocabulary, read_vocabulary

SPACE = 0x20
CELLS = 1 << 21  # piece scores held at once: words x length x piece length
FILTER_BITS = 20
LONG_WORD = 64  # longer ones are cut further where possible
WINDOW = 1 << 14  # bytes of a word whose piece scores are held at once


class Encoder:
    """Sorted piece keys with scores and ids, and the bytes of every id."""

    def __init__(self, vocabulary: Vocabulary):
        text = {piece.decode().replace(WORD_MARK, " ").encode(): piece for piece in vocabulary.scores}
        names = list(text)
        sizes = np.array([len(n) for n in names])
        self.longest = int(sizes.max())
        data = np.frombuffer(b"".join(names), np.uint8)
        ends = np.cumsum(sizes)
        keys = self._keys(data, ends - sizes, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.scores = np.array([vocabulary.scores[text[n]] for n in names], np.float32)[order]
        self.ids = np.array([vocabulary.ids[text[n]] for n in names], np.int32)[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.byte_score = np.float32(vocabulary.byte_score)
        by_id = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        by_id |= {vocabulary.ids[text[n]]: n for n in names}
        known = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.piece_bytes = np.frombuffer(b"".join(known), np.uint8)
        self.piece_sizes = np.array([len(k) for k in known])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes

    @staticmethod
    def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = powers(1 << 20)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
        return (sums[ends] - sums[starts]) * down[starts]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are pieces, as indices into `keys`, and where these pieces are."""
        at = np.flatnonzero(self.maybe[keys >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[place] == keys[at]
        return at[same], place[same]

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of equally long words (a row of bytes each) and the number of ids per word."""
        count, size = words.shape
        width = min(self.longest, size)
        rows = np.arange(count)
        up, down = powers(max(1 << 20, 1 << size.bit_length()))
        sums = np.zeros((count, size + 1), np.uint64)
        np.cumsum((words.astype(np.uint64) + np.uint64(1)) * up[:size], axis=1, out=sums[:, 1:])
        back = np.zeros((count, size), np.int32)
        best = np.full((count, width), -np.inf, np.float32)
        best[:, -1] = 0
        for begin in range(0, size, WINDOW):
            stop = min(size, begin + WINDOW)
            # score[e, w, j]: the piece that ends after byte begin + e and is width - j bytes long.
            score = np.full((stop - begin, count, width), -np.inf, np.float32)
            score[:, :, width - 1] = self.byte_score
            for length in range(1, min(width, stop) + 1):
                low = max(0, begin + 1 - length)
                high = stop + 1 - length
                at, place = self.find(((sums[:, low + length:stop + 1] - sums[:, low:high]) * down[low:high]).ravel())
                word, start = np.divmod(at, high - low)
                score[low + start + length - 1 - begin, word, width - length] = self.scores[place]
            # Sums start anew in every window, so that they stay exact in long words.
            best = np.concatenate([best[:, -width:] - best[:, -1:],
                                   np.full((count, stop - begin), -np.inf, np.float32)], axis=1)
            for end in range(stop - begin):
                total = best[:, end:end + width] + score[end]
                choice = total.argmax(axis=1)
                best[:, end + width] = total[rows, choice]
                back[:, begin + end] = width - choice
        last = np.zeros((count, size), dtype=bool)
        at = np.full(count, size - 1)
        while len(rows):
            last[rows, at] = True
            at = at - back[rows, at]
            rows, at = rows[at >= 0], at[at >= 0]
        word, end = np.nonzero(last)
        start = end + 1 - back[word, end]
        ids = self.byte_ids[words[word, end]]
        found, place = self.find((sums[word, end + 1] - sums[word, start]) * down[start])
        ids[found] = self.ids[place]
        return ids, np.bincount(word, minlength=count)

    def fixed_cuts(self, word: np.ndarray) -> np.ndarray:
        """Positions inside a word that no piece reaches across; every segmentation cuts there."""
        up, down = powers(max(1 << 20, 1 << len(word).bit_length()))
        sums = np.zeros(len(word) + 1, np.uint64)
        np.cumsum((word.astype(np.uint64) + np.uint64(1)) * up[:len(word)], out=sums[1:])
        edges = np.zeros(len(word) + 1, np.int32)
        for length in range(2, min(self.longest, len(word)) + 1):
            start, _ = self.find((sums[length:] - sums[:-length]) * down[:len(word) - length + 1])
            edges[start + 1] += 1
            edges[start + length] -= 1
        return np.flatnonzero(np.cumsum(edges)[1:-1] == 0) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in order, and the number of ids per text; empty texts have none."""
        data, offsets = flat_bytes(texts)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], SPACE)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        first = np.zeros(len(data) + 1, dtype=bool)
        first[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        first[offsets] = True
        cuts = np.flatnonzero(first)
        for i in np.flatnonzero(np.diff(cuts) > LONG_WORD):
            first[cuts[i] + self.fixed_cuts(data[cuts[i]:cuts[i + 1]])] = True
        cuts = np.flatnonzero(first)
        starts, ends = cuts[:-1], cuts[1:]
        _, at, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[at]
        order = np.argsort(sizes, kind="stable")
        ids, counts = [], np.zeros(len(at), np.int64)
        lengths, begins = np.unique(sizes[order], return_index=True)
        for length, words in zip(lengths.tolist(), np.split(order, begins[1:])):
            step = max(1, CELLS // (length * min(length, self.longest)))
            for i in range(0, len(words), step):
                group = words[i:i + step]
                found, counts[group] = self.segment(data[starts[at[group]][:, None] + np.arange(length)])
                ids.append(found)
        places = np.zeros(len(at), np.int64)
        places[order] = np.cumsum(counts[order]) - counts[order]
        used = counts[inverse]
        flat = np.concatenate(ids)[expand(places[inverse], used)[1]] if ids else np.empty(0, np.int32)
        ends_of = np.concatenate([[0], np.cumsum(used)])
        return flat, np.diff(ends_of[np.searchsorted(starts, offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of id sequences, without the space that encoding puts before each."""
        sizes = self.piece_sizes[ids]
        data = self.piece_bytes[expand(self.piece_starts[ids], sizes)[1]]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        marked = np.diff(ends) > 0
        marked[marked] = data[ends[:-1][marked]] == SPACE
        data = np.delete(data, ends[:-1][marked])
        ends = ends - np.concatenate([[0], np.cumsum(marked)])
        return pa.Array.from_buffers(pa.large_string(), len(counts),
                                     [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, token_ids, n_tokens and `restored` of every document.

    `restored` tells whether decoding the ids gave back the text. Null and empty texts have no ids.
    Rows are kept as they are, repeats and missing ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, counts = shared.value.encode(part["text"])
            text = pc.fill_null(part["text"], "").cast(pa.large_string())
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(counts),
                 pc.equal(shared.value.decode(ids, counts), text)],
                ["doc_id", "token_ids", "n_tokens", "restored"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, restored boolean"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and text of encoded documents; missing ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch["token_ids"]), 0).to_numpy(zero_copy_only=False)
            ids = pc.list_flatten(batch["token_ids"]).to_numpy(zero_copy_only=False)
            text = shared.value.decode(ids, counts.astype(np.int64)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], text], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encode_documents_job(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Piece ids of all documents."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary(vocabulary_path))
