"""Stretches of text that repeat themselves with a fixed period, found through a dictionary of basic factors.

A basic factor is a stretch of 2**k words. Factors of one length get equal numbers where their words are
equal, computed from the numbers of their halves. Where a factor comes back within twice its length, the
distance is proposed as a period, and steps of factor lengths extend the proposal in both directions as far
as the period holds. Proposals of one run end up at the same place, where only the smallest period stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import WHITE_SPACE, expand, flat_bytes, mix, span_hashes, text_slices, word_spans

LEAST_WORDS = 12
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def proposals(places: np.ndarray, keys: np.ndarray, length: int) -> list[np.ndarray]:
    """Places and distances where a factor comes back within twice its length.

    Places of one factor come in order. Those closer than half its length form arithmetic progressions, at
    most four of them within twice the length. Inside a progression the next place proposes the period;
    between two of them every place does, by its distance to the end of the other one. Two places further
    inside have the same distance as a pair that includes an end.
    """
    gap, same = np.diff(places), keys[1:] == keys[:-1]
    soon = np.flatnonzero(same & (gap <= 2 * length))
    found = [np.stack([places[soon], gap[soon]])]
    ends = np.flatnonzero(np.append(~(same & (gap <= length // 2)), True)) if len(places) else soon
    own = np.searchsorted(ends, np.arange(len(places)))
    for step in (-4, -3, -2, -1, 1, 2, 3, 4):
        place = np.flatnonzero((own + step >= 0) & (own + step < len(ends)))
        end = ends[own[place] + step]
        near = (keys[place] == keys[end]) & (np.abs(places[place] - places[end]) <= 2 * length)
        place, end = places[place[near]], places[end[near]]
        found.append(np.stack([np.minimum(place, end), np.abs(place - end)]))
    return found


def basic_factors(words: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Numbers of the factors of each length, and the places and distances where one comes back soon.

    A factor that occurs once has a negative number of its own, and so have all longer ones around it;
    only the others take part in the next length.
    """
    size, places, keys = len(words), np.arange(len(words)), words
    levels, found = [], [np.empty((2, 0), np.int64)]
    while len(places):
        length = 1 << len(levels)
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        same = keys[1:] == keys[:-1]
        if 3 * length >= least or 3 * 2 * length > least:
            found += proposals(places, keys, length)
        again = np.zeros(len(places) + 1, bool)
        again[1:-1] = same
        repeated = again[1:] | again[:-1]
        numbers = np.arange(-1, -size - 1, -1)
        numbers[places[repeated]] = np.cumsum(~again[:-1])[repeated]
        levels.append(numbers)
        places = np.sort(places[repeated])
        places = places[places < size - length]
        places = places[numbers[places + length] >= 0]
        keys = numbers[places] * (size + 1) + numbers[places + length]
    return levels, *np.concatenate(found, axis=1)


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from places a and b on (b > a), or before them."""
    a, b, size = a.copy(), b.copy(), len(levels[0])
    start = a.copy()
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        at = np.flatnonzero(b + step <= size if forward else a >= step)
        back = 0 if forward else step
        jump = at[levels[k][a[at] - back] == levels[k][b[at] - back]]
        a[jump] += step if forward else -step
        b[jump] += step if forward else -step
    return np.abs(a - start)


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period, in a sequence of word numbers.

    A run has at least `least` words and two periods, and no neighbouring word continues its period.
    """
    levels, places, periods = basic_factors(words, least)
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    # Neighbouring places with one distance lie in one run.
    first = np.ones(len(places), bool)
    first[1:] = (np.diff(places) != 1) | (np.diff(periods) != 0)
    places, periods = places[first], periods[first]
    if not len(places):
        return places, places, periods
    starts = places - shared_words(levels, places, places + periods, forward=False)
    ends = places + periods + shared_words(levels, places, places + periods, forward=True)
    long = ends - starts >= np.maximum(least, 2 * periods)
    starts, ends, periods = starts[long], ends[long], periods[long]
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    first = np.ones(len(starts), bool)
    first[1:] = (np.diff(starts) != 0) | (np.diff(ends) != 0)
    starts, ends, periods = starts[first], ends[first], periods[first]
    order = np.lexsort((periods, starts))
    return starts[order], (ends - starts)[order], periods[order]


def collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Texts of the kept words, joined by one space."""
    sizes = np.where(kept, ends - starts + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[first]
    flat = np.append(data, np.uint8(0x20))[np.minimum(expand(starts, sizes)[1], len(data))]
    last = np.cumsum(sizes[kept]) - 1
    flat[last] = 0x20
    # The space after a text's last word goes.
    filled = np.flatnonzero(np.diff(bounds))
    keep = np.ones(len(flat), bool)
    keep[bounds[filled + 1] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat[keep])]).cast(pa.string())


def runs_of_texts(ids: pa.Array, texts: pa.Array, least: int) -> pa.RecordBatch:
    data, offsets = flat_bytes(texts)
    starts, ends, first = word_spans(data, offsets, ~WHITE_SPACE)
    counts = np.diff(first)
    # Words of different texts are never equal, so no run goes from one text into the next.
    words = span_hashes(data, starts, ends) ^ mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts))
    begin, length, period = periodic_runs(words, least)
    owner = np.searchsorted(first, begin, side="right") - 1
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, begin + period, 1)
    np.add.at(depth, begin + length, -1)
    runs = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds), runs),
         collapse(data, starts, ends, first, np.cumsum(depth)[:-1] == 0)],
        ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every document.

    Words are runs without ASCII white space; case counts. `runs` lists start (word number from 0), length
    and smallest period, by start and period. `collapsed` has the text's words joined by one space, without
    those that any run repeats after its first period. Null and empty texts have no words. Rows are kept
    as they are, repeated ones and those without doc_id included; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield runs_of_texts(part["doc_id"], part["text"], least)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and the collapsed text.

    Of equally long runs the one with the smallest start counts, then the smallest period; a text without
    runs has nulls there.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                         F.sha2(listed, 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("top.col2")).alias("start"), F.col("top.length"),
                    (-F.col("top.col3")).alias("period"),
                    F.expr("1000 * top.length div -top.col3").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
