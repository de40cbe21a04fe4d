"""Near-duplicate groups by 64-bit SimHash fingerprints, compared exactly in tiles.

Texts with one fingerprint count as one node. Two fingerprints at most `radius` bits apart agree
in at least one of `radius + 1` bit fields, in two of `radius + 2` fields, and so on. Every such choice
of fields deals the nodes into groups, and only rows of a group are compared: by NumPy exclusive-or and bit counts over tiles sorted by population
count, leaving out tile pairs whose population counts differ by more than the radius. A group
above the tile size is split, and each pair of its parts is a task of its own. More fields make longer
keys, so groups stay small however many nodes there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.textbatch import text_slices
from cohortlens.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
GROUP_ROWS = 4096  # rows of a group, or of one part of a larger group
TILE_ROWS = 256


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of `words` words, repeats included; of all words if there are fewer."""
    found = text.lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        return [digest(joined, SEED)]
    return [digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[words - 1:])]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """Fingerprint per list: a bit is set if it is set in over half of the hashes."""
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    out = np.zeros(len(hashes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        flat = np.array([x for h in hashes for x in h], dtype=">u8")
        bits = np.unpackbits(flat.view(np.uint8)).reshape(-1, 64)
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * counts > sizes[full, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) per row; a text without words, or null, has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 20):
            texts = part["text"].cast(pa.binary()).to_pylist()
            prints = majority_bits([shingle_hashes(t or b"", shingle_words) for t in texts])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def tile_links(rows: np.ndarray, cols: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row number with its linked column numbers; both arrays sorted by population count."""
    row_bits, col_bits = np.bitwise_count(rows), np.bitwise_count(cols).astype(np.int16)
    for top in range(0, len(rows), TILE_ROWS):
        tile = rows[top:top + TILE_ROWS]
        least, most = int(row_bits[top]), int(row_bits[top + len(tile) - 1])
        left = int(np.searchsorted(col_bits, least - radius))
        right = int(np.searchsorted(col_bits, most + radius, side="right"))
        if left == right:
            continue
        near = np.bitwise_count(tile[:, None] ^ cols[None, left:right]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            yield top + int(i), left + np.flatnonzero(near[i])


def group_links(group: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links of one group, or between two parts of it, as one link from each node to its root."""
    prints = group["fingerprint"].to_numpy().view(np.uint64)
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, nodes = prints[order], group["fingerprint"].to_numpy()[order]
    part = group["part"].to_numpy()[order]
    rows = np.flatnonzero(part == group["low"].iloc[0])
    cols = np.flatnonzero(part == group["high"].iloc[0])
    label = np.arange(len(nodes))
    for i, near in tile_links(prints[rows], prints[cols], radius):
        found = np.unique(label[np.append(cols[near], rows[i])])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    root = pd.Series(nodes).groupby(label).transform("min").to_numpy()
    return pd.DataFrame({"a": nodes[root < nodes], "b": root[root < nodes]})


def agreeing_bits(radius: int, bits: int) -> list[int]:
    """Masks of at least `bits` bits; fingerprints within the radius are equal under one of them.

    Up to three fields go together, which gives 27 bits for a radius of 4.
    """
    for together in (1, 2, 3):
        fields = radius + together
        width = 64 // fields
        if bits <= together * width:
            break
    used = min(width, -(-bits // together))
    return sorted({sum(((1 << used) - 1) << (f * width) for f in chosen) for chosen in combinations(range(fields), together)})


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bits: int | None = None) -> DataFrame:
    """Links (a, b), a > b, that connect all distinct fingerprints within `radius` bits.

    By default the keys have so many `bits` that an average group has at most GROUP_ROWS rows.
    """
    if bits is None:
        bits = (prints.count() // GROUP_ROWS).bit_length()
    masks = [m - (1 << 64) if m >> 63 else m for m in agreeing_bits(radius, bits)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("field", "value"))
    large = (keyed.groupBy("field", "value").agg(F.ceil(F.count("*") / F.lit(GROUP_ROWS)).cast("int").alias("parts"))
             .where("parts > 1"))
    dealt = (keyed.join(large, ["field", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    return (dealt.select("field", "value", "low", "high", "part", "fingerprint")
            .groupBy("field", "value", "low", "high")
            .applyInPandas(lambda group: group_links(group, radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents link if their fingerprints differ in at most `radius` bits; component_id is the
    smallest doc_id that links reach. Null and word-free texts have fingerprint 0 and link like
    others, and so do rows without doc_id; a group in which no row has one has no component_id.
    A repeated row comes back as often as it is there. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash_fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash_nodes")
    links = connected_components(fingerprint_links(nodes.select("fingerprint"), radius))
    linked = (nodes.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint")
              .select("fingerprint", "component", "least"))
    named = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    component = linked.join(named, "component").select("fingerprint", "component_id")
    whole = (nodes.join(component, "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")))
    return (prints.join(whole, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups over all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
