"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon holds word beginnings and whole words that mark toxic texts, learned from labelled rows. So
that the trees see its hits as they will be on new texts, each half of these rows is measured with the
lexicon of the other half. Trees and calibration learn from different rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import text_slices
from cohortlens.session import materialize

MAX_LABELLED = 10_000  # expected number of labelled rows to learn from, if there are more
LEXICON_SIZE = 1000
LEAST_DOCUMENTS = 3
NEAR_WORDS = 5
WORD = re.compile(r"[^\W\d_]+")
SHOUTED = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MARKS = re.compile(r"[!?]")
OBFUSCATED = re.compile(r"[^\W\d_][\d@$*#%&+]+[^\W\d_]|([^\W\d_])\1\1")
# Second person in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch usted "
                          "ustedes ti tus vosotros".split())
FEATURES = ["hit_rate", "hits", "near_second_person", "capitals", "marks", "obfuscated", "words"]


def stems(word: str) -> list[str]:
    """The beginnings of a word, and the whole word."""
    return [word[:k] for k in range(3, min(6, len(word)) + 1)] + [word + "$"]


def stem_counts(labelled: DataFrame) -> DataFrame:
    """For each stem, the documents with it by half and label: clean0, toxic0, clean1, toxic1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=8 << 20):
            counts = [Counter() for _ in range(4)]
            for text, half, toxic in zip(*(part[c].to_pylist() for c in ("text", "half", "toxic"))):
                words = set(WORD.findall((text or "").lower()))
                counts[2 * half + toxic].update({s for w in words for s in stems(w)})
            names = list(set().union(*counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                ["stem", *columns])

    columns = ["clean0", "toxic0", "clean1", "toxic1"]
    return (labelled.select("text", "half", "toxic")
            .mapInArrow(run, "stem string, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("stem").agg(*(F.sum(c).alias(c) for c in columns))
            .where(F.col("toxic0") + F.col("toxic1") >= LEAST_DOCUMENTS))


def choose_lexicon(counts: pd.DataFrame, clean: np.ndarray, toxic: np.ndarray, base: float) -> frozenset[str]:
    """Stems that stand mostly in toxic texts, by how surprising that is under the base rate."""
    share = (toxic + 0.5 * base) / (toxic + clean + 0.5)
    surprise = toxic * np.log(np.maximum(share, 1e-9) / max(base, 1e-9))
    kept = np.flatnonzero((toxic >= LEAST_DOCUMENTS) & (share > max(0.6, 2 * base)) & (surprise > 5))
    return frozenset(counts["stem"].to_numpy()[kept[np.argsort(-surprise[kept], kind="stable")[:LEXICON_SIZE]]])


class Measurer:
    """Dense features of texts under one lexicon."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon
        self.seen: dict[str, bool] = {}

    def hit(self, word: str) -> bool:
        """Whether a word or one of its beginnings is in the lexicon."""
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) > 300_000:
                self.seen.clear()
            found = self.seen[word] = not self.lexicon.isdisjoint(stems(word))
        return found

    def measure(self, text: str | None) -> list[float]:
        """The values of FEATURES."""
        text = text or ""
        words = WORD.findall(text.lower())
        hits = [i for i, w in enumerate(words) if self.hit(w)]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
        count, size = max(1, len(words)), max(1, len(text))
        return [len(hits) / count, float(len(hits)), near / count, len(SHOUTED.findall(text)) / size,
                len(MARKS.findall(text)) / size, len(OBFUSCATED.findall(text)) / count, float(len(words))]


def with_features(docs: DataFrame, lexicons: list[frozenset[str]]) -> DataFrame:
    """Add `features`; the column `lexicon` tells which lexicon measures a row."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measurers = [Measurer(x) for x in shared.value]
        for part in text_slices(batches):
            values = [measurers[k].measure(t) for t, k in zip(part["text"].to_pylist(), part["lexicon"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(part[f.name] for f in kept), pa.array(values, pa.list_(pa.float64()))],
                [*(f.name for f in kept), "features"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{schema}, features array<double>").withColumn("features", array_to_vector("features"))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: str, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score at least 0.5) of every document.

    Labels (doc_id, toxic) of rows that meet the SQL condition `held_out` are never read. Above
    `max_labelled` labelled rows, a share of them by hash is learned from, about that many. Null and
    empty texts are scored like others. Without labels of both kinds every score is the share of toxic
    ones, or 0. Repeated rows and rows without doc_id are scored; other columns are ignored.
    """
    held = F.expr(f"coalesce({held_out}, false)")
    known = (labels.where("doc_id is not null and toxic in (0, 1)").where(~held)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    total = known.count()
    mixed = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30))
    # At most about max_labelled rows, so they fit every task.
    sample = F.broadcast(known.where(mixed < int((1 << 30) * min(1.0, max_labelled / max(1, total)))))
    labelled = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id")
        .select("doc_id", "text", "toxic", (mixed % 2).cast("int").alias("half"),
                (F.floor(mixed / 2) % 3 == 0).alias("calibrate")), "toxicity_labelled")
    sums = {(r.half, r.toxic): r["count"] for r in labelled.groupBy("half", "toxic").count().collect()}
    clean, toxic = (sum(n for (_, t), n in sums.items() if t == k) for k in (0, 1))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held.alias("held_out"))
    base = toxic / max(1, clean + toxic)
    if not clean or not toxic:
        return texts.select("doc_id", "held_out", F.lit(base).alias("score"), F.lit(int(base >= 0.5)).alias("predicted"))
    counts = stem_counts(labelled).orderBy(F.desc(F.col("toxic0") + F.col("toxic1")), "stem").toPandas()
    halves = [(counts[f"clean{h}"].to_numpy(), counts[f"toxic{h}"].to_numpy()) for h in (0, 1)]
    whole = choose_lexicon(counts, halves[0][0] + halves[1][0], halves[0][1] + halves[1][1], base)
    crossed = [choose_lexicon(counts, *halves[1 - h], base) for h in (0, 1)]
    rows = materialize(with_features(labelled.withColumn("lexicon", F.col("half")), crossed)
                       .select("toxic", "calibrate", vector_to_array("features").alias("values")), "toxicity_features")
    rows = rows.select("toxic", "calibrate", array_to_vector("values").alias("features")).coalesce(4)
    # Of very few rows, all may fall into one part; it then serves both purposes.
    one_part = rows.select("calibrate").distinct().count() < 2
    learning, calibrating = (rows, rows) if one_part else (rows.where("not calibrate"), rows.where("calibrate"))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(learning)
    chance = vector_to_array("probability")[1].alias("chance")
    curve = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="score").fit(
        trees.transform(calibrating).select("toxic", chance))
    scored = trees.transform(with_features(texts.withColumn("lexicon", F.lit(0)), [whole]))
    return (curve.transform(scored.select("doc_id", "held_out", chance))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"), "crc32(cast(doc_id as string)) % 5 = 0")
