"""Quality verdicts: word and repetition rules, then a hashed n-gram likelihood ratio.

Two multinomials over hashed one- and two-token grams are estimated, one from trusted documents and one
from the whole corpus. A document's score is the mean log ratio of its grams, so length doesn't matter,
and every document above a fixed threshold is kept. All steps are Spark SQL expressions within a row,
but for the gram counts, whose size is that of the hash table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Java's \s is ASCII white space, from tab to carriage return and the space.
TOKEN = r"\p{Punct}+|[^\p{Punct}\s]+"  # runs of ASCII marks, and of anything else but white space
NO_SYMBOL = r"[^#*$%&|<>]+"
BUCKETS = 1 << 15
PRIOR = 5.0  # expected trusted grams that are added to both counts of a bucket
THRESHOLD = -0.25
MAX_TRUSTED = 20_000  # expected number of trusted documents to learn from, if there are more
LEAST_WORDS = 50


def hashed_grams(docs: DataFrame) -> DataFrame:
    """Rows with `grams`: the hashes of all tokens and of all pairs of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.coalesce(F.col("doc.text").cast("string"), F.lit("")), F.lit(TOKEN), F.lit(0))
    hashed = docs.withColumn("hashes", F.transform(tokens, lambda t: F.xxhash64(t)))
    pairs = F.greatest(F.size("hashes") - 1, F.lit(0))
    return hashed.withColumn("grams", F.concat("hashes", F.zip_with(
        F.slice("hashes", 1, pairs), F.slice("hashes", 2, pairs),
        lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b)))).drop("hashes")


def gram_log_ratios(docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """Log ratio of trusted to corpus frequency for every bucket; 0 without trusted documents.

    All documents count for the corpus. Above `max_trusted` trusted documents (quality 1), a share of
    them by hash counts as trusted, about that many.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    share = int((1 << 30) * min(1.0, max_trusted / max(1, good.count())))
    # At most about max_trusted ids, so they fit every task.
    trusted = F.broadcast(good.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < share)
                          .select("doc_id", F.lit(1).alias("trusted")))
    grams = hashed_grams(docs.select(F.struct("doc_id", "text").alias("doc")))
    counts = (grams.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "grams").join(trusted, "doc_id", "left")
              .select("trusted", F.explode_outer("grams").alias("gram")).where("gram is not null")
              .groupBy(F.col("gram").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket"))
              .agg(F.count("*"), F.count("trusted")).collect())
    every, chosen = sum(r[1] for r in counts), sum(r[2] for r in counts)
    ratios = [0.0] * BUCKETS
    for bucket, n, n_trusted in counts:
        ratios[bucket] = math.log((n_trusted + PRIOR) / (n * chosen / every + PRIOR)) if chosen else 0.0
    return ratios


def with_rules(docs: DataFrame) -> DataFrame:
    """Rows as `doc`, with the counts of the word and repetition rules and base_failed."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    split = docs.select(F.struct(*docs.columns).alias("doc"),
                        F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
                        F.length(F.regexp_replace(text, NO_SYMBOL, "")).cast("long").alias("n_symbols"))
    hashed = split.select(
        "doc", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))).drop("hashes")
    # If any window is repeated, equal ones become neighbours by sorting; then places are put back in order.
    ordered = windows.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = ordered.withColumn("windows", F.sort_array(F.transform(
        F.filter("windows", lambda w, i: (w.hash == F.get("windows", i - 1).hash)
                 | (w.hash == F.get("windows", i + 1).hash)), lambda w: w.at)))
    # Each repeated window adds the words that the one before it doesn't reach.
    covered = F.aggregate(F.transform("windows", lambda at, i: F.least(
        F.lit(3), F.coalesce(at - F.get("windows", i - 1), F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return (repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows as `doc`, with rule counts, base_failed, ratio_score and kept.

    Words are runs without ASCII white space; null counts as empty, which fails the rules. `labels`
    (doc_id, quality) names the trusted documents. A document that passes the rules is kept if its mean
    log ratio is at least `threshold`. Every row gets a verdict, repeats and rows without doc_id too.
    """
    ratios = F.split(F.lit(",".join(f"{r:.6g}" for r in gram_log_ratios(docs, labels))), ",").cast("array<double>")
    scored = hashed_grams(with_rules(docs))
    total = F.aggregate("grams", F.lit(0.0), lambda sum_, gram: sum_ + F.get(
        ratios, gram.bitwiseAND(BUCKETS - 1).cast("int")))
    return (scored.withColumn("ratio_score", total / F.greatest(F.size("grams"), F.lit(1))).drop("grams")
            # The row number is never negative; with it, a filter on `kept` isn't copied into the scan,
            # where it would repeat the whole computation many times over.
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio_score") >= threshold)
                        & (F.monotonically_increasing_id() >= 0)))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                   spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio_score")
