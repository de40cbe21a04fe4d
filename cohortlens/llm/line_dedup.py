"""Removal of boilerplate: lines that stand on several sites.

The spread of a line is its number of distinct sites, estimated by HyperLogLog sketches that merge in a
partial aggregation, so a line of a third of all rows costs no task more than others. Lines near the
threshold get an exact count. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import materialize

LEAST_SITES = 3
LEAST_WORDS = 5
WHITE_SPACE = " \t\n\v\f\r"
SKETCH_BITS = 11  # standard error 2.3 %
MARGIN = 0.15  # estimates this close to the threshold are counted exactly


def line_table(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """row (a hash of id and text), place, line (a hash) and site of every line with enough words."""
    return (docs.select(F.xxhash64(docs["doc_id"], docs["text"]).alias("row"), F.col("source").alias("site"),
                        F.posexplode(F.split(docs["text"].cast("string"), "\n")).alias("place", "text"))
            .where(F.regexp_count("text", F.lit(r"\S+")) >= least_words)
            .select("row", "place", F.xxhash64(F.btrim("text", F.lit(WHITE_SPACE))).alias("line"),
                    F.coalesce(F.col("site").cast("string"), F.lit("")).alias("site")))


def boilerplate_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """line and its first occurrence (row, place) for every line on at least `least_sites` sites."""
    spread = materialize(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
                                  F.min(F.struct("row", "place")).alias("first"))
        .where(F.col("sites") >= least_sites * (1 - MARGIN) - 1), "line_spread")
    near = F.col("sites") <= least_sites * (1 + MARGIN) + 1
    exact = (lines.select("line", "site").distinct().join(spread.where(near).select("line", "first"), "line")
             .groupBy("line", "first").count().where(F.col("count") >= least_sites))
    return spread.where(~near).select("line", "first").union(exact.select("line", "first"))


def remove_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of `docs` without boilerplate lines, and n_removed_lines.

    A line of at least `least_words` words that stands on `least_sites` sites or more (column source;
    null is a site of its own) goes everywhere but at one occurrence, so no text is lost to the corpus.
    White space around a line doesn't count. n_chars, if there, follows the new text. Null texts stay
    null, repeated rows all lose or keep the same lines, and rows are never dropped.
    """
    lines = materialize(line_table(docs, least_words), "lines")
    removed = (lines.join(boilerplate_lines(lines, least_sites), "line")
               .where(F.struct("row", "place") != F.col("first")).select("row", "place").distinct()
               .groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("places")))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(docs["doc_id"], docs["text"]).alias("row"))
    split = (rows.join(removed, "row", "left")
             .select("doc", "places", F.when(F.col("places").isNotNull(), F.split("doc.text", "\n")).alias("lines")))
    # What stands between two removed lines is one run; this takes time in proportion to the text.
    ends = split.withColumn("ends", F.concat("places", F.array(F.size("lines"))))
    runs = F.transform("ends", lambda end, i: F.slice(
        F.col("lines"), F.coalesce(F.get("ends", i - 1), F.lit(-1)) + 2,
        end - F.coalesce(F.get("ends", i - 1), F.lit(-1)) - 1))
    text = F.coalesce(F.array_join(F.flatten(runs), "\n"), F.col("doc.text"))
    new = ends.select("doc", text.alias("text"), F.coalesce(F.size("places"), F.lit(0)).alias("n_removed_lines"))
    changed = {"text": F.col("text"), "n_chars": F.when(
        F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))
        if "n_chars" in docs.columns else None}
    return new.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != "n_removed_lines"),
                      "n_removed_lines")


def boilerplate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without boilerplate lines."""
    return remove_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
