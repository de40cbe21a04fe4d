"""A text corpus made ready for training, in stages that each write their table.

Low-quality documents go, boilerplate lines are cut, one document of each near-duplicate group stays,
documents with benchmark passages go, and the rest is encoded. Each stage works on what the one before
it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import find_contamination
from cohortlens.llm.line_dedup import remove_boilerplate
from cohortlens.llm.pieces import encode_documents
from cohortlens.llm.quality_rules import judge
from cohortlens.llm.simhash_dedup import near_duplicate_groups
from cohortlens.llm.vocabulary import read_vocabulary
from cohortlens.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and look more like trusted ones than like junk."""
    judged = judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.where("kept").select("doc.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that several sites share."""
    return remove_boilerplate(docs).select(docs.columns)


def number_rows(docs: DataFrame) -> DataFrame:
    """The rows as doc, each with a key of its own in doc_id; written, so that every read finds the same keys."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("doc_id"),
                                   F.struct(*docs.columns).alias("doc")), "numbered_rows")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, if any row has one.

    Rows that share a doc_id, or have none, are told apart by their place in the table.
    """
    rows = number_rows(docs)
    groups = near_duplicate_groups(rows.select("doc_id", "doc.text")).select("doc_id", "component_id")
    own = F.col("doc.doc_id")
    first = (rows.select("doc_id", own.isNull().alias("unnamed"), own.alias("name")).join(groups, "doc_id")
             .groupBy("component_id").agg(F.min(F.struct("unnamed", "name", "doc_id")).alias("first")))
    return rows.join(first.select("first.doc_id"), "doc_id", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = number_rows(docs)
    matches = find_contamination(rows.select("doc_id", "doc.text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return rows.join(matches.where("contaminated").select("doc_id"), "doc_id", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
