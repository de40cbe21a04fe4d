"""Per-member feature tuples from encounter records, and sparse feature vectors.

Diagnoses and medications are counted per (member, code); labs are averaged per
(member, test). Optional candidate lists restrict the codes; they are small,
size-checked tables joined with a left-semi join. Tuples of all domains are
stacked with a ``domain`` column so equal names from different domains never
collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import broadcast_if_bounded
from cohortlens.operators.ordinal import add_ordinal

DOMAIN_SETS = {"diagnostic": "dx_filter", "lab": "lab_filter", "medication": "med_filter"}


def _restrict(df: DataFrame, col: str, candidates: DataFrame | None) -> DataFrame:
    if candidates is None:
        return df
    names = candidates.select(F.col("code").alias("_cand")).distinct()
    return df.join(broadcast_if_bounded(names), df[col] == F.col("_cand"), "left_semi")


def diagnosis_features(dx: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Rows per (member, code as stored), NULL codes dropped."""
    rows = _restrict(dx.where(F.col("code").isNotNull()), "code", candidates)
    return rows.groupBy("member_id", "code").agg(F.count(F.lit(1)).cast("double").alias("value"))


def medication_features(meds: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Rows per (member, drug name as stored), NULL names dropped."""
    rows = _restrict(meds.where(F.col("medicine").isNotNull()), "medicine", candidates)
    return rows.groupBy("member_id", "medicine").agg(F.count(F.lit(1)).cast("double").alias("value"))


def lab_features(labs: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Mean numeric value per (member, test name as stored), NULL values dropped."""
    rows = _restrict(labs.where(F.col("value").isNotNull()), "result_name", candidates)
    return rows.groupBy("member_id", "result_name").agg(F.avg("value").alias("value"))


def combine_features(dx: DataFrame, labs: DataFrame, meds: DataFrame,
                     code_lists: DataFrame | None = None) -> DataFrame:
    """Stack diagnosis counts, medication counts and lab means as (member, domain, feature, value).

    With ``code_lists`` (set_name, code), each domain keeps only names on its
    filter list, compared as stored against the lower-cased lists.
    """
    def cands(domain):
        if code_lists is None:
            return None
        return code_lists.where(F.col("set_name") == DOMAIN_SETS[domain])

    return (diagnosis_features(dx, cands("diagnostic"))
            .select("member_id", F.lit("diagnostic").alias("domain"), F.col("code").alias("feature"), "value")
            .unionByName(medication_features(meds, cands("medication")).select(
                "member_id", F.lit("medication").alias("domain"), F.col("medicine").alias("feature"), "value"))
            .unionByName(lab_features(labs, cands("lab")).select(
                "member_id", F.lit("lab").alias("domain"), F.col("result_name").alias("feature"), "value")))


def filter_by_code_list(records: DataFrame, code_lists: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Keep records whose code is on their type's filter list; NULL codes never match.

    With ``ignore_case`` the record codes are lower-cased before matching.
    """
    lists = code_lists.select(
        F.when(F.col("set_name") == "dx_filter", F.lit("diagnostic"))
        .when(F.col("set_name") == "lab_filter", F.lit("lab"))
        .when(F.col("set_name") == "med_filter", F.lit("medication")).alias("_type"),
        F.col("code").alias("_code")).where(F.col("_type").isNotNull()).distinct()
    code = F.lower(F.col("code")) if ignore_case else F.col("code")
    cond = (F.col("record_type") == F.col("_type")) & (code == F.col("_code"))
    return records.join(broadcast_if_bounded(lists), cond, "left_semi")


def feature_vocabulary(tuples: DataFrame) -> DataFrame:
    """Distinct (domain, feature) pairs numbered in (domain, feature) binary order."""
    names = tuples.select("domain", "feature").distinct()
    return add_ordinal(names, ["domain", "feature"], name="index").withColumn(
        "index", F.col("index").cast("int"))


def feature_vectors(tuples: DataFrame, key: str = "member_id") -> DataFrame:
    """One sparse vector per member: size, ascending indices and their values.

    The vector size is the vocabulary width, read once from the (small)
    vocabulary; it is model-sized state, not row data.
    """
    vocab = feature_vocabulary(tuples)
    size = vocab.count()
    indexed = tuples.join(vocab, ["domain", "feature"], "inner")
    grouped = indexed.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("index"), F.col("value")))).alias("_pairs"))
    return grouped.select(
        key, F.lit(size).cast("int").alias("size"),
        F.transform("_pairs", lambda p: p["index"]).alias("indices"),
        F.transform("_pairs", lambda p: p["value"]).alias("values"))
