"""Rule-based type 2 diabetes phenotyping over encounter records.

Inputs are the three record views: diagnoses (member_id, encounter_datetime,
code), lab results (member_id, date_resulted, result_name, value) and
medication records (member_id, order_date, medicine). Code sets come as a
(set_name, code, threshold) table; the type 2 diabetes rules are the default
``DiabetesRules``.

Instead of a chain of joins, subtractions and distincts, every record is
tagged against the (small, broadcast) code-set table, and one grouped
aggregation per member yields all rule flags; labels are a CASE over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import broadcast_if_bounded


@dataclass(frozen=True)
class DiabetesRules:
    """Names of the code sets the rules use and the fixed text tests."""

    t1_dx: str = "t1dm_dx"
    t2_dx: str = "t2dm_dx"
    related_dx: str = "dm_related_dx"
    t1_med: str = "t1dm_med"
    t2_med: str = "t2dm_med"
    abnormal_lab: str = "abnormal_lab"
    diabetes_prefix: str = "250"
    glucose_word: str = "glucose"

    @property
    def dx_sets(self) -> tuple[str, ...]:
        return (self.t1_dx, self.t2_dx, self.related_dx)

    @property
    def med_sets(self) -> tuple[str, ...]:
        return (self.t1_med, self.t2_med)


RULES = DiabetesRules()

CASE, CONTROL, UNKNOWN = 1, 2, 3


def tagged_records(dx: DataFrame, labs: DataFrame, meds: DataFrame, code_sets: DataFrame,
                   rules: DiabetesRules = RULES) -> DataFrame:
    """Stack all records as (member_id, kind, code, time, value) and tag code-set hits.

    Diagnoses match codes exactly; medications match their lower-cased name
    exactly, nothing trimmed; labs match the abnormal-lab names exactly. A record
    in several sets appears once per set; records in none keep a NULL set.
    """
    records = (
        dx.select("member_id", F.lit("diagnostic").alias("kind"), F.col("code").alias("code"),
                  F.col("code").alias("match"), F.col("encounter_datetime").alias("time"),
                  F.lit(None).cast("double").alias("value"))
        .unionByName(meds.select("member_id", F.lit("medication").alias("kind"),
                                 F.col("medicine").alias("code"), F.lower("medicine").alias("match"),
                                 F.col("order_date").alias("time"),
                                 F.lit(None).cast("double").alias("value")))
        .unionByName(labs.select("member_id", F.lit("lab").alias("kind"),
                                 F.col("result_name").alias("code"), F.col("result_name").alias("match"),
                                 F.col("date_resulted").alias("time"), "value")))
    kind = (F.when(F.col("set_name").isin(*rules.dx_sets), F.lit("diagnostic"))
            .when(F.col("set_name").isin(*rules.med_sets), F.lit("medication"))
            .otherwise(F.lit("lab")))
    sets = (code_sets.where(F.col("set_name").isin(*rules.dx_sets, *rules.med_sets, rules.abnormal_lab)
                            & F.col("code").isNotNull())
            .groupBy("set_name", "code").agg(F.min("threshold").alias("threshold"))
            .select(kind.alias("kind"), F.col("code").alias("match"), "set_name", "threshold"))
    return records.join(broadcast_if_bounded(sets, bounded_by=code_sets), ["kind", "match"], "left")


def member_flags(tagged: DataFrame, rules: DiabetesRules = RULES) -> DataFrame:
    """All phenotype flags per member in one aggregation."""
    s = F.col("set_name")
    is_dx = F.col("kind") == "diagnostic"
    return tagged.groupBy("member_id").agg(
        F.bool_or(s == rules.t2_dx).alias("t2_dx"),
        F.bool_or(s == rules.t1_dx).alias("t1_dx"),
        F.min(F.when(s == rules.t1_dx, F.col("time"))).alias("first_t1_dx"),
        F.min(F.when(s == rules.t2_dx, F.col("time"))).alias("first_t2_dx"),
        F.min(F.when(s == rules.t1_med, F.col("time"))).alias("first_t1_med"),
        F.min(F.when(s == rules.t2_med, F.col("time"))).alias("first_t2_med"),
        F.bool_or(is_dx & ((s == rules.related_dx)
                           | F.col("code").startswith(rules.diabetes_prefix))).alias("dm_dx"),
        F.bool_or((F.col("kind") == "lab")
                  & F.lower(F.col("code")).contains(rules.glucose_word)).alias("glucose_test"),
        F.bool_or((s == rules.abnormal_lab) & (F.col("value") >= F.col("threshold"))).alias("abnormal"),
    ).fillna(False, subset=["t2_dx", "t1_dx", "dm_dx", "glucose_test", "abnormal"])


def case_path(exclude_type1: bool = False):
    """Rule path (1, 2 or 3) that makes a member a case, NULL for non-cases."""
    t1, t2 = F.col("first_t1_med"), F.col("first_t2_med")
    eligible = F.col("t2_dx")
    if exclude_type1:
        eligible = eligible & ~F.col("t1_dx")
    return (F.when(eligible & t1.isNull(), F.lit(1))
            .when(eligible & t1.isNotNull() & t2.isNull(), F.lit(2))
            .when(eligible & t1.isNotNull() & t2.isNotNull() & (t2 < t1), F.lit(3)))


def is_control():
    return F.col("glucose_test") & ~F.col("abnormal") & ~F.col("dm_dx")


def phenotype_labels(flags: DataFrame, exclude_type1: bool = False) -> DataFrame:
    """1 case, 2 control, 3 unknown, for every member with a usable record."""
    path = case_path(exclude_type1)
    return flags.select("member_id", F.when(path.isNotNull(), F.lit(CASE))
                        .when(is_control(), F.lit(CONTROL)).otherwise(F.lit(UNKNOWN))
                        .cast("int").alias("phenotype"))


def first_occurrence(tagged: DataFrame, rules: DiabetesRules = RULES) -> DataFrame:
    """Earliest record time per (member, diabetes code set)."""
    sets = (rules.t1_dx, rules.t2_dx, rules.t1_med, rules.t2_med)
    return (tagged.where(F.col("set_name").isin(*sets))
            .groupBy("member_id", "set_name").agg(F.min("time").alias("first_time")))


def precedes(flags: DataFrame) -> DataFrame:
    """Members whose first type 2 drug is strictly before their first type 1 drug."""
    return (flags.where(F.col("first_t2_med") < F.col("first_t1_med"))
            .select("member_id", "first_t2_med", "first_t1_med"))


def case_patients(flags: DataFrame, exclude_type1: bool = False) -> DataFrame:
    """Case members with the rule path that admitted them."""
    path = case_path(exclude_type1)
    return flags.where(path.isNotNull()).select("member_id", path.cast("int").alias("path"))


def control_patients(flags: DataFrame) -> DataFrame:
    """Members with a glucose test, no abnormal result and no diabetes-related diagnosis."""
    return flags.where(is_control()).select("member_id")


def abnormal_labs(labs: DataFrame, code_sets: DataFrame, rules: DiabetesRules = RULES) -> DataFrame:
    """Lab rows whose exact name is listed and whose value reaches its threshold."""
    limits = (code_sets.where((F.col("set_name") == rules.abnormal_lab) & F.col("code").isNotNull())
              .groupBy("code").agg(F.min("threshold").alias("threshold")))
    joined = labs.join(broadcast_if_bounded(limits, bounded_by=code_sets),
                       labs["result_name"] == limits["code"], "inner")
    return (joined.where(F.col("value") >= F.col("threshold"))
            .select("member_id", "date_resulted", "result_name", "value"))


def patient_universe(dx: DataFrame, labs: DataFrame, meds: DataFrame) -> DataFrame:
    """Distinct members over the three record views."""
    return (dx.select("member_id").unionByName(labs.select("member_id"))
            .unionByName(meds.select("member_id")).distinct())


def drug_start_lab_change(labs: DataFrame, meds: DataFrame, code_sets: DataFrame,
                          rules: DiabetesRules = RULES) -> DataFrame:
    """The last glucose or A1c result up to a member's first type 2 drug, and the first one after.

    Results of one member, test and time are averaged. Members without a start or a result have no row.
    """
    drugs = code_sets.where((F.col("set_name") == rules.t2_med) & F.col("code").isNotNull()).select("code").distinct()
    tests = code_sets.where((F.col("set_name") == rules.abnormal_lab) & F.col("code").isNotNull()).select("code").distinct()
    starts = (meds.join(broadcast_if_bounded(drugs, bounded_by=code_sets), F.lower("medicine") == F.col("code"))
              .groupBy("member_id").agg(F.min("order_date").alias("start_time")))
    results = (labs.where(F.col("value").isNotNull())
               .join(broadcast_if_bounded(tests, bounded_by=code_sets), F.col("result_name") == F.col("code"))
               .groupBy("member_id", "result_name", "date_resulted").agg(F.avg("value").alias("value")))
    result, early = F.struct("date_resulted", "value"), F.col("date_resulted") <= F.col("start_time")
    sides = results.join(starts, "member_id").groupBy("member_id", "result_name", "start_time").agg(
        F.max(F.when(early, result)).alias("before"), F.min(F.when(~early, result)).alias("after"))
    return sides.select("member_id", "result_name", "start_time",
                        F.col("before.date_resulted").alias("before_time"), F.col("before.value").alias("before_value"),
                        F.col("after.date_resulted").alias("after_time"), F.col("after.value").alias("after_value"),
                        (F.col("after.value") - F.col("before.value")).alias("change"))


def treatment_pathways(tagged: DataFrame, rules: DiabetesRules = RULES) -> DataFrame:
    """Which diabetes drug follows which among type 2 cases, how often and how soon.

    A drug counts once per member, from its first order. The last drug of a member is followed by ''.
    """
    drug = F.trim("match")
    starts = (tagged.where(F.col("set_name").isin(*rules.med_sets) & (drug != ""))
              .groupBy("member_id", drug.alias("drug")).agg(F.min("time").alias("start"))
              .join(case_patients(member_flags(tagged, rules)), "member_id", "left_semi"))
    # A member has at most one row per listed drug.
    own = Window.partitionBy("member_id").orderBy("start", "drug")
    steps = starts.select(F.row_number().over(own).alias("line"), "drug",
                          F.coalesce(F.lead("drug").over(own), F.lit("")).alias("next_drug"),
                          F.datediff(F.lead("start").over(own), "start").alias("days"))
    pairs = steps.groupBy("line", "drug", "next_drug").agg(F.count("*").alias("members"), F.avg("days").alias("mean_days"))
    here = F.sum("members").over(Window.partitionBy("line", "drug"))
    return pairs.select("line", "drug", "next_drug", "members", (F.col("members") / here).alias("share"), "mean_days")
