"""Cohort statistics, index dates and time windows over an event log.

Events carry ``patient_id, event_id, event_date, value``; the outcome table lists
deceased patients only (absence means alive). Every statistic groups by a
``cohort`` column instead of running once per cohort, so the event log is
scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEAD = "dead"
ALIVE = "alive"
DOMAINS = ("DIAG", "DRUG", "LAB")


def deceased_ids(mortality: DataFrame, key: str = "patient_id") -> DataFrame:
    """Distinct deceased patient ids; the label column is ignored."""
    return mortality.select(key).where(F.col(key).isNotNull()).distinct()


def split_cohorts(events: DataFrame, mortality: DataFrame, key: str = "patient_id") -> DataFrame:
    """Tag each event 'dead' if its patient appears in the outcome table, else 'alive'.

    A left join to the distinct deceased ids: patient-sized, so the join strategy
    is left to adaptive execution rather than forcing a broadcast.
    """
    dead = deceased_ids(mortality, key).withColumn("_dead", F.lit(True))
    return (events.join(dead, key, "left")
            .withColumn("cohort", F.when(F.col("_dead"), F.lit(DEAD)).otherwise(F.lit(ALIVE)))
            .drop("_dead"))


def tag_cohort(per_patient: DataFrame, mortality: DataFrame, key: str = "patient_id") -> DataFrame:
    """Add the cohort to rows that are already reduced to patient level."""
    return split_cohorts(per_patient, mortality, key)


def patient_profiles(events: DataFrame, mortality: DataFrame, key: str = "patient_id") -> DataFrame:
    """One row per patient with events: cohort, row count, distinct dates and record length.

    Events are reduced per patient first (map-side partial aggregation), and
    only the patient-level rows are joined to the deceased ids, so the event
    log is never shuffled whole for the cohort tag.
    """
    daily = events.groupBy(key, "event_date").agg(F.count(F.lit(1)).alias("_n"))
    per_patient = daily.groupBy(key).agg(
        F.sum("_n").alias("event_count"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.datediff(F.max("event_date"), F.min("event_date")).cast("long").alias("record_length"),
    )
    return tag_cohort(per_patient, mortality, key)


def _lower_median(col: str):
    # percentile_disc(0.5) is the ceil(n/2)-th smallest value; it aggregates a
    # value -> count map, so memory grows with distinct values, not patients.
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)").cast("long")


def cohort_metric_stats(profiles: DataFrame, metrics=("event_count", "encounter_count",
                                                      "record_length"),
                        with_median=("encounter_count", "record_length")) -> DataFrame:
    """Avg, lower median, min and max per (cohort, metric), in one aggregation."""
    stacked = profiles.select(
        "cohort",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("v"))
                            for m in metrics])).alias("m"),
    ).select("cohort", "m.metric", "m.v")
    agg = stacked.groupBy("cohort", "metric").agg(
        F.avg("v").alias("avg"),
        _lower_median("v").alias("median"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return agg.withColumn(
        "median", F.when(F.col("metric").isin(*with_median), F.col("median")))


def event_count_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Average, minimum and maximum events per patient in each cohort."""
    profiles = patient_profiles(events, mortality)
    return profiles.groupBy("cohort").agg(
        F.avg("event_count").alias("avg"),
        F.min("event_count").alias("min"),
        F.max("event_count").alias("max"))


def _metric_stats(events: DataFrame, mortality: DataFrame, metric: str) -> DataFrame:
    profiles = patient_profiles(events, mortality)
    return profiles.groupBy("cohort").agg(
        F.avg(metric).alias("avg"),
        _lower_median(metric).alias("median"),
        F.min(metric).alias("min"),
        F.max(metric).alias("max"))


def encounter_count_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Average, lower median, min and max distinct event dates per patient and cohort."""
    return _metric_stats(events, mortality, "encounter_count")


def record_length_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Average, lower median, min and max days from first to last event per cohort."""
    return _metric_stats(events, mortality, "record_length")


def cohort_statistics(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """All three per-patient metrics for both cohorts, one row per (cohort, metric)."""
    return cohort_metric_stats(patient_profiles(events, mortality))


def approx_cohort_medians(events: DataFrame, mortality: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate lower medians of distinct dates and record length per cohort.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy 10000
    the returned value's rank is within n/10000 of the exact lower median.
    """
    profiles = patient_profiles(events, mortality)
    stacked = profiles.select(
        "cohort",
        F.explode(F.array(
            F.struct(F.lit("encounter_count").alias("metric"), F.col("encounter_count").alias("v")),
            F.struct(F.lit("record_length").alias("metric"), F.col("record_length").alias("v")),
        )).alias("m")).select("cohort", "m.metric", "m.v")
    return stacked.groupBy("cohort", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", 0.5, accuracy).cast("long").alias("median_approx"))


def event_domain(event_id) -> "F.Column":
    """'DIAG', 'DRUG' or 'LAB' by case-sensitive id prefix, NULL otherwise."""
    col = F.col(event_id) if isinstance(event_id, str) else event_id
    expr = F.lit(None).cast("string")
    for prefix in reversed(DOMAINS):
        expr = F.when(col.startswith(prefix), F.lit(prefix)).otherwise(expr)
    return expr


def top_events(events: DataFrame, mortality: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent event ids per cohort and domain; ties by id ascending.

    Rows are first reduced per (patient, id), tagged with the cohort at that
    grain, and summed per (cohort, domain, id); a rank filter then keeps k per
    group, which Catalyst plans as a per-group limit before the window.
    """
    per_patient = (events.withColumn("domain", event_domain("event_id"))
                   .where(F.col("domain").isNotNull())
                   .groupBy("patient_id", "domain", "event_id")
                   .agg(F.count(F.lit(1)).alias("_rows")))
    counts = (tag_cohort(per_patient, mortality)
              .groupBy("cohort", "domain", "event_id")
              .agg(F.sum("_rows").alias("event_count")))
    rank = Window.partitionBy("cohort", "domain").orderBy(
        F.col("event_count").desc(), F.col("event_id").asc())
    return (counts.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= k)
            .select("cohort", "domain", F.col("rank").cast("int"), "event_id", "event_count"))


def index_dates(events: DataFrame, mortality: DataFrame, key: str = "patient_id",
                offset_days: int = 30, outcome_date: str = "death_date") -> DataFrame:
    """One anchor date per patient: earliest death minus ``offset_days``, else last event.

    Both inputs are stacked and reduced by one grouped aggregation (partial
    aggregation before the shuffle), instead of two aggregates and an outer join.
    """
    stacked = events.select(
        key, F.col("event_date").alias("_last"), F.lit(None).cast("date").alias("_death")
    ).unionByName(mortality.select(
        key, F.lit(None).cast("date").alias("_last"), F.col(outcome_date).alias("_death")))
    per_patient = stacked.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("_last").alias("_last"), F.min("_death").alias("_death"))
    return per_patient.select(
        key,
        F.coalesce(F.date_sub("_death", offset_days), F.col("_last")).alias("indx_date"))


def dated_events(events: DataFrame, anchors: DataFrame, key: str = "patient_id",
                 parts: int = 8) -> DataFrame:
    """Events with their patient's index date, each patient's rows dealt over `parts` groups.

    The join key is the patient and a part number drawn from the event, so the
    rows of one patient never meet in one task; each index date is repeated once
    per part. As rows of a patient stay spread, a later aggregation shuffles
    partial results, and adaptive execution is free to split a part further.
    """
    dealt = events.withColumn("_part", F.pmod(F.xxhash64("event_id", "event_date"), F.lit(parts)).cast("int"))
    copies = anchors.select(key, "indx_date", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    return dealt.join(copies, [key, "_part"], "inner").drop("_part")


def observation_window(events: DataFrame, anchors: DataFrame, days: int = 2000,
                       key: str = "patient_id") -> DataFrame:
    """Events in ``[indx_date - days, indx_date]``, both ends included."""
    return (dated_events(events, anchors, key)
            .where(F.col("event_date").between(F.date_sub("indx_date", days), F.col("indx_date")))
            .select(key, "event_id", "event_date", "value"))


def prediction_window(events: DataFrame, anchors: DataFrame, days: int = 30,
                      key: str = "patient_id") -> DataFrame:
    """Events in ``[indx_date, indx_date + days]``, the outcome window."""
    return (dated_events(events, anchors, key)
            .where(F.col("event_date").between(F.col("indx_date"), F.date_add("indx_date", days)))
            .select(key, "event_id", "event_date", "value"))
