"""Matched controls: for every deceased patient, patients who entered about the same time and lived on.

Eligible patients of a case are those of an entry day with a late enough end. Sorted by falling end, they are the
first few of that day, so a count is all it takes to draw some of them: positions are drawn first, and only the
drawn patients are looked up. No case is ever paired with all its candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_hash
from cohortlens.operators.ordinal import add_ordinal
from cohortlens.session import materialize

LEAD_DAYS = 30  # from the index date to death
CASE = ["entry", "death"]


def still_alive(wanted: DataFrame, ends: DataFrame) -> DataFrame:
    """`wanted` (day, death) with `alive`: how many patients that entered on `day` have a later end than `death`.

    `ends` counts patients per day and end. Both tables hold dates only, so a day has one row per date at most.
    """
    none = F.lit(None).cast("long")
    asked = wanted.select("day", F.col("death").alias("date"), none.alias("patients")).distinct()
    later = Window.partitionBy("day").orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = Window.partitionBy("day", "date")
    known = (asked.union(ends.select("day", F.col("end").alias("date"), "patients"))
             .withColumn("alive", F.coalesce(F.sum("patients").over(later), F.lit(0))
                         - F.coalesce(F.sum("patients").over(own), F.lit(0)))
             .where(F.col("patients").isNull() & (F.col("alive") > 0)))
    return wanted.join(known.select("day", F.col("date").alias("death"), "alive"), ["day", "death"])


def needed_controls(cases: DataFrame, ends: DataFrame, controls: int) -> DataFrame:
    """Per entry and death date of cases, how many controls they can have: `controls`, or all that are eligible.

    A patient is eligible for deaths from one lead time after entry until their own end, whatever the case's entry.
    """
    opens = F.date_add("day", LEAD_DAYS + 1)
    steps = (ends.where(opens < F.col("end"))
             .select(F.inline(F.array(F.struct(opens.alias("death"), F.col("patients").alias("change")),
                                      F.struct(F.col("end").alias("death"), (-F.col("patients")).alias("change")))))
             .union(cases.select("death", F.lit(0).cast("long").alias("change")).distinct()))
    # One row per calendar date.
    so_far = Window.partitionBy(F.lit(0)).orderBy("death")
    eligible = steps.groupBy("death").agg(F.sum("change").alias("change")).select(
        "death", F.least(F.sum("change").over(so_far), F.lit(controls)).alias("missing"))
    return cases.select(*CASE).distinct().join(eligible.where("missing > 0"), "death")


def nearest_pools(cases: DataFrame, ends: DataFrame, controls: int) -> DataFrame | None:
    """Per entry and death date of cases, the nearest gaps that together hold enough eligible patients.

    Columns: gap, alive_before and alive_after (eligible patients that entered `gap` days earlier and later), and
    `taken`, how many of them are needed. The search goes on further out for the dates that still lack patients.
    None without any eligible patient.
    """
    first, last = ends.agg(F.min("day"), F.max("day")).first()
    open_dates = materialize(needed_controls(cases, ends, controls), "case_dates")
    near, reach, found = 0, 15, []
    while not open_dates.isEmpty():
        gaps = open_dates.select("*", F.explode(F.sequence(F.lit(near), F.lit(near + reach))).alias("gap"))
        days = gaps.select("*", F.explode(F.when(F.col("gap") == 0, F.array(F.lit(0)))
                                          .otherwise(F.array(F.lit(-1), F.lit(1)))).alias("side"))
        days = (days.withColumn("day", F.date_add("entry", F.col("gap") * F.col("side")))
                .where(F.col("day").between(F.lit(first), F.lit(last))
                       & (F.col("day") < F.date_sub("death", LEAD_DAYS))))
        per_gap = still_alive(days, ends).groupBy(*CASE, "missing", "gap").agg(
            F.sum(F.when(F.col("side") < 1, F.col("alive")).otherwise(0)).alias("alive_before"),
            F.sum(F.when(F.col("side") == 1, F.col("alive")).otherwise(0)).alias("alive_after"))
        alive = F.col("alive_before") + F.col("alive_after")
        nearer = Window.partitionBy(*CASE).orderBy("gap").rowsBetween(Window.unboundedPreceding, -1)
        taken = F.least(F.col("missing") - F.coalesce(F.sum(alive).over(nearer), F.lit(0)), alive)
        pools = materialize(per_gap.withColumn("taken", taken).where("taken > 0").drop("missing"), "pools")
        found.append(pools)
        got = pools.groupBy(*CASE).agg(F.sum("taken").alias("got"))
        open_dates = materialize(open_dates.join(got, CASE, "left")
                                 .select(*CASE, (F.col("missing") - F.coalesce("got", F.lit(0))).alias("missing"))
                                 .where("missing > 0"), "case_dates")
        near, reach = near + reach + 1, reach * 8
    return reduce(DataFrame.union, found) if found else None


def draw(seed: int, case: Column, gap: Column, taken: Column, size: Column) -> Column:
    """`taken` different positions below `size`, every choice being equally likely."""

    def add(chosen: Column, step: Column) -> Column:
        top = size - taken + step
        position = seeded_hash(seed, case, gap, step) % (top + 1)
        return F.array_append(chosen, F.when(F.array_contains(chosen, position), top).otherwise(position))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), taken - 1), F.array().cast("array<long>"), add)


def matched_controls(spans: DataFrame, controls: int = 4, seed: int = 0) -> DataFrame:
    """Each deceased patient with the `controls` patients of nearest entry that were alive after their death.

    `spans` has patient_id, first and last event date, and death_date or null. Controls also entered before the
    case's index date, 30 days before death. Ties are drawn anew for each case; a case short of patients gets all.
    """
    people = materialize(spans.select("patient_id", F.col("first").alias("entry"), F.col("death_date").alias("death"),
                                      F.coalesce("death_date", "last").alias("end")), "patient_spans")
    index_date = F.date_sub("death", LEAD_DAYS)
    cases = people.where(F.col("entry") < index_date).select(F.col("patient_id").alias("case_id"), *CASE)
    ends = materialize(people.groupBy(F.col("entry").alias("day"), "end").agg(F.count("*").alias("patients")), "ends")
    pools = nearest_pools(cases, ends, controls)
    if pools is None:
        return cases.select("case_id", F.lit(1).alias("control_no"), F.col("case_id").alias("control_id"),
                            index_date.alias("index_date"), F.lit(0).alias("gap_days")).limit(0)
    size = F.col("alive_before") + F.col("alive_after")
    drawn = cases.join(pools, CASE).select(
        "case_id", *CASE, "gap", "alive_before",
        F.posexplode(draw(seed, F.col("case_id"), F.col("gap"), F.col("taken"), size)).alias("turn", "position"))
    before = F.col("position") < F.col("alive_before")
    wanted = drawn.select("case_id", index_date.alias("index_date"), "gap", "turn",
                          F.date_add("entry", F.when(before, -F.col("gap")).otherwise(F.col("gap"))).alias("day"),
                          F.when(before, F.col("position")).otherwise(F.col("position") - F.col("alive_before")).alias("place"))
    ranked = add_ordinal(people.select("patient_id", F.col("entry").alias("day"), "end"), [F.desc("end"), "patient_id"],
                         group_by=["day"], name="place")
    order = Window.partitionBy("case_id").orderBy("gap", "turn")  # `controls` rows
    return (wanted.join(ranked.select("day", "place", F.col("patient_id").alias("control_id")), ["day", "place"])
            .select("case_id", F.row_number().over(order).alias("control_no"), "control_id", "index_date",
                    F.col("gap").alias("gap_days")))
