"""Death as an outcome: survival over time, associated events, rolling training sets and risk bands.

The ``*_SQL`` constants state the same results in plain SQL over the source tables, for checking.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import cohort
from cohortlens.operators.evaluation import roc_auc
from cohortlens.operators.matching import matched_controls
from cohortlens.operators.ordinal import add_ordinal
from cohortlens.plans import classifiers, mortality
from cohortlens.plans.mortality import INDEX_DATES_CTE, death_records, event_log
from cohortlens.session import materialize
from cohortlens.sources.tables import load_table


def patient_spans(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """first and last event date, and the earliest death_date if any, of every patient with events."""
    seen = events.groupBy("patient_id").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    died = deaths.groupBy("patient_id").agg(F.min("death_date").alias("death_date"))
    return seen.join(died, "patient_id", "left")


def survival_curves(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Share of patients alive by days since their first event, per year of that event.

    Patients who died leave on that day, others on their last event. A year has one row for each day
    with a death, so the running sums work on calendar-sized groups.
    """
    end = F.coalesce("death_date", "last")
    days = (patient_spans(events, deaths).where(end >= F.col("first"))
            .groupBy(F.year("first").alias("entry_year"), F.datediff(end, "first").alias("day"))
            .agg(F.count("*").alias("left"), F.count("death_date").alias("deaths")))
    year = Window.partitionBy("entry_year")
    risk = days.withColumn("at_risk", F.sum("left").over(year.orderBy(F.col("day").desc()))).where("deaths > 0")
    earlier = year.orderBy("day")
    # A product of shares is the exponential of a sum of logarithms, which has no value once all have died.
    lived = F.exp(F.sum(F.log1p(-F.col("deaths") / F.nullif("at_risk", "deaths"))).over(earlier))
    nobody_left = F.max((F.col("deaths") == F.col("at_risk")).cast("int")).over(earlier) == 1
    return risk.select("entry_year", "day", "at_risk", "deaths",
                       F.when(nobody_left, 0.0).otherwise(lived).alias("survival"))


def event_mortality_odds(windowed: DataFrame, deaths: DataFrame) -> DataFrame:
    """Dead and alive patients with and without each event id, and the odds ratio with its 95% interval."""
    held = materialize(windowed.select("patient_id", "event_id").distinct(), "patient_events")
    tagged = cohort.split_cohorts(held, deaths)
    dead = F.col("cohort") == cohort.DEAD
    population = cohort.split_cohorts(held.select("patient_id").distinct(), deaths)
    n_dead, n_alive = population.agg(F.count_if(dead), F.count_if(~dead)).first()
    counts = tagged.groupBy("event_id").agg(F.count_if(dead).alias("dead_with"), F.count_if(~dead).alias("alive_with"))
    counts = counts.select("event_id", "dead_with", (F.lit(n_dead) - F.col("dead_with")).alias("dead_without"),
                           "alive_with", (F.lit(n_alive) - F.col("alive_with")).alias("alive_without"))
    a, b, c, d = (F.col(name) + 0.5 for name in counts.columns[1:])
    spread = 1.96 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    ratio = a * d / (b * c)
    return counts.select("*", ratio.alias("odds_ratio"), F.exp(F.log(ratio) - spread).alias("ci_low"),
                         F.exp(F.log(ratio) + spread).alias("ci_high"))


def next_month(date: Column) -> Column:
    """The first month start after a date."""
    return F.add_months(F.trunc(date, "month"), 1)


def monthly_risk_cohort(events: DataFrame, deaths: DataFrame, history_days: int = 2000,
                        outcome_days: int = 30) -> DataFrame:
    """Per patient and month start: what was known of the last `history_days`, and death soon after.

    An event counts from the first month start after it happened and was recorded until it is too old.
    So each event adds one at a month and takes it away at another, and running sums over a patient's
    months give the counts, without repeating events for every month.
    """
    known = events.select(
        "patient_id", "event_id", "event_date",
        next_month(F.greatest("event_date", F.to_date("recorded_at"))).alias("from"),
        next_month(F.date_add("event_date", history_days)).alias("to")).where(F.col("from") < F.col("to"))
    spans = materialize(known.groupBy("patient_id", "event_id", "from", "to").agg(
        F.count("*").alias("rows"), F.max("event_date").alias("latest")), "event_spans")
    # Of overlapping spans of one event id, only the part that no earlier one covers counts as distinct.
    before = Window.partitionBy("patient_id", "event_id").orderBy("from", "to").rowsBetween(
        Window.unboundedPreceding, -1)
    fresh = (spans.select("patient_id", "event_id", "from", "to")
             .withColumn("from", F.greatest("from", F.max("to").over(before))).where(F.col("from") < F.col("to")))

    def steps(table: DataFrame, rows: Column, distinct: Column, latest: Column) -> DataFrame:
        ends = [F.struct(month.alias("month"), n.alias("rows"), d.alias("distinct"), date.alias("latest"))
                for month, n, d, date in ((F.col("from"), rows, distinct, latest),
                                          (F.col("to"), -rows, -distinct, F.lit(None).cast("date")))]
        return table.select("patient_id", F.explode(F.array(*ends)).alias("step")).select(
            "patient_id", "step.*", F.lit(None).cast("int").alias("label"))

    zero = F.lit(0).cast("long")
    end = F.coalesce("death_date", "last")
    first = next_month(F.col("first"))
    soon = F.coalesce(F.col("death_date") <= F.date_add("month", outcome_days), F.lit(False))
    landmarks = (patient_spans(events, deaths).where(first <= end)
                 .select("patient_id", "death_date",
                         F.explode(F.sequence(first, F.trunc(end, "month"), F.expr("interval 1 month"))).alias("month"))
                 .select("patient_id", "month", zero.alias("rows"), zero.alias("distinct"),
                         F.lit(None).cast("date").alias("latest"), soon.cast("int").alias("label")))
    months = (steps(spans, F.col("rows"), zero, F.col("latest"))
              .union(steps(fresh, zero, F.lit(1).cast("long"), F.lit(None).cast("date"))).union(landmarks)
              .groupBy("patient_id", "month").agg(*[how(name).alias(name) for name, how in (
                  ("rows", F.sum), ("distinct", F.sum), ("latest", F.max), ("label", F.max))]))
    so_far = Window.partitionBy("patient_id").orderBy("month")
    return (months.select("patient_id", F.col("month").alias("landmark_date"),
                          F.sum("rows").over(so_far).alias("event_count"),
                          F.sum("distinct").over(so_far).alias("distinct_events"),
                          F.datediff("month", F.max("latest").over(so_far)).alias("days_since_last"), "label")
            .where("label is not null")
            .withColumn("days_since_last", F.when(F.col("event_count") > 0, F.col("days_since_last")))
            .select("patient_id", "landmark_date", "event_count", "distinct_events", "days_since_last", "label"))


def risk_bands(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted and observed death rates of equally large groups by falling score.

    Sizes differ by one at most, larger bands first; with fewer patients than bands each has its own.
    """
    rows = materialize(predictions, "scored_patients")
    total = rows.count()
    size, larger = divmod(total, min(bands, max(total, 1)))
    at, head = F.col("ordinal"), larger * (size + 1)
    band = F.when(at < head, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - head) / max(size, 1))) + 1
    per_band = (add_ordinal(rows, [F.col("score").desc(), "patient_id"])
                .groupBy(band.cast("int").alias("band"))
                .agg(F.count("*").alias("patients"), F.avg("score").alias("mean_score"), F.sum("label").alias("deaths")))
    # At most `bands` rows.
    every = Window.partitionBy(F.lit(0))
    return per_band.select("band", "patients", "mean_score", "deaths",
                           (F.col("deaths") / F.col("patients")).alias("death_rate"),
                           (F.sum("deaths").over(every.orderBy("band"))
                            / F.nullif(F.sum("deaths").over(every), F.lit(0))).alias("captured"))


def history_vector(rows: DataFrame) -> DataFrame:
    """Model inputs `vec`: sizes of the history on a log scale, and how long ago it ended, if there is any."""
    none = F.col("days_since_last").isNull()
    columns = [F.log1p(F.col("event_count").cast("double")), F.log1p(F.col("distinct_events").cast("double")),
               F.log1p(F.coalesce("days_since_last", F.lit(0)).cast("double")), none.cast("double")]
    return rows.withColumn("vec", array_to_vector(F.array(*columns)))


def risk_model_over_time(cohort_rows: DataFrame, test_months: int = 12, outcome_days: int = 30) -> DataFrame:
    """How well a model of past months ranks patients in each of the latest `test_months` months.

    A row is for training if its outcome was known before the first test month, so rows in between serve neither
    purpose. Without any row for training all scores are one half.
    """
    rows = materialize(history_vector(cohort_rows), "risk_rows")
    # One row per calendar month.
    months = [r[0] for r in rows.select("landmark_date").distinct().orderBy(F.desc("landmark_date")).limit(test_months).collect()]
    start = F.lit(min(months, default=None)).cast("date")
    past = rows.where(F.date_add("landmark_date", outcome_days) < start)
    test = rows.where(F.col("landmark_date") >= start)
    if past.isEmpty():
        scored = test.select("landmark_date", "label", F.lit(0.5).alias("score"))
    else:
        model = LogisticRegression(featuresCol="vec", labelCol="label").fit(past)
        scored = model.transform(test).select("landmark_date", "label", vector_to_array("probability")[1].alias("score"))
    scored = materialize(scored, "risk_scores")
    per_month = scored.groupBy("landmark_date").agg(
        F.count("*").alias("patients"), F.sum(F.col("label").cast("long")).alias("deaths"), F.avg("score").alias("mean_score"))
    return per_month.join(roc_auc(scored, group_by=["landmark_date"]), "landmark_date")


def risk_model_over_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ranking quality of a 30-day death risk model trained on earlier months."""
    return risk_model_over_time(monthly_risk_cohort_job(spark, data_dir))


def survival_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by days since the first recorded event, per entry year."""
    return survival_curves(event_log(spark, data_dir), death_records(spark, data_dir))


def event_mortality_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of every event id in the observation window with death."""
    return event_mortality_odds(mortality.observation_window_job(spark, data_dir), death_records(spark, data_dir))


def monthly_risk_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's known history at every month start, labelled by death within 30 days."""
    events = load_table(spark, data_dir, "clinical_events").select(
        "patient_id", "event_id", "event_date", "recorded_at")
    return monthly_risk_cohort(events, death_records(spark, data_dir))


def matched_death_controls_job(spark: SparkSession, data_dir: str, controls: int = 4, seed: int = 0) -> DataFrame:
    """Comparable patients, still alive at the time, for every deceased patient."""
    return matched_controls(patient_spans(event_log(spark, data_dir), death_records(spark, data_dir)), controls, seed)


def risk_band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten risk bands of the held-out patients of the logistic regression."""
    return risk_bands(classifiers.logistic_regression_job(spark, data_dir))


SPANS_CTE = """
died AS (SELECT patient_id, min(death_date) AS death_date FROM mortality GROUP BY patient_id),
spans AS (SELECT e.patient_id, min(event_date) AS first_date, max(event_date) AS last_date,
                 any_value(d.death_date) AS death_date
          FROM clinical_events e LEFT JOIN died d ON e.patient_id = d.patient_id GROUP BY e.patient_id)
"""

SURVIVAL_CURVES_SQL = "WITH " + SPANS_CTE + """,
followed AS (SELECT CAST(year(first_date) AS INTEGER) AS entry_year, death_date IS NOT NULL AS dead,
                    CAST(coalesce(death_date, last_date) - first_date AS INTEGER) AS day
             FROM spans WHERE coalesce(death_date, last_date) >= first_date),
steps AS (SELECT d.entry_year, d.day, count(*) AS at_risk, count(*) FILTER (WHERE f.dead AND f.day = d.day) AS deaths
          FROM (SELECT DISTINCT entry_year, day FROM followed WHERE dead) d
          JOIN followed f ON f.entry_year = d.entry_year AND f.day >= d.day GROUP BY d.entry_year, d.day)
SELECT entry_year, day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY entry_year ORDER BY day) AS survival FROM steps"""

EVENT_MORTALITY_ODDS_SQL = "WITH " + INDEX_DATES_CTE + """,
held AS (SELECT DISTINCT patient_id, event_id, patient_id IN (SELECT patient_id FROM mortality) AS dead FROM windowed),
people AS (SELECT count(*) FILTER (WHERE dead) AS n_dead, count(*) FILTER (WHERE NOT dead) AS n_alive
           FROM (SELECT DISTINCT patient_id, dead FROM held)),
cells AS (SELECT event_id, count(*) FILTER (WHERE dead) AS a, any_value(n_dead) - a AS b,
                 count(*) FILTER (WHERE NOT dead) AS c, any_value(n_alive) - c AS d
          FROM held, people GROUP BY event_id),
odds AS (SELECT *, (a + 0.5) * (d + 0.5) / CAST((b + 0.5) * (c + 0.5) AS DOUBLE) AS ratio,
                1.96 * sqrt(1 / (a + 0.5) + 1 / (b + 0.5) + 1 / (c + 0.5) + 1 / (d + 0.5)) AS spread FROM cells)
SELECT event_id, a AS dead_with, b AS dead_without, c AS alive_with, d AS alive_without, ratio AS odds_ratio,
       exp(ln(ratio) - spread) AS ci_low, exp(ln(ratio) + spread) AS ci_high FROM odds"""

MONTHLY_RISK_COHORT_SQL = "WITH " + SPANS_CTE + """,
months AS (SELECT patient_id, death_date, CAST(unnest(generate_series(
             date_trunc('month', first_date) + INTERVAL 1 MONTH, CAST(coalesce(death_date, last_date) AS TIMESTAMP),
             INTERVAL 1 MONTH)) AS DATE) AS landmark_date FROM spans)
SELECT m.patient_id, m.landmark_date, count(e.patient_id) AS event_count,
       count(DISTINCT e.event_id) AS distinct_events,
       CAST(m.landmark_date - max(e.event_date) AS INTEGER) AS days_since_last,
       CASE WHEN any_value(m.death_date) <= m.landmark_date + 30 THEN 1 ELSE 0 END AS label
FROM months m LEFT JOIN clinical_events e
  ON e.patient_id = m.patient_id AND e.event_date < m.landmark_date AND e.recorded_at < m.landmark_date
     AND e.event_date >= m.landmark_date - 2000
GROUP BY m.patient_id, m.landmark_date"""

# Which of several equally near patients are drawn is up to the seed, so control_id is left out.
MATCHED_GAPS_SQL = "WITH " + SPANS_CTE + """,
people AS (SELECT patient_id, first_date, death_date, coalesce(death_date, last_date) AS end_date FROM spans),
pairs AS (SELECT a.patient_id AS case_id, CAST(a.death_date - 30 AS DATE) AS index_date,
                 CAST(abs(a.first_date - b.first_date) AS INTEGER) AS gap_days
          FROM people a JOIN people b ON b.patient_id <> a.patient_id AND b.end_date > a.death_date
               AND a.first_date < a.death_date - 30 AND b.first_date < a.death_date - 30)
SELECT case_id, CAST(row_number() OVER (PARTITION BY case_id ORDER BY gap_days) AS INTEGER) AS control_no, index_date, gap_days
FROM pairs QUALIFY control_no <= 4"""
