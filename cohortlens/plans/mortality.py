"""Mortality feature jobs over the event log and death records.

Index date per patient, an observation window before it, per-(patient, event)
aggregates, a vocabulary, max scaling, and one sparse SVMlight line per
patient. Two presets exist: *count* features (row counts, sorted vocabulary,
3 places, zeros dropped) and *domain* features (summed diagnoses and drugs,
counted labs, supplied vocabulary, 6 places, zeros kept).

Each ``*_job(spark, data_dir)`` reads the source tables under ``data_dir`` and
returns a DataFrame; the ``*_SQL`` constants state the same results in plain
SQL over the source tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import format_fixed, svmlight_pairs
from cohortlens.operators import cohort, features, splits
from cohortlens.operators.joins import broadcast_if_bounded
from cohortlens.session import fresh_path, materialize
from cohortlens.sources import readers, sinks
from cohortlens.sources.tables import load_table

EVENT_COLS = ["patient_id", "event_id", "event_date", "value"]


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log's four modelling columns (description and arrival time pruned)."""
    return load_table(spark, data_dir, "clinical_events").select(*EVENT_COLS)


def death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death records: patient_id, death_date, label."""
    return load_table(spark, data_dir, "mortality")


def feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied event vocabulary, broadcast after a size check."""
    return broadcast_if_bounded(load_table(spark, data_dir, "event_feature_map"))


# ---------------------------------------------------------------- steps

def index_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index date per patient: earliest death minus 30 days, else the last event."""
    return cohort.index_dates(event_log(spark, data_dir), death_records(spark, data_dir))


def observation_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the 2000 days up to and including each patient's index date."""
    events, deaths = event_log(spark, data_dir), death_records(spark, data_dir)
    return cohort.observation_window(events, cohort.index_dates(events, deaths))


def prediction_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the 30 days from each patient's index date onward."""
    events, deaths = event_log(spark, data_dir), death_records(spark, data_dir)
    return cohort.prediction_window(events, cohort.index_dates(events, deaths))


def count_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed row counts per (patient, event id)."""
    return features.count_features(observation_window_job(spark, data_dir))


def domain_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed domain aggregates: summed DIAG/DRUG values, counted LAB rows."""
    return features.domain_features(observation_window_job(spark, data_dir))


def sorted_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct windowed event ids numbered in binary string order."""
    return features.sorted_vocabulary(count_features_job(spark, data_dir))


def apply_vocabulary_job(spark: SparkSession, data_dir: str, unknown: str = "drop") -> DataFrame:
    """Domain features with event ids replaced by the supplied feature map's indices."""
    mapped = features.apply_vocabulary(domain_features_job(spark, data_dir),
                                       feature_map(spark, data_dir), unknown=unknown)
    return mapped.select("patient_id", "idx", "feature_value")


def scale_table(values: DataFrame, feature_col: str = "event_id", numbered: bool = False) -> DataFrame:
    """Each feature's largest value and, if `numbered`, its index in string order.

    One row per feature, written once and broadcast after a size check, so that
    rows of a frequent event id stay where they are.
    """
    fitted = features.feature_maxima(values, feature_col)
    if numbered:
        fitted = fitted.join(features.sorted_vocabulary(values, feature_col), feature_col)
    return broadcast_if_bounded(materialize(fitted, "scales"))


def max_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features scaled by their per-event maximum, 3 places, zeros kept."""
    counts = materialize(count_features_job(spark, data_dir), "counts")
    return features.max_normalize(counts, places=3, maxima=scale_table(counts))


def scaled_counts(events: DataFrame, deaths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per patient, (index, value) pairs of the scaled count features (3 places, zeros dropped), and their scales.

    The counts feed the vocabulary, the maxima and the pairs; writing them once
    keeps the event log from being windowed and aggregated three times.
    """
    anchors = cohort.index_dates(events, deaths)
    counts = materialize(features.count_features(cohort.observation_window(events, anchors)), "counts")
    scales = scale_table(counts, numbered=True)
    return features.sparse_features(features.max_normalize(counts, places=3, drop_zeros=True, maxima=scales)), scales


def count_pairs(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per patient, (index, value) pairs of the scaled count features."""
    return scaled_counts(events, deaths)[0]


def sparse_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, (index, value) pairs of the scaled count features in index order."""
    return count_pairs(event_log(spark, data_dir), death_records(spark, data_dir))


def attach_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse count-feature rows with the death label."""
    return features.attach_labels(sparse_features_job(spark, data_dir), death_records(spark, data_dir))


def svmlight_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled count-feature rows as SVMlight text in three layouts."""
    return features.svmlight_lines(attach_labels_job(spark, data_dir), places=6)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 20% test patients by a hash of the id seeded with 48."""
    return splits.train_test_split(attach_labels_job(spark, data_dir)).select("patient_id", "split")


# ---------------------------------------------------------------- count preset

def count_feature_rows(events: DataFrame, deaths: DataFrame, seed: int = 48,
                       test_share: float = 0.2) -> DataFrame:
    """Labelled, scaled count-feature pairs per patient (3 places, zeros dropped), with split."""
    rows = features.attach_labels(count_pairs(events, deaths), deaths)
    return splits.train_test_split(rows, test_share=test_share, seed=seed)


def count_feature_lines(events: DataFrame, deaths: DataFrame, seed: int = 48,
                        test_share: float = 0.2) -> DataFrame:
    """One labelled 'label idx:value ...' line per patient (3 places), with its split."""
    rows = count_feature_rows(events, deaths, seed, test_share)
    return rows.select("patient_id", "label",
                       F.concat_ws(" ", F.col("label").cast("string"),
                                   svmlight_pairs(F.col("features"), 3)).alias("line"), "split")


def mortality_count_features_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Count-feature lines per patient, written as training and test text folders.

    The result is materialised once as Parquet; both text outputs and the
    returned frame read that table, so the event log is processed once. The
    lines land in ``<out>/lines/split=train`` and ``<out>/lines/split=test``.
    """
    out = out_dir or fresh_path(spark, "mortality_count_features")
    events, deaths = readers.read_event_tables(spark, data_dir)
    result = count_feature_lines(events, deaths)
    result.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    # One job writes both folders, <out>/lines/split=train and <out>/lines/split=test.
    sinks.write_ordered_text(stored, f"{out}/lines", order_by="patient_id", folder_col="split")
    return stored.select("patient_id", "label", "line", "split")


# ---------------------------------------------------------------- domain preset

def domain_feature_rows(events: DataFrame, deaths: DataFrame, feature_map: DataFrame,
                        places: int = 6, anchors: DataFrame | None = None,
                        windowed: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Index dates, windowed events, scaled (patient, idx) features and labelled pairs.

    Already computed index dates or windowed events may be passed in.
    """
    anchors = anchors if anchors is not None else cohort.index_dates(events, deaths)
    windowed = windowed if windowed is not None else cohort.observation_window(events, anchors)
    mapped = materialize(features.apply_vocabulary(features.domain_features(windowed), feature_map), "mapped")
    scaled = features.max_normalize(mapped, places=places, feature_col="idx", maxima=scale_table(mapped, "idx"))
    pairs = features.sparse_features(scaled)
    labelled = features.attach_labels(pairs, deaths, require_label_one=False)
    return anchors, windowed, scaled, labelled


def domain_lines(labelled: DataFrame, places: int = 6) -> DataFrame:
    """'label pairs ' and 'id label pairs ' lines, each with one trailing space."""
    line = F.concat(F.col("label").cast("string"), F.lit(" "),
                    svmlight_pairs(F.col("features"), places), F.lit(" "))
    return labelled.select("patient_id", "label", line.alias("line"),
                           F.concat(F.col("patient_id").cast("string"), F.lit(" "), line).alias("id_line"))


def mortality_domain_features_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Domain features over the supplied vocabulary, with saved stage tables and CRLF lines."""
    out = out_dir or fresh_path(spark, "mortality_domain_features")
    events, deaths = readers.read_event_tables(spark, data_dir)
    anchors = materialize(cohort.index_dates(events, deaths), "index_dates")
    windowed = materialize(cohort.observation_window(events, anchors), "windowed")
    anchors, windowed, scaled, _ = domain_feature_rows(
        events, deaths, feature_map(spark, data_dir), anchors=anchors, windowed=windowed)
    # The scaled features feed both the aggregated-features file and the lines.
    scaled = materialize(scaled, "scaled_domain_features")
    labelled = features.attach_labels(features.sparse_features(scaled), deaths, require_label_one=False)
    sinks.write_headed_csv(anchors, f"{out}/index_dates")
    sinks.write_headed_csv(windowed.select("patient_id", "event_id", "value"), f"{out}/windowed_events")
    sinks.write_headed_csv(scaled.select("patient_id", F.col("idx").alias("feature_id"),
                                         format_fixed(F.col("normalized"), 6).alias("feature_value")),
                           f"{out}/aggregated_features")
    domain_lines(labelled).write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    sinks.write_ordered_text(stored, f"{out}/lines", order_by="patient_id", line_col="line",
                             line_sep="\r\n")
    sinks.write_ordered_text(stored, f"{out}/id_lines", order_by="patient_id", line_col="id_line",
                             line_sep="\r\n")
    return stored


def scoring_lines(events: DataFrame, feature_map: DataFrame, places: int = 6) -> DataFrame:
    """'id pairs' lines for already-windowed events, scaled by their own maxima."""
    mapped = materialize(features.apply_vocabulary(features.domain_features(events), feature_map), "mapped")
    scaled = features.max_normalize(mapped, places=places, feature_col="idx", maxima=scale_table(mapped, "idx"))
    pairs = features.sparse_features(scaled)
    return pairs.select("patient_id", F.concat_ws(" ", F.col("patient_id").cast("string"),
                                                  svmlight_pairs(F.col("features"), places)).alias("line"))


def mortality_scoring_features_job(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Scoring lines for every event row taken as windowed, written in patient order."""
    out = out_dir or fresh_path(spark, "mortality_scoring_features")
    lines = scoring_lines(event_log(spark, data_dir), feature_map(spark, data_dir))
    lines.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    sinks.write_ordered_text(stored, f"{out}/lines", order_by="patient_id")
    return stored


def fitted_scoring_lines(events: DataFrame, deaths: DataFrame, feature_map: DataFrame,
                         seed: int = 48, test_share: float = 0.2, places: int = 6) -> DataFrame:
    """Scoring lines for held-out patients, scaled by maxima fitted on the training patients.

    The domain features of all windowed events are split by the seeded patient
    hash; the per-index maxima are fitted on the 'train' rows only (a small
    vocabulary-sized table) and applied to the 'test' rows, so a scoring batch is
    scaled exactly like the data the model was trained on. Test values may
    exceed 1 where a test patient exceeds every training patient. A feature that
    no training patient has is scaled by its largest held-out value.
    """
    anchors = cohort.index_dates(events, deaths)
    windowed = cohort.observation_window(events, anchors)
    mapped = materialize(features.apply_vocabulary(features.domain_features(windowed), feature_map), "mapped")
    split = splits.train_test_split(mapped, test_share=test_share, seed=seed)
    in_training = F.max(F.when(F.col("split") == "train", F.col("feature_value")))
    maxima = split.groupBy("idx").agg(
        F.coalesce(in_training, F.max("feature_value")).alias("_max"))
    scaled = features.max_normalize(split.where(F.col("split") == "test").drop("split"), places=places,
                                    feature_col="idx",
                                    maxima=broadcast_if_bounded(materialize(maxima, "scales")))
    pairs = features.sparse_features(scaled)
    return pairs.select("patient_id", F.concat_ws(" ", F.col("patient_id").cast("string"),
                                                  svmlight_pairs(F.col("features"), places)).alias("line"))


def scoring_features_fitted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out patients' scoring lines, scaled with the training patients' maxima."""
    return fitted_scoring_lines(event_log(spark, data_dir), death_records(spark, data_dir),
                                feature_map(spark, data_dir))


# ---------------------------------------------------------------- reading and writing

def read_event_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed events without descriptions; rows missing keys and the death table are written."""
    out = out_dir or fresh_path(spark, "event_tables")
    events, _ = readers.read_event_tables(spark, data_dir, quarantine_path=f"{out}/quarantine",
                                          deaths_path=f"{out}/deaths")
    return events


def sample_by_key_job(spark: SparkSession, data_dir: str, modulus: int = 17) -> DataFrame:
    """Complete event records of patients whose id is divisible by the modulus."""
    return splits.sample_by_key(load_table(spark, data_dir, "clinical_events"), modulus=modulus)


def write_svmlight_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the count-feature lines in patient order and read them back with ordinals."""
    out = out_dir or fresh_path(spark, "svmlight_lines")
    events, deaths = readers.read_event_tables(spark, data_dir)
    lines = count_feature_lines(events, deaths)
    sinks.write_ordered_text(lines, out, order_by="patient_id")
    return sinks.read_text_in_order(spark, out)


def write_stage_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save index dates as headed CSV and Parquet; return the CSV read back with types."""
    out = out_dir or fresh_path(spark, "stage_tables")
    anchors = index_dates_job(spark, data_dir)
    sinks.write_stage_table(anchors, f"{out}/index_dates_csv", f"{out}/index_dates_parquet")
    return sinks.read_headed_csv(spark, f"{out}/index_dates_csv", INDEX_DATE_SCHEMA)


INDEX_DATE_SCHEMA = "patient_id long, indx_date date"


def read_svmlight_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the domain-feature id lines (CRLF, trailing space) and parse them back."""
    out = out_dir or fresh_path(spark, "svmlight_read")
    mortality_domain_features_job(spark, data_dir, out_dir=out)
    return readers.read_svmlight(spark, f"{out}/id_lines", has_id=True, index_base=0)


# ---------------------------------------------------------------- reference SQL

INDEX_DATES_CTE = """
last_event AS (SELECT patient_id, max(event_date) AS last_date FROM clinical_events GROUP BY patient_id),
first_death AS (SELECT patient_id, min(death_date) AS death_date FROM mortality GROUP BY patient_id),
index_dates AS (
  SELECT coalesce(d.patient_id, l.patient_id) AS patient_id,
         CAST(coalesce(d.death_date - 30, l.last_date) AS DATE) AS indx_date
  FROM last_event l FULL OUTER JOIN first_death d ON l.patient_id = d.patient_id),
windowed AS (
  SELECT e.patient_id, e.event_id, e.event_date, e.value
  FROM clinical_events e JOIN index_dates i ON e.patient_id = i.patient_id
  WHERE e.event_date BETWEEN i.indx_date - 2000 AND i.indx_date),
counts AS (
  SELECT patient_id, event_id, count(*) AS feature_value FROM windowed GROUP BY patient_id, event_id),
vocab AS (
  SELECT event_id, CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT event_id FROM counts)),
count_max AS (SELECT event_id, max(feature_value) AS m FROM counts GROUP BY event_id),
scaled_counts AS (
  SELECT c.patient_id, c.event_id,
         CASE WHEN m.m = 0 THEN CAST(c.feature_value AS DOUBLE)
              ELSE floor((2000 * c.feature_value + m.m) / (2 * m.m)) / 1000 END AS normalized
  FROM counts c JOIN count_max m ON c.event_id = m.event_id),
count_pairs AS (
  SELECT s.patient_id, v.idx, s.normalized
  FROM scaled_counts s JOIN vocab v ON s.event_id = v.event_id WHERE s.normalized <> 0),
labelled AS (
  SELECT p.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = p.patient_id AND m.label = 1)
              THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT patient_id FROM count_pairs) p)
"""

INDEX_DATES_SQL = "WITH " + INDEX_DATES_CTE + "SELECT patient_id, indx_date FROM index_dates"

OBSERVATION_WINDOW_SQL = "WITH " + INDEX_DATES_CTE + "SELECT * FROM windowed"

PREDICTION_WINDOW_SQL = "WITH " + INDEX_DATES_CTE + """
SELECT e.patient_id, e.event_id, e.event_date, e.value
FROM clinical_events e JOIN index_dates i ON e.patient_id = i.patient_id
WHERE e.event_date BETWEEN i.indx_date AND i.indx_date + 30"""

COUNT_FEATURES_SQL = "WITH " + INDEX_DATES_CTE + "SELECT * FROM counts"

SORTED_VOCABULARY_SQL = "WITH " + INDEX_DATES_CTE + "SELECT event_id, idx FROM vocab"

MAX_NORMALIZED_COUNTS_SQL = "WITH " + INDEX_DATES_CTE + "SELECT * FROM scaled_counts"

DOMAIN_CTE = """,
domain AS (
  SELECT patient_id, event_id,
         sum(CASE WHEN starts_with(event_id, 'LAB') THEN 1.0 ELSE value END) AS feature_value
  FROM windowed
  WHERE value IS NOT NULL AND (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG')
                               OR starts_with(event_id, 'LAB'))
  GROUP BY patient_id, event_id)
"""

DOMAIN_FEATURES_SQL = "WITH " + INDEX_DATES_CTE + DOMAIN_CTE + "SELECT * FROM domain"

APPLIED_VOCABULARY_SQL = "WITH " + INDEX_DATES_CTE + DOMAIN_CTE + """
SELECT d.patient_id, m.idx, d.feature_value
FROM domain d JOIN event_feature_map m ON d.event_id = m.event_id"""

FITTED_SCORING_LINES_SQL = "WITH " + INDEX_DATES_CTE + DOMAIN_CTE + """,
mapped AS (
  SELECT d.patient_id, m.idx, d.feature_value,
         CASE WHEN CAST('0x' || substr(md5('48:' || CAST(d.patient_id AS VARCHAR)), 1, 8) AS BIGINT)
                   / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
  FROM domain d JOIN event_feature_map m ON d.event_id = m.event_id),
maxima AS (SELECT idx, coalesce(max(feature_value) FILTER (WHERE split = 'train'), max(feature_value)) AS m
           FROM mapped GROUP BY idx),
scaled AS (
  SELECT t.patient_id, t.idx,
         CASE WHEN x.m = 0 THEN t.feature_value ELSE round(t.feature_value / x.m, 6) END AS v
  FROM mapped t JOIN maxima x ON t.idx = x.idx WHERE t.split = 'test')
SELECT patient_id,
       CAST(patient_id AS VARCHAR) || ' ' ||
       string_agg(CAST(idx AS VARCHAR) || ':' || printf('%.6f', v), ' ' ORDER BY idx) AS line
FROM scaled GROUP BY patient_id"""

DOMAIN_LINES_SQL = "WITH " + INDEX_DATES_CTE + DOMAIN_CTE + """,
mapped AS (SELECT d.patient_id, m.idx, d.feature_value FROM domain d JOIN event_feature_map m
           ON d.event_id = m.event_id),
maxima AS (SELECT idx, max(feature_value) AS m FROM mapped GROUP BY idx),
scaled AS (SELECT t.patient_id, t.idx,
                  CASE WHEN x.m = 0 THEN t.feature_value ELSE round(t.feature_value / x.m, 6) END AS v
           FROM mapped t JOIN maxima x ON t.idx = x.idx),
pairs AS (SELECT patient_id,
                 string_agg(CAST(idx AS VARCHAR) || ':' || printf('%.6f', v), ' ' ORDER BY idx) AS p
          FROM scaled GROUP BY patient_id),
lines AS (SELECT p.patient_id,
                 CASE WHEN p.patient_id IN (SELECT patient_id FROM mortality) THEN 1 ELSE 0 END AS label, p.p
          FROM pairs p)
SELECT patient_id, label, CAST(label AS VARCHAR) || ' ' || p || ' ' AS line,
       CAST(patient_id AS VARCHAR) || ' ' || CAST(label AS VARCHAR) || ' ' || p || ' ' AS id_line
FROM lines"""

SCORING_LINES_SQL = """
WITH domain AS (
  SELECT patient_id, event_id,
         sum(CASE WHEN starts_with(event_id, 'LAB') THEN 1.0 ELSE value END) AS feature_value
  FROM clinical_events
  WHERE value IS NOT NULL AND (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG')
                               OR starts_with(event_id, 'LAB'))
  GROUP BY patient_id, event_id),
mapped AS (SELECT d.patient_id, m.idx, d.feature_value FROM domain d JOIN event_feature_map m
           ON d.event_id = m.event_id),
maxima AS (SELECT idx, max(feature_value) AS m FROM mapped GROUP BY idx),
scaled AS (SELECT t.patient_id, t.idx,
                  CASE WHEN x.m = 0 THEN t.feature_value ELSE round(t.feature_value / x.m, 6) END AS v
           FROM mapped t JOIN maxima x ON t.idx = x.idx)
SELECT patient_id, CAST(patient_id AS VARCHAR) || ' ' ||
       string_agg(CAST(idx AS VARCHAR) || ':' || printf('%.6f', v), ' ' ORDER BY idx) AS line
FROM scaled GROUP BY patient_id"""

SAMPLED_EVENTS_SQL = "SELECT * FROM clinical_events WHERE patient_id % 17 = 0"

EVENTS_WITHOUT_DESCRIPTION_SQL = """
SELECT patient_id, event_id, event_date, value FROM clinical_events
WHERE patient_id IS NOT NULL AND event_id IS NOT NULL AND event_date IS NOT NULL"""

WRITTEN_LINES_SQL = "WITH " + INDEX_DATES_CTE + """,
pairs AS (
  SELECT patient_id,
         string_agg(CAST(idx AS VARCHAR) || ':' || printf('%.3f', normalized), ' ' ORDER BY idx) AS p
  FROM count_pairs GROUP BY patient_id)
SELECT row_number() OVER (ORDER BY l.patient_id) AS ordinal, CAST(l.label AS VARCHAR) || ' ' || p.p AS line
FROM labelled l JOIN pairs p ON l.patient_id = p.patient_id"""

SVMLIGHT_COUNT_LINES_SQL = "WITH " + INDEX_DATES_CTE + """,
pairs AS (
  SELECT patient_id,
         string_agg(CAST(idx AS VARCHAR) || ':' || printf('%.6f', normalized), ' ' ORDER BY idx) AS p
  FROM count_pairs GROUP BY patient_id)
SELECT l.patient_id,
       CAST(l.label AS VARCHAR) || ' ' || p.p AS label_line,
       CAST(l.patient_id AS VARCHAR) || ' ' || CAST(l.label AS VARCHAR) || ' ' || p.p AS id_label_line,
       CAST(l.patient_id AS VARCHAR) || ' ' || p.p AS id_line
FROM labelled l JOIN pairs p ON l.patient_id = p.patient_id"""

TRAIN_TEST_SPLIT_SQL = "WITH " + INDEX_DATES_CTE + """
SELECT patient_id,
       CASE WHEN CAST('0x' || substr(md5('48:' || CAST(patient_id AS VARCHAR)), 1, 8) AS BIGINT)
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM labelled"""

MORTALITY_COUNT_LINES_SQL = "WITH " + INDEX_DATES_CTE + """,
pairs AS (
  SELECT patient_id,
         string_agg(CAST(idx AS VARCHAR) || ':' || printf('%.3f', normalized), ' ' ORDER BY idx) AS p
  FROM count_pairs GROUP BY patient_id)
SELECT l.patient_id, l.label, CAST(l.label AS VARCHAR) || ' ' || p.p AS line,
       CASE WHEN CAST('0x' || substr(md5('48:' || CAST(l.patient_id AS VARCHAR)), 1, 8) AS BIGINT)
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM labelled l JOIN pairs p ON l.patient_id = p.patient_id"""
