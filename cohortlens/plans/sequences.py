"""Visit-sequence datasets for the recurrent mortality model, and signal loading.

Reads admissions, admission_dx and subject_labels: the category vocabulary is
fitted on the training split only and applied to every split. EEG signals are
validated, classes made 0-based, and laid out per network type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import sequences as sq
from cohortlens.operators.splits import assign_batches
from cohortlens.session import fresh_path
from cohortlens.sources import readers
from cohortlens.sources.tables import load_table


class AdmissionInputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.admissions = load_table(spark, data_dir, "admissions")
        self.dx = load_table(spark, data_dir, "admission_dx")
        self.labels = load_table(spark, data_dir, "subject_labels")

    def categorised(self) -> DataFrame:
        return sq.categorised_codes(self.dx)

    def vocabulary(self) -> DataFrame:
        train_visits = (self.admissions.join(self.labels.where(F.col("split") == "train"), "subject_id")
                        .select("hadm_id"))
        return sq.first_seen_vocabulary(self.categorised().join(train_visits, "hadm_id", "left_semi"))

    def datasets(self, vocabulary: DataFrame | None = None) -> DataFrame:
        vocab = vocabulary if vocabulary is not None else self.vocabulary()
        codes = sq.visit_codes(self.categorised(), vocab)
        seqs = sq.visit_sequences(codes, self.admissions, self.labels)
        return seqs.where(F.col("split").isNotNull()).select("subject_id", "split", "label", "visits")


def icd9_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every non-NULL admission diagnosis code."""
    return AdmissionInputs(spark, data_dir).categorised().select("row_id", "icd9_code", "category")


def disease_trajectories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which diagnosis categories tend to follow which others across admissions."""
    inputs = AdmissionInputs(spark, data_dir)
    return sq.disease_trajectories(inputs.categorised(), inputs.admissions)


def first_seen_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-split categories numbered by first appearance."""
    return AdmissionInputs(spark, data_dir).vocabulary()


def visit_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ids per admission in charting order."""
    inputs = AdmissionInputs(spark, data_dir)
    return sq.visit_codes(inputs.categorised(), inputs.vocabulary())


def visit_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's visits in admission-time order with the label."""
    inputs = AdmissionInputs(spark, data_dir)
    codes = sq.visit_codes(inputs.categorised(), inputs.vocabulary())
    return sq.visit_sequences(codes, inputs.admissions, inputs.labels).select(
        "subject_id", "visit_ids", "visits", "label")


def sequence_datasets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-subject sequences with split and label; writes the vocabulary and one table per split."""
    out = out_dir or fresh_path(spark, "sequence_datasets")
    inputs = AdmissionInputs(spark, data_dir)
    inputs.vocabulary().write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    inputs.datasets(vocab).write.mode("overwrite").partitionBy("split").parquet(f"{out}/sequences")
    stored = spark.read.parquet(f"{out}/sequences")
    return stored.select("subject_id", "split", "label", "visits")


def decode_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id occurrence of the sequences with its category."""
    inputs = AdmissionInputs(spark, data_dir)
    vocab = inputs.vocabulary()
    return sq.decode_sequences(inputs.datasets(vocab), vocab)


def count_sequence_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category ids per split."""
    return sq.count_sequence_features(AdmissionInputs(spark, data_dir).datasets())


def multi_hot_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in-vocabulary ids per visit, with the vocabulary width."""
    inputs = AdmissionInputs(spark, data_dir)
    vocab = inputs.vocabulary()
    return sq.multi_hot_visits(inputs.datasets(vocab), vocab.count())


def readmission_report_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Share of admissions followed by another one within 30 days, per main diagnosis category."""
    return sq.readmissions(sq.categorised_codes(load_table(spark, data_dir, "admission_dx")),
                           load_table(spark, data_dir, "admissions"), days)


def assign_batches_job(spark: SparkSession, data_dir: str, batch_size: int = 45, epoch: int = 0,
                       seed: int = 0) -> DataFrame:
    """Batch number per subject within its split for one epoch."""
    seqs = AdmissionInputs(spark, data_dir).datasets()
    return assign_batches(seqs, "subject_id", batch_size, epoch, seed).select("subject_id", "split", "batch")


def pad_sequences_job(spark: SparkSession, data_dir: str, split: str = "train",
                      batch_size: int = 45) -> DataFrame:
    """Training batches ordered by length and right-padded to the longest sequence."""
    seqs = AdmissionInputs(spark, data_dir).datasets().where(F.col("split") == split)
    return sq.pad_sequences(assign_batches(seqs, "subject_id", batch_size, epoch=0, seed=0))


def read_admission_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses with subject, admit time, split and mortality."""
    return readers.read_admission_tables(spark, data_dir)


def read_signals_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid 178-sample signals with 0-based classes; others are quarantined."""
    out = quarantine_dir or fresh_path(spark, "signal_quarantine")
    return readers.read_signals(load_table(spark, data_dir, "eeg_signals"), quarantine_path=out)


def shape_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, one-channel and per-step layouts of every valid signal."""
    signals = readers.read_signals(load_table(spark, data_dir, "eeg_signals"))
    return sq.shape_signals(signals)


# ---------------------------------------------------------------- reference SQL

SEQUENCE_CTE = """
cat AS (SELECT row_id, hadm_id, seq_num, icd9_code,
               CASE WHEN starts_with(icd9_code, 'E') THEN substr(icd9_code, 1, 4)
                    ELSE substr(icd9_code, 1, 3) END AS category
        FROM admission_dx WHERE icd9_code IS NOT NULL),
vocab AS (
  SELECT category, CAST(row_number() OVER (ORDER BY first_row, category) - 1 AS INTEGER) AS idx
  FROM (SELECT c.category, min(c.row_id) AS first_row
        FROM cat c JOIN admissions a ON c.hadm_id = a.hadm_id
        JOIN subject_labels l ON a.subject_id = l.subject_id
        WHERE l.split = 'train' GROUP BY c.category)),
vcodes AS (
  SELECT c.hadm_id,
         coalesce(list(v.idx ORDER BY c.seq_num, c.row_id) FILTER (WHERE v.idx IS NOT NULL),
                  CAST([] AS INTEGER[])) AS codes
  FROM cat c LEFT JOIN vocab v ON c.category = v.category GROUP BY c.hadm_id),
seqs AS (
  SELECT a.subject_id, list(a.hadm_id ORDER BY a.admit_time, a.hadm_id) AS visit_ids,
         list(v.codes ORDER BY a.admit_time, a.hadm_id) AS visits
  FROM vcodes v JOIN admissions a ON v.hadm_id = a.hadm_id GROUP BY a.subject_id),
labelled AS (
  SELECT s.*, CASE WHEN l.mortality <> -1 THEN l.mortality END AS label, l.split
  FROM seqs s LEFT JOIN subject_labels l ON s.subject_id = l.subject_id),
datasets AS (SELECT subject_id, split, label, visits FROM labelled WHERE split IS NOT NULL)
"""

ICD9_CATEGORY_SQL = "WITH " + SEQUENCE_CTE + "SELECT row_id, icd9_code, category FROM cat"
FIRST_SEEN_VOCABULARY_SQL = "WITH " + SEQUENCE_CTE + "SELECT category, idx FROM vocab"
VISIT_CODES_SQL = "WITH " + SEQUENCE_CTE + "SELECT hadm_id, codes FROM vcodes"
VISIT_SEQUENCES_SQL = "WITH " + SEQUENCE_CTE + "SELECT subject_id, visit_ids, visits, label FROM labelled"
SEQUENCE_DATASETS_SQL = "WITH " + SEQUENCE_CTE + "SELECT * FROM datasets"
DECODED_SEQUENCES_SQL = "WITH " + SEQUENCE_CTE + """,
visits AS (SELECT subject_id, CAST(generate_subscripts(visits, 1) AS INTEGER) AS visit_no,
                  unnest(visits) AS codes FROM datasets),
ids AS (SELECT subject_id, visit_no, CAST(generate_subscripts(codes, 1) AS INTEGER) AS position,
               unnest(codes) AS idx FROM visits)
SELECT i.subject_id, i.visit_no, i.position, i.idx, v.category
FROM ids i LEFT JOIN vocab v ON i.idx = v.idx"""
SEQUENCE_FEATURE_COUNTS_SQL = "WITH " + SEQUENCE_CTE + """
SELECT split, count(DISTINCT idx) AS num_features FROM (
  SELECT split, unnest(CASE WHEN len(flatten(visits)) = 0 THEN [NULL] ELSE flatten(visits) END) AS idx
  FROM datasets) GROUP BY split"""
MULTI_HOT_VISITS_SQL = "WITH " + SEQUENCE_CTE + """,
visits AS (SELECT subject_id, CAST(generate_subscripts(visits, 1) AS INTEGER) AS visit_no,
                  unnest(visits) AS codes FROM datasets),
width AS (SELECT CAST(count(*) AS INTEGER) AS w FROM vocab)
SELECT subject_id, visit_no, list_sort(list_distinct(list_filter(codes, lambda x: x >= 0 AND x < w))) AS ids,
       w AS width
FROM visits JOIN width ON TRUE"""
ASSIGNED_BATCHES_SQL = "WITH " + SEQUENCE_CTE + """
SELECT subject_id, split,
       CAST(floor((row_number() OVER (
         PARTITION BY split
         ORDER BY CAST('0x' || substr(md5('0:0:' || CAST(subject_id AS VARCHAR)), 1, 8) AS BIGINT), subject_id)
         - 1) / 45) AS INTEGER) AS batch
FROM datasets"""
PADDED_TRAIN_BATCHES_SQL = "WITH " + SEQUENCE_CTE + """,
train AS (SELECT * FROM datasets WHERE split = 'train'),
batched AS (
  SELECT subject_id, visits, len(visits) AS length,
         CAST(floor((row_number() OVER (
           ORDER BY CAST('0x' || substr(md5('0:0:' || CAST(subject_id AS VARCHAR)), 1, 8) AS BIGINT), subject_id)
           - 1) / 45) AS INTEGER) AS batch
  FROM train),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch ORDER BY length DESC, subject_id) AS INTEGER) AS position,
         max(length) OVER (PARTITION BY batch) AS longest
  FROM batched)
SELECT subject_id, batch, position, CAST(length AS INTEGER) AS length,
       list_concat(visits, list_transform(range(longest - length), lambda x: CAST([] AS INTEGER[]))) AS padded
FROM ranked"""
ADMISSION_TABLES_SQL = """
SELECT d.row_id, d.hadm_id, d.seq_num, d.icd9_code, a.subject_id, a.admit_time, l.split, l.mortality
FROM admission_dx d JOIN admissions a ON d.hadm_id = a.hadm_id
LEFT JOIN subject_labels l ON a.subject_id = l.subject_id"""
SIGNALS_SQL = """
SELECT signal_id, signal, label - 1 AS class FROM eeg_signals
WHERE len(signal) = 178 AND list_count(signal) = 178"""
SHAPED_SIGNALS_SQL = """
SELECT signal_id, signal AS flat, [signal] AS channels, list_transform(signal, lambda x: [x]) AS steps,
       label - 1 AS class
FROM eeg_signals WHERE len(signal) = 178 AND list_count(signal) = 178"""

DISEASE_TRAJECTORIES_SQL = "WITH " + SEQUENCE_CTE + """,
onsets AS (SELECT a.subject_id, c.category, min(a.admit_time) AS onset
           FROM cat c JOIN admissions a ON c.hadm_id = a.hadm_id GROUP BY a.subject_id, c.category),
carriers AS (SELECT category, count(*) AS n FROM onsets GROUP BY category),
pairs AS (SELECT x.category AS earlier, y.category AS later, count(*) AS with_both,
                 count(*) FILTER (WHERE x.onset < y.onset) AS in_order
          FROM onsets x JOIN onsets y ON x.subject_id = y.subject_id AND x.category <> y.category GROUP BY ALL)
SELECT earlier, later, in_order, with_both, in_order / with_both AS share,
       with_both * (SELECT count(DISTINCT subject_id) FROM onsets) / (e.n * l.n) AS lift
FROM pairs JOIN carriers e ON earlier = e.category JOIN carriers l ON later = l.category WHERE in_order > 0"""

READMISSIONS_SQL = """
WITH stays AS (SELECT DISTINCT * FROM admissions),
main AS (SELECT hadm_id, arg_min(CASE WHEN starts_with(icd9_code, 'E') THEN substr(icd9_code, 1, 4)
                                      ELSE substr(icd9_code, 1, 3) END, (seq_num, row_id)) AS category
         FROM admission_dx WHERE icd9_code IS NOT NULL GROUP BY hadm_id),
judged AS (SELECT m.category, EXISTS (SELECT 1 FROM stays b WHERE b.subject_id = a.subject_id
                    AND b.admit_time > a.admit_time AND b.admit_time <= a.admit_time + INTERVAL 720 HOUR) AS again
           FROM stays a JOIN main m ON a.hadm_id = m.hadm_id),
counts AS (SELECT category, count(*) AS n, count(*) FILTER (WHERE again) AS r FROM judged GROUP BY category)
SELECT category, n AS admissions, r AS readmitted, r / n AS rate,
       r / n / nullif((SELECT sum(r) / sum(n) FROM counts), 0) AS relative_rate FROM counts"""
