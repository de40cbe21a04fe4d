"""Visit sequences and signals against reference SQL, plus batching laws.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import sequences as sq
from cohortlens.functions.text import icd9_category
from cohortlens.plans import sequences as s

from rows import assert_same_rows, rows_of, sql_rows

CASES = [
    (s.icd9_category_job, s.ICD9_CATEGORY_SQL),
    (s.first_seen_vocabulary_job, s.FIRST_SEEN_VOCABULARY_SQL),
    (s.visit_codes_job, s.VISIT_CODES_SQL),
    (s.visit_sequences_job, s.VISIT_SEQUENCES_SQL),
    (s.decode_sequences_job, s.DECODED_SEQUENCES_SQL),
    (s.count_sequence_features_job, s.SEQUENCE_FEATURE_COUNTS_SQL),
    (s.multi_hot_visits_job, s.MULTI_HOT_VISITS_SQL),
    (s.assign_batches_job, s.ASSIGNED_BATCHES_SQL),
    (s.pad_sequences_job, s.PADDED_TRAIN_BATCHES_SQL),
    (s.read_admission_tables_job, s.ADMISSION_TABLES_SQL),
    (s.read_signals_job, s.SIGNALS_SQL),
    (s.shape_signals_job, s.SHAPED_SIGNALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(rows_of(job(spark, medium_dir)), sql_rows(medium_dir, sql))


def test_odd_rows_match_sql(spark, odd_dir):
    for job, sql in CASES:
        assert_same_rows(rows_of(job(spark, odd_dir)), sql_rows(odd_dir, sql))


def test_sequence_datasets_written(spark, medium_dir, tmp_path):
    got = s.sequence_datasets_job(spark, medium_dir, out_dir=str(tmp_path / "seq"))
    assert_same_rows(rows_of(got), sql_rows(medium_dir, s.SEQUENCE_DATASETS_SQL))
    splits = {p.name for p in (tmp_path / "seq" / "sequences").iterdir() if p.name.startswith("split=")}
    assert splits == {f"split={r.split}" for r in got.select("split").distinct().collect()}


def test_categories(spark):
    df = spark.createDataFrame([(1, "E8502"), (2, "V4581"), (3, "25000"), (4, "0389"), (5, "E1")],
                               "row_id long, icd9_code string")
    got = {r.row_id: r.c for r in df.select("row_id", icd9_category(F.col("icd9_code")).alias("c")).collect()}
    assert got == {1: "E850", 2: "V45", 3: "250", 4: "038", 5: "E1"}


def test_multi_hot_example(spark):
    seqs = spark.createDataFrame([(1, [[2, 2, 0], [7]])], "subject_id long, visits array<array<int>>")
    got = [(r.visit_no, r.ids) for r in sq.multi_hot_visits(seqs, 3).orderBy("visit_no").collect()]
    assert got == [(1, [0, 2]), (2, [])]


def test_batches_and_padding(spark, medium_dir):
    batches = s.assign_batches_job(spark, medium_dir).collect()
    sizes = {}
    for r in batches:
        sizes.setdefault(r.split, {}).setdefault(r.batch, 0)
        sizes[r.split][r.batch] += 1
    for per_batch in sizes.values():
        counts = [per_batch[b] for b in sorted(per_batch)]
        assert all(c == 45 for c in counts[:-1]) and 0 < counts[-1] <= 45
    other = s.assign_batches_job(spark, medium_dir, epoch=1).collect()
    assert {(r.subject_id, r.batch) for r in batches} != {(r.subject_id, r.batch) for r in other}
    padded = s.pad_sequences_job(spark, medium_dir).collect()
    longest = {}
    for r in padded:
        longest[r.batch] = max(longest.get(r.batch, 0), r.length)
    for r in padded:
        assert len(r.padded) == longest[r.batch]
        assert all(v == [] for v in r.padded[r.length:])
