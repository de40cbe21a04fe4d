"""Streaming jobs: arrival in several files, stop and restart, and arrival order.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming import jobs, queries

from rows import assert_same_rows, rows_of, sql_rows


def _land(src: str, folder, pieces: int, reverse: bool = False) -> list:
    """Split a table into arrival files ordered by recorded_at (or reversed)."""
    table = pq.read_table(src)
    order = "recorded_at" if "recorded_at" in table.column_names else "patient_id"
    table = table.sort_by([(order, "descending" if reverse else "ascending")])
    step = -(-table.num_rows // pieces)
    files = []
    for i in range(pieces):
        path = folder / f"part-{i:03d}.parquet"
        files.append((path, table.slice(i * step, step)))
    return files


def _release(files):
    for path, piece in files:
        pq.write_table(piece, path)


def test_ingest_resumes_without_loss(spark, medium_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(os.path.join(medium_dir, "clinical_events.parquet"), landing, 5)
    home = str(tmp_path / "out")
    stream = lambda: jobs.read_stream(spark, str(landing), SCHEMAS["clinical_events"], max_files_per_trigger=1)
    _release(files[:2])
    jobs.ingest_events(stream(), f"{home}/events", f"{home}/q", f"{home}/ck")
    _release(files[2:])
    jobs.ingest_events(stream(), f"{home}/events", f"{home}/q", f"{home}/ck")
    jobs.ingest_events(stream(), f"{home}/events", f"{home}/q", f"{home}/ck")
    got = rows_of(jobs.read_ingested(spark, f"{home}/events"))
    assert_same_rows(got, sql_rows(medium_dir, queries.INGESTED_EVENTS_SQL), rel=0)


def test_ingest_in_reverse_order(spark, medium_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _release(_land(os.path.join(medium_dir, "clinical_events.parquet"), landing, 3, reverse=True))
    home = str(tmp_path / "out")
    stream = jobs.read_stream(spark, str(landing), SCHEMAS["clinical_events"], max_files_per_trigger=1)
    jobs.ingest_events(stream, f"{home}/events", f"{home}/q", f"{home}/ck")
    got = rows_of(jobs.read_ingested(spark, f"{home}/events"))
    assert_same_rows(got, sql_rows(medium_dir, queries.INGESTED_EVENTS_SQL), rel=0)


def test_counts_and_outcomes_incremental(spark, medium_dir, tmp_path):
    for table, run, read, sql in (
            ("clinical_events", jobs.incremental_counts, jobs.read_counts, queries.INCREMENTAL_COUNTS_SQL),
            ("mortality", jobs.upsert_outcomes, jobs.read_outcomes, queries.OUTCOMES_SQL)):
        landing = tmp_path / table
        landing.mkdir()
        files = _land(os.path.join(medium_dir, f"{table}.parquet"), landing, 4, reverse=True)
        home = str(tmp_path / f"{table}-out")
        stream = lambda: jobs.read_stream(spark, str(landing), SCHEMAS[table], max_files_per_trigger=1)
        _release(files[:1])
        run(stream(), f"{home}/table", f"{home}/ck")
        _release(files[1:])
        run(stream(), f"{home}/table", f"{home}/ck")
        run(stream(), f"{home}/table", f"{home}/ck")
        want = sql_rows(medium_dir, sql)
        assert_same_rows(rows_of(read(spark, f"{home}/table")), want, rel=0)


SCHEMA = "patient_id long, event_id string, event_date date, value double"


def counts_of(spark, path):
    return {r.patient_id: r.event_count for r in jobs.read_counts(spark, path).collect()}


def test_replayed_batch_counts_once(spark, tmp_path):
    path = str(tmp_path / "counts")
    rows = [(i, "LAB1", None, 1.0) for i in range(40)]
    for number, some in ((0, rows), (1, rows[:1]), (1, rows[:1])):
        jobs.count_table(spark, path).merge(jobs.counted(spark.createDataFrame(some, SCHEMA)), number)
    assert counts_of(spark, path) == {i: 2 if i == 0 else 1 for i in range(40)}


def test_stop_before_the_log_entry_loses_nothing(spark, tmp_path, monkeypatch):
    table = jobs.count_table(spark, str(tmp_path / "counts"))
    batch = jobs.counted(spark.createDataFrame([(1, "LAB1", None, 1.0)], SCHEMA))
    table.merge(batch, 0)

    def stop(*entry):
        raise InterruptedError

    monkeypatch.setattr(table, "commit", stop)
    with pytest.raises(InterruptedError):
        table.merge(batch, 1)
    assert counts_of(spark, table.path) == {1: 1}
    monkeypatch.undo()
    table.merge(batch, 1)
    assert counts_of(spark, table.path) == {1: 2}


def test_runs_are_merged_by_size(spark, tmp_path):
    table = jobs.count_table(spark, str(tmp_path / "counts"))
    table.fan_in = 3
    for number in range(10):
        table.merge(jobs.counted(spark.createDataFrame([(7, "LAB1", None, 1.0), (number, "LAB2", None, None)], SCHEMA)), number)
    _, runs = table.last_entry()
    assert sorted(size for _, size in runs) == [0, 2]
    merged = table.read_runs([path for path, size in runs if size == 2])
    assert merged.count() == merged.select("patient_id", "event_id").distinct().count() == 10
    rows = {(r.patient_id, r.event_id): (r.event_count, r.value_count) for r in table.read().collect()}
    assert rows == {(7, "LAB1"): (10, 10)} | {(i, "LAB2"): (1, 0) for i in range(10)}


@pytest.mark.parametrize("reverse", [False, True])
def test_watch_list_in_any_arrival_order(spark, small_dir, tmp_path, reverse):
    table = pq.read_table(os.path.join(small_dir, "lab_results.parquet")).sort_by(
        [("date_resulted", "descending" if reverse else "ascending")])
    step = -(-table.num_rows // 3)
    codes = spark.read.parquet(os.path.join(small_dir, "code_sets.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        pq.write_table(table.slice(i * step, step + 5), landing / f"part-{i}.parquet")  # some rows arrive twice
        stream = jobs.read_stream(spark, str(landing), SCHEMAS["lab_results"])
        jobs.watch_abnormal_labs(stream, codes, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    got = rows_of(jobs.read_watch_list(spark, str(tmp_path / "table")))
    assert_same_rows(got, sql_rows(small_dir, queries.ABNORMAL_LAB_WATCH_SQL), rel=0)


def test_replaced_source_file(spark, small_dir, odd_dir, tmp_path):
    source = tmp_path / "mortality.parquet"
    for folder in (small_dir, odd_dir):
        pq.write_table(pq.read_table(os.path.join(folder, "mortality.parquet")), source)
        got = rows_of(queries.mortality_outcome_upsert_job(spark, str(tmp_path)))
        assert_same_rows(got, sql_rows(folder, queries.OUTCOMES_SQL), rel=0)


def test_query_functions_on_odd_rows(spark, odd_dir):
    for job, sql in ((queries.event_ingest_job, queries.INGESTED_EVENTS_SQL),
                     (queries.mortality_outcome_upsert_job, queries.OUTCOMES_SQL),
                     (queries.incremental_count_features_job, queries.INCREMENTAL_COUNTS_SQL),
                     (queries.abnormal_lab_watch_job, queries.ABNORMAL_LAB_WATCH_SQL)):
        first = rows_of(job(spark, odd_dir))
        assert_same_rows(first, sql_rows(odd_dir, sql), rel=0)
        assert rows_of(job(spark, odd_dir)) == first


def test_event_id_validity(spark):
    from pyspark.sql import functions as F
    ids = ["DIAG1", "LAB22", "PROC0", "DIAG", "diag1", "DIAG1 ", " DIAG1", "DIAG1\n", "DRUGx1", None]
    df = spark.createDataFrame([(1, i, "2020-01-01") for i in ids], "patient_id long, event_id string, d string")
    df = df.withColumn("event_date", F.to_date("d"))
    got = {r.event_id: r.reason for r in df.select("event_id", jobs.invalid_reason().alias("reason")).collect()}
    assert [i for i in ids if got[i] is None] == ["DIAG1", "LAB22", "PROC0"]
