"""Shareable copies of the patient tables. The secrets and patients are made up for these tests."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import sharing
from cohortlens.plans.mortality import death_records, event_log


def test_digest_is_an_hmac(spark):
    found = spark.range(3).select(sharing.keyed_digest("river", F.col("id").cast("string"))).collect()
    key = hashlib.sha256(b"river").digest()
    assert [r[0] for r in found] == [hmac.new(key, str(i).encode(), "sha256").hexdigest() for i in range(3)]


def test_extract_hides_patients_and_keeps_intervals(spark, small_dir, tmp_path):
    found = sharing.deidentified_extract(spark, small_dir, "river", str(tmp_path))
    assert found.columns == ["person", "event_id", "event_date", "value"]
    deaths = spark.read.parquet(f"{tmp_path}/deaths")
    assert deaths.columns == ["person", "death_date", "label"]
    ids = event_log(spark, small_dir).select("patient_id").union(death_records(spark, small_dir).select("patient_id")).distinct()
    names = {r[0]: tuple(r)[1:] for r in ids.select("patient_id", sharing.pseudonym("river", F.col("patient_id")),
                                                    sharing.day_shift("river", F.col("patient_id"))).collect()}
    assert len({name for name, _ in names.values()}) == len(names)
    shifts = {shift for _, shift in names.values()}
    assert len(shifts) > 1 and min(shifts) >= 1 and max(shifts) <= 365

    def hidden(rows):
        return sorted((names[r[0]][0], r[1].toordinal() - names[r[0]][1], *map(str, r[2:])) for r in rows.collect())

    def shown(rows):
        return sorted((r[0], r[1].toordinal(), *map(str, r[2:])) for r in rows.collect())

    columns = ["event_date", "event_id", "value"]
    assert shown(found.select("person", *columns)) == hidden(event_log(spark, small_dir).select("patient_id", *columns))
    assert shown(deaths) == hidden(death_records(spark, small_dir).select("patient_id", "death_date", "label"))


def test_secrets_matter(spark):
    names = [{r[0] for r in spark.range(50).select(sharing.pseudonym(s, F.col("id"))).collect()} for s in ("a", "b", "a")]
    assert names[0] == names[2] and not names[0] & names[1]
    with pytest.raises(ValueError):
        sharing.deidentify(spark.range(1), "", "event_date", [])
