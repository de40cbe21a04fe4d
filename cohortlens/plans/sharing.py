"""Copies of the patient tables that may be shared: pseudonyms, shifted dates, no free text."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.mortality import death_records, event_log
from cohortlens.session import fresh_path

HASH_BLOCK = 64  # bytes in a block of SHA-256
MAX_SHIFT = 365


def keyed_digest(secret: str, text: Column) -> Column:
    """HMAC-SHA256 of a text, in hex.

    Values derived from the secret stand in the query plan, so keep plans and event logs of such jobs private.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def pseudonym(secret: str, patient: Column) -> Column:
    """128 bits in hex: enough that no two patients meet."""
    return F.substring(keyed_digest(secret, F.concat(F.lit("person:"), patient.cast("string"))), 1, 32)


def day_shift(secret: str, patient: Column) -> Column:
    """1 to 365 days, the same for all dates of a patient."""
    digest = keyed_digest(secret, F.concat(F.lit("shift:"), patient.cast("string")))
    return (F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % MAX_SHIFT + 1).cast("int")


def deidentify(rows: DataFrame, secret: str, date: str, others: list[str]) -> DataFrame:
    """The rows with person for patient_id, the shifted date, and of the rest only `others`, in table order."""
    if not secret:
        raise ValueError("the secret must not be empty")
    patient = F.col("patient_id")
    shifted = {date: F.date_sub(date, day_shift(secret, patient))}
    kept = [shifted.get(name, F.col(name)).alias(name) for name in rows.columns if name in (date, *others)]
    return rows.select(pseudonym(secret, patient).alias("person"), *kept)


def deidentified_extract(spark: SparkSession, data_dir: str, secret: str, out_dir: str | None = None) -> DataFrame:
    """Write the shareable events and deaths tables; returns the events.

    The secret ties pseudonyms and date shifts together between runs. Whoever knows it can undo them.
    """
    out = out_dir or fresh_path(spark, "deidentified")
    deidentify(event_log(spark, data_dir), secret, "event_date", ["event_id", "value"]).write.mode(
        "overwrite").parquet(f"{out}/events")
    deidentify(death_records(spark, data_dir), secret, "death_date", ["label"]).write.mode(
        "overwrite").parquet(f"{out}/deaths")
    return spark.read.parquet(f"{out}/events")
