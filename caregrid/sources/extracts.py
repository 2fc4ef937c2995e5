"""File extracts: indented JSON arrays per entity and headed simulator CSV exports."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.entities import SCHEMAS
from caregrid.session import ship_package


RECORDS_PER_BATCH = 5_000


def array_elements(text: str) -> Iterator[object]:
    """Elements of the one JSON array that a text holds, decoded one at a time; anything else in it is an error."""
    decode, blank = json.JSONDecoder(parse_float=str).raw_decode, re.compile(r"[ \t\n\r]*")

    def next_sign(at: int) -> tuple[str, int]:
        at = blank.match(text, at).end()
        return text[at:at + 1], at

    sign, at = next_sign(0)
    if sign != "[":
        raise ValueError("an extract must hold one JSON array")
    sign, start = next_sign(at + 1)
    if sign == "]":
        at = start
    while sign != "]":
        element, at = decode(text, start)
        yield element
        sign, at = next_sign(at)
        if sign not in (",", "]") or not sign:
            raise ValueError(f"the JSON array of an extract is damaged at character {at}")
        start = next_sign(at + 1)[1]
    if next_sign(at + 1)[0]:
        raise ValueError("an extract must hold nothing behind its JSON array")


def read_json_arrays(spark: SparkSession, paths: str | list[str], entity: str) -> DataFrame:
    """Rows of entity files that each hold one (indented) JSON array of records.

    Typed by the entity's schema: missing keys read as null, keys
    outside the schema are dropped, and a file that is not one valid JSON array, with
    nothing behind it, fails the job.  Spark's own JSON functions ignore what
    follows a complete value, so each file is parsed strictly in the task that
    reads it; extracts split into several files are read in parallel.  A task
    holds the text of one file and a few thousand of its records.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = map(json.dumps, array_elements(text.as_py()))
                while some := list(islice(found, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], ["record"])

    ship_package(spark)
    rows = spark.read.text(paths, wholetext=True).mapInArrow(records, "record string")
    return rows.select(F.from_json("record", SCHEMAS[entity], {"mode": "FAILFAST"}).alias("r")).select("r.*")


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with every column as text; quotes inside a value are doubled and it may hold line breaks."""
    return (spark.read.option("header", True).option("inferSchema", False).option("mode", "FAILFAST")
            .option("escape", '"').option("multiLine", True).csv(path))


def _col(df: DataFrame, name: str) -> Column | None:
    """Column by case-insensitive header name, or None when absent."""
    for c in df.columns:
        if c.upper() == name.upper():
            return F.col(f"`{c}`")
    return None


def _text(df: DataFrame, name: str, default: str | None = None) -> Column:
    c = _col(df, name)
    if c is None:
        return F.lit(default)
    c = F.when(c == "", F.lit(None)).otherwise(c)
    return c if default is None else F.coalesce(c, F.lit(default))


def _local_ts(c: Column) -> Column:
    """Zone-less timestamp from ISO text; a trailing Z or offset is dropped, not applied."""
    return F.to_timestamp_ntz(F.regexp_replace(c, r"(Z|[+-]\d{2}:?\d{2})$", ""))


def normalize_patients(patients: DataFrame) -> DataFrame:
    birth = _text(patients, "BIRTHDATE")
    return patients.select(
        F.concat(F.lit("PAT-SYN-"), _text(patients, "Id")).alias("patient_id"),
        F.to_date(birth).alias("birth_date"),
        _text(patients, "GENDER").alias("sex"),
        F.to_timestamp_ntz(F.concat(birth, F.lit("T00:00:00"))).alias("created_at"))


def normalize_clinics(organizations: DataFrame) -> DataFrame:
    o = organizations
    return o.select(F.concat(F.lit("CLN-SYN-"), _text(o, "Id")).alias("clinic_id"),
                    _text(o, "NAME").alias("clinic_name"), _text(o, "CITY").alias("city"),
                    _text(o, "STATE").alias("state"), F.lit("America/New_York").alias("timezone"))


def normalize_providers(providers: DataFrame) -> DataFrame:
    """Headers resolve case-insensitively; an absent organisation gives an empty
    clinic suffix and an absent speciality ``GENERAL PRACTICE``."""
    p = providers
    return p.select(
        F.concat(F.lit("PRV-SYN-"), _text(p, "ID")).alias("provider_id"),
        F.concat(F.lit("CLN-SYN-"), _text(p, "ORGANIZATION", "")).alias("clinic_id"),
        _text(p, "SPECIALITY", "GENERAL PRACTICE").alias("specialty"),
        F.lit("synthea_source").alias("employment_type"),
        F.lit(32).cast(T.IntegerType()).alias("weekly_capacity_hours"),
        F.lit(True).alias("active_flag"))


def normalize_encounters(encounters: DataFrame) -> DataFrame:
    """Every simulated encounter is a completed 60-minute visit; payer, class and
    cost fall back to ``UNKNOWN``, ``encounter`` and 0 when absent or empty."""
    e = encounters
    cost = F.coalesce(_text(e, "BASE_ENCOUNTER_COST").cast(T.DecimalType(18, 2)),
                      F.lit(0).cast(T.DecimalType(18, 2)))
    return e.select(
        F.concat(F.lit("ENC-SYN-"), _text(e, "Id")).alias("encounter_id"),
        F.concat(F.lit("PAT-SYN-"), _text(e, "PATIENT")).alias("patient_id"),
        F.concat(F.lit("PRV-SYN-"), _text(e, "PROVIDER")).alias("provider_id"),
        F.concat(F.lit("CLN-SYN-"), _text(e, "ORGANIZATION")).alias("clinic_id"),
        F.concat(F.lit("PAY-SYN-"), _text(e, "PAYER", "UNKNOWN")).alias("payer_id"),
        _local_ts(_text(e, "START")).alias("start_ts"),
        _local_ts(_text(e, "STOP")).alias("end_ts"),
        F.lit(60).cast(T.IntegerType()).alias("scheduled_duration_minutes"),
        _text(e, "ENCOUNTERCLASS", "encounter").alias("session_type"),
        F.lit("completed").alias("status"),
        cost.alias("base_encounter_cost"))


def import_simulator_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Map the four headed exports under ``folder`` onto the landed entity schemas.

    The exports carry no profile history, payers or claims; a warehouse built
    from them alone needs those supplied separately.
    """
    def read(name: str) -> DataFrame:
        return read_headed_csv(spark, f"{folder.rstrip('/')}/{name}")

    return {
        "patients": normalize_patients(read("patients.csv")),
        "clinics": normalize_clinics(read("organizations.csv")),
        "providers": normalize_providers(read("providers.csv")),
        "encounters": normalize_encounters(read("encounters.csv")),
    }
