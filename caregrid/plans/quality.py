"""Data-quality suites that gate the daily refresh, and the column tests.

Staging checks run on the landed tables before any model is built: manifest
counts, day-over-day drift (warning), null and repeated primary keys, and
orphan foreign keys.  Mart checks run on the built models: fact grain, fact
key uniqueness, null dimension keys, negative money and multiple current
patient versions.  Column tests list the offending rows themselves.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.entities import ENTITIES, ENTITY_BY_NAME, ID_PREFIXES, KEYED_ENTITIES, RELATIONSHIPS
from caregrid.functions import rounded
from caregrid.operators.joins import broadcast_if_small
from caregrid.operators.checks import check_row, key_profile, orphan_counts, union_all, zero_check
from caregrid.plans import facts as _facts  # registers the model SQL texts
from caregrid.plans.sqltext import with_models


_NULLS = "every row has its key"
_ORPHANS = "every row finds its parent"
_SURPLUS = "0 surplus rows over distinct keys"


def _landing(entity: str) -> str:
    return ENTITY_BY_NAME[entity].landing_name


# staging checks -------------------------------------------------------------
def dq_not_null(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Null primary keys of the six keyed landed tables (one shuffle-free count per table).

    The staging suite computes the same checks from the fused per-table
    profile it shares with ``dq_unique``.
    """
    return union_all([
        zero_check(landed[e].agg(F.count_if(F.col(ENTITY_BY_NAME[e].key).isNull()).alias("n")),
                   f"not_null::{_landing(e)}.{ENTITY_BY_NAME[e].key}", "n", _NULLS)
        for e in KEYED_ENTITIES])


def dq_unique(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Rows minus distinct non-null keys of the six keyed landed tables (nulls and repeats count)."""
    return _key_checks(landed)[1]


def dq_referential_integrity(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Orphans of the eight child-to-parent links, all computed in one fused pass."""
    counts = orphan_counts(landed, RELATIONSHIPS)
    o = F.col("orphans")
    return counts.select(*check_row(F.concat(F.lit("referential_integrity::"), F.col("name")), o, o == 0,
                                    _ORPHANS))


#: What was counted of each table while it was written, by table name.
Measured = Mapping[str, Mapping[str, int]]


def landed_counts(landed: Mapping[str, DataFrame], measured: Measured | None = None) -> DataFrame:
    """Row count of each landed entity: (source, entity, landed); not counted again where ``measured`` has it."""
    if measured:
        return landed["encounters"].sparkSession.createDataFrame(
            [(e.source, e.entity, measured[e.entity]["rows"]) for e in ENTITIES], "source string, entity string, landed bigint")
    return union_all([landed[e.entity].agg(F.count(F.lit(1)).alias("landed"))
                      .select(F.lit(e.source).alias("source"), F.lit(e.entity).alias("entity"), "landed")
                      for e in ENTITIES])


def _latest_run_counts(manifest: DataFrame) -> DataFrame:
    """Per (source, entity, ingest_date): summed row_count of the latest run of that date."""
    latest = manifest.groupBy("source", "entity", "ingest_date").agg(F.max("ingested_at_utc").alias("_latest"))
    return (manifest.join(latest, ["source", "entity", "ingest_date"])
            .where(F.col("ingested_at_utc") == F.col("_latest"))
            .groupBy("source", "entity", "ingest_date").agg(F.sum("row_count").alias("manifest_rows")))


def dq_manifest_row_count(landed: Mapping[str, DataFrame], manifest: DataFrame, ingest_date: dt.date,
                          measured: Measured | None = None) -> DataFrame:
    runs = _latest_run_counts(manifest.where(F.col("ingest_date") == F.lit(ingest_date)))
    joined = landed_counts(landed, measured).join(runs.drop("ingest_date"), ["source", "entity"], "left")
    expected = F.when(F.col("manifest_rows").isNull(), F.lit("a run recorded for this date")).otherwise(
        F.concat(F.col("manifest_rows").cast("string"), F.lit(" rows, as the newest run recorded")))
    name = F.concat(F.lit("manifest_row_count::"), F.col("source"), F.lit("."), F.col("entity"))
    passed = F.coalesce(F.col("landed") == F.col("manifest_rows"), F.lit(False))
    return joined.select(*check_row(name, F.col("landed"), passed, expected))


def dq_row_count_delta(landed: Mapping[str, DataFrame], manifest: DataFrame, ingest_date: dt.date,
                       measured: Measured | None = None) -> DataFrame:
    earlier = manifest.where(F.col("ingest_date") < F.lit(ingest_date))
    last_date = earlier.groupBy("source", "entity").agg(F.max("ingest_date").alias("ingest_date"))
    prev = _latest_run_counts(earlier.join(last_date, ["source", "entity", "ingest_date"], "left_semi"))
    joined = landed_counts(landed, measured).join(prev.drop("ingest_date"), ["source", "entity"])
    ratio = F.when(F.col("manifest_rows") == 0, F.lit(1.0)).otherwise(
        F.col("landed").cast("double") / F.col("manifest_rows").cast("double"))
    name = F.concat(F.lit("row_count_delta::"), F.col("source"), F.lit("."), F.col("entity"))
    return joined.select(*check_row(name, rounded(ratio, 4), (ratio >= 0.5) & (ratio <= 2.0),
                                    F.concat(F.lit("half to twice the "), F.col("manifest_rows").cast("string"),
                                             F.lit(" rows of the day before")), "warning"))


def _measured_key_checks(landed: Mapping[str, DataFrame], measured: Measured) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_key_checks`, but only distinct keys are still to be counted."""
    keys = [(e, f"{_landing(e)}.{ENTITY_BY_NAME[e].key}") for e in KEYED_ENTITIES]
    nulls = landed["encounters"].sparkSession.createDataFrame(
        [(f"not_null::{key}", measured[e]["null_keys"]) for e, key in keys], "name string, n bigint")
    surplus = [(landed[e].agg((F.lit(measured[e]["rows"]) - F.count_distinct(ENTITY_BY_NAME[e].key)).alias("n")), f"unique::{key}")
               for e, key in keys]
    return (nulls.select(*check_row(F.col("name"), F.col("n"), F.col("n") == 0, _NULLS)),
            union_all([zero_check(n, name, "n", _SURPLUS) for n, name in surplus]))


def _key_checks(landed: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Not-null and unique checks of the keyed tables from one aggregate per table."""
    nulls, uniques = [], []
    for e in KEYED_ENTITIES:
        key = ENTITY_BY_NAME[e].key
        prof = key_profile(landed[e], key).select(F.col("null_keys").alias("n"),
                                                  (F.col("rows") - F.col("distinct_keys")).alias("u"))
        nulls.append((prof, f"not_null::{_landing(e)}.{key}"))
        uniques.append((prof, f"unique::{_landing(e)}.{key}"))
    return (union_all([zero_check(p, name, "n", _NULLS) for p, name in nulls]),
            union_all([zero_check(p, name, "u", _SURPLUS) for p, name in uniques]))


def staging_checks(landed: Mapping[str, DataFrame], manifest: DataFrame, ingest_date: dt.date,
                   measured: Measured | None = None) -> DataFrame:
    """All staging checks; each keyed table is profiled once for both key checks.

    Rows and null keys come from ``measured`` if the landing counted them.
    """
    not_null, unique = _measured_key_checks(landed, measured) if measured else _key_checks(landed)
    return union_all([dq_manifest_row_count(landed, manifest, ingest_date, measured),
                      dq_row_count_delta(landed, manifest, ingest_date, measured),
                      not_null, unique, dq_referential_integrity(landed)])


def dq_exactly_one_current(patients: DataFrame, history: DataFrame) -> DataFrame:
    current = (history.where(F.col("is_current")).distinct()
               .groupBy("patient_id").agg(F.count(F.lit(1)).alias("_current")))
    per_patient = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    bad = (per_patient.join(current, "patient_id", "left")
           .agg(F.count_if(F.coalesce(F.col("_current"), F.lit(0)) != 1).alias("n")))
    return zero_check(bad, "scd2::exactly_one_current", "n", "0 patients without exactly one current version")


def dq_id_prefix(landed: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([
        zero_check(landed[t].agg(F.count_if(F.col(c).isNotNull() & ~F.col(c).startswith(p)).alias("n")),
                   f"id_prefix::{t}.{c}", "n", f"0 ids without prefix {p}")
        for t, c, p in ID_PREFIXES])


# mart checks ----------------------------------------------------------------
def dq_fact_row_count(fct: DataFrame, landed_encounters: DataFrame) -> DataFrame:
    counts = fct.agg(F.count(F.lit(1)).alias("fact_rows")).select(
        "fact_rows", landed_encounters.agg(F.count(F.lit(1))).scalar().alias("landed"))
    expected = F.concat(F.lit("equals landed encounter rows ("), F.col("landed").cast("string"), F.lit(")"))
    return counts.select(*check_row("fact_grain::encounter_row_count", F.col("fact_rows"),
                                    F.col("fact_rows") == F.col("landed"), expected))


def dq_fact_key_unique(fct: DataFrame) -> DataFrame:
    prof = key_profile(fct, "encounter_key").select((F.col("rows") - F.col("distinct_keys")).alias("n"))
    return zero_check(prof, "fact_grain::encounter_key_unique", "n", "0 surplus encounter keys")


FACT_DIMENSION_KEYS = ["patient_key", "provider_key", "clinic_key", "payer_key", "encounter_date_key"]
FACT_AMOUNTS = ["billed_amount", "allowed_amount", "reimbursement_amount", "outstanding_amount"]


def dq_foreign_keys_not_null(fct: DataFrame) -> DataFrame:
    any_null = F.lit(False)
    for k in FACT_DIMENSION_KEYS:
        any_null = any_null | F.col(k).isNull()
    return zero_check(fct.agg(F.count_if(any_null).alias("n")), "fact_integrity::foreign_keys_not_null", "n",
                      "0 rows with a null dimension key")


def dq_non_negative(fct: DataFrame) -> DataFrame:
    any_neg = F.lit(False)
    for a in FACT_AMOUNTS:
        any_neg = any_neg | F.coalesce(F.col(a) < 0, F.lit(False))
    return zero_check(fct.agg(F.count_if(any_neg).alias("n")), "financials::non_negative", "n",
                      "0 rows with a negative amount")


def dq_one_current_row(dim_patient: DataFrame) -> DataFrame:
    many = (violations_multiple_current(dim_patient).agg(F.count(F.lit(1)).alias("n")))
    return zero_check(many, "scd2::one_current_row", "n", "0 patients with more than one current version")


def _any(cols: list[str], pred) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(pred(F.col(c)), F.lit(False))
    return out


def fact_metrics() -> dict[str, F.Column]:
    """Counts over the encounter fact that decide three of its checks."""
    return {"rows": F.count(F.lit(1)), "null_keys": F.count_if(_any(FACT_DIMENSION_KEYS, lambda c: c.isNull())),
            "negative": F.count_if(_any(FACT_AMOUNTS, lambda c: c < 0))}


def mart_checks(fct: DataFrame, landed_encounters: DataFrame, dim_patient: DataFrame,
                measured: Mapping[str, int] | None = None) -> DataFrame:
    """The five mart checks; the four fact checks share one aggregate over the fact.

    With the ``fact_metrics`` counted while the fact was written, it reads only the fact's key.
    """
    counts = {name: F.lit(measured[name]) for name in fact_metrics()} if measured else fact_metrics()
    profile = fct.agg(F.count_distinct("encounter_key").alias("distinct_keys"),
                      *[count.alias(name) for name, count in counts.items()]).withColumnRenamed("rows", "fact_rows").select("*", landed_encounters.agg(F.count(F.lit(1))).scalar().alias("landed"))
    expected = F.concat(F.lit("equals landed encounter rows ("), F.col("landed").cast("string"), F.lit(")"))
    rows = F.explode(F.array(
        F.struct(*check_row("fact_grain::encounter_row_count", F.col("fact_rows"),
                            F.col("fact_rows") == F.col("landed"), expected)),
        F.struct(*check_row("fact_grain::encounter_key_unique", F.col("fact_rows") - F.col("distinct_keys"),
                            F.col("fact_rows") == F.col("distinct_keys"), "0 surplus encounter keys")),
        F.struct(*check_row("fact_integrity::foreign_keys_not_null", F.col("null_keys"), F.col("null_keys") == 0,
                            "0 rows with a null dimension key")),
        F.struct(*check_row("financials::non_negative", F.col("negative"), F.col("negative") == 0,
                            "0 rows with a negative amount")),
    ))
    fact_checks = profile.select(rows.alias("c")).select("c.*")
    return fact_checks.unionByName(dq_one_current_row(dim_patient))


# column tests ---------------------------------------------------------------
def violations_multiple_current(dim_patient: DataFrame) -> DataFrame:
    return (dim_patient.where(F.col("is_current")).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("current_rows")).where(F.col("current_rows") > 1))


def violations_fanout(fct: DataFrame) -> DataFrame:
    return (fct.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("fact_rows"))
            .where(F.col("fact_rows") > 1))


UNIQUE_COLUMNS = [("dim_clinic_location", "clinic_key"), ("dim_clinic_location", "clinic_id"),
                  ("dim_provider", "provider_key"), ("dim_provider", "provider_id"),
                  ("dim_payer", "payer_key"), ("dim_payer", "payer_id"), ("dim_patient", "patient_key"),
                  ("dim_date", "date_key"), ("fct_encounters", "encounter_key"),
                  ("fct_encounters", "encounter_id"), ("fct_referrals", "referral_key"),
                  ("fct_referrals", "referral_id")]

NOT_NULL_COLUMNS = [("dim_clinic_location", "clinic_key"), ("dim_clinic_location", "clinic_id"),
                    ("dim_provider", "provider_key"), ("dim_provider", "provider_id"),
                    ("dim_payer", "payer_key"), ("dim_payer", "payer_id"), ("dim_patient", "patient_key"),
                    ("dim_patient", "patient_id"), ("dim_patient", "effective_from"), ("dim_date", "date_key"),
                    ("fct_encounters", "encounter_key"), ("fct_encounters", "encounter_id"),
                    ("fct_encounters", "patient_key"), ("fct_encounters", "provider_key"),
                    ("fct_encounters", "clinic_key"), ("fct_encounters", "payer_key"),
                    ("fct_encounters", "encounter_date_key"), ("fct_referrals", "referral_key"),
                    ("fct_referrals", "referral_id")]

RELATIONSHIP_TESTS = [("patient_key", "dim_patient", "patient_key"), ("provider_key", "dim_provider", "provider_key"),
                      ("clinic_key", "dim_clinic_location", "clinic_key"), ("payer_key", "dim_payer", "payer_key"),
                      ("encounter_date_key", "dim_date", "date_key")]


def violations_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-null values of every tested column.

    Each model's tested columns are emitted as (model, column, value) pairs and
    all models are counted by one aggregation, so the whole test suite costs a
    single (partially aggregated) shuffle.
    """
    pairs = []
    for m in dict.fromkeys(m for m, _ in UNIQUE_COLUMNS):
        cols = [c for mm, c in UNIQUE_COLUMNS if mm == m]
        pairs.append(models[m].select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("p")).select("p.*"))
    return (union_all(pairs).where(F.col("value").isNotNull())
            .groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def violations_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts of every tested column: one aggregate per model, then unpivoted."""
    frames = []
    for m in dict.fromkeys(m for m, _ in NOT_NULL_COLUMNS):
        cols = [c for mm, c in NOT_NULL_COLUMNS if mm == m]
        agg = models[m].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in cols])).alias("t")).select("t.*"))
    return union_all(frames)


def violations_relationships(fct: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null dimension key has no dimension row.

    All five relationships are tested together: the fact is emitted as tagged
    (relationship, key) pairs, de-duplicated with partial aggregation (a hot
    key is one row per task) and anti-joined with the tagged dimension keys.
    Only the missing keys -- usually few, broadcast after a size check -- are
    joined back to the fact to list the offending rows, so the fact itself is
    never shuffled by key for this test.
    """
    def pairs(df):
        return df.select("encounter_id", F.explode(F.array(*[
            F.struct(F.lit(col).alias("relationship"), F.col(col).cast("string").alias("_k"))
            for col, _, _ in RELATIONSHIP_TESTS])).alias("p")).select("encounter_id", "p.*") \
            .where(F.col("_k").isNotNull())

    dim_keys = union_all([models[dim].select(F.lit(col).alias("relationship"),
                                             F.col(dim_key).cast("string").alias("_k"))
                          for col, dim, dim_key in RELATIONSHIP_TESTS]).where(F.col("_k").isNotNull()).distinct()
    missing = (pairs(fct).select("relationship", "_k").distinct()
               .join(dim_keys, ["relationship", "_k"], "left_anti"))
    return (pairs(fct).join(broadcast_if_small(missing), ["relationship", "_k"])
            .select("relationship", "encounter_id", F.col("_k").alias("missing_value")))


# SQL text of the checks and column tests (second-engine restatement used by the tests).
def _check_sql(name: str, observed: str, passed: str, expected: str, severity: str = "error") -> str:
    return (f"SELECT {name} AS name, CASE WHEN {passed} THEN 'pass' ELSE 'fail' END AS status, "
            f"CAST({observed} AS DOUBLE) AS observed, {expected} AS expected, '{severity}' AS severity")


def _zero_sql(name: str, observed_expr: str, source: str, expected: str) -> str:
    return (f"SELECT '{name}' AS name, CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status, "
            f"CAST(n AS DOUBLE) AS observed, '{expected}' AS expected, 'error' AS severity "
            f"FROM (SELECT coalesce({observed_expr}, 0) AS n FROM {source})")


DQ_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _zero_sql(f"not_null::{_landing(e)}.{ENTITY_BY_NAME[e].key}",
              f"count(*) FILTER (WHERE {ENTITY_BY_NAME[e].key} IS NULL)", e, _NULLS)
    for e in KEYED_ENTITIES)

DQ_UNIQUE_SQL = "\nUNION ALL\n".join(
    _zero_sql(f"unique::{_landing(e)}.{ENTITY_BY_NAME[e].key}",
              f"count(*) - count(DISTINCT {ENTITY_BY_NAME[e].key})", e, "0 surplus rows over distinct keys")
    for e in KEYED_ENTITIES)

DQ_REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    _zero_sql(f"referential_integrity::{name}", "count(*)",
              f"{child} c WHERE c.{ck} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{ck})",
              _ORPHANS)
    for name, child, ck, parent, pk in RELATIONSHIPS)

DQ_ID_PREFIX_SQL = "\nUNION ALL\n".join(
    _zero_sql(f"id_prefix::{t}.{c}", f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT starts_with({c}, '{p}'))",
              t, f"0 ids without prefix {p}")
    for t, c, p in ID_PREFIXES)

DQ_EXACTLY_ONE_CURRENT_SQL = _zero_sql(
    "scd2::exactly_one_current", "count(*) FILTER (WHERE coalesce(cur, 0) <> 1)",
    "(SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL) p LEFT JOIN "
    "(SELECT patient_id, count(*) AS cur FROM (SELECT DISTINCT * FROM patient_profile_history WHERE is_current) "
    "GROUP BY patient_id) h USING (patient_id)", "0 patients without exactly one current version")

_LANDED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.source}' AS source, '{e.entity}' AS entity, count(*) AS landed FROM {e.entity}" for e in ENTITIES)
_ORDER = "\nUNION ALL\n".join(f"SELECT {i} AS ord, '{e.entity}' AS entity" for i, e in enumerate(ENTITIES))


def _manifest_sql(d: str) -> str:
    return f"""
WITH landed AS ({_LANDED_COUNTS_SQL}),
m AS (SELECT * FROM ingestion_manifest WHERE ingest_date = DATE '{d}'),
runs AS (SELECT source, entity, sum(row_count) AS manifest_rows FROM m
         WHERE ingested_at_utc = (SELECT max(ingested_at_utc) FROM m m2
                                  WHERE m2.source = m.source AND m2.entity = m.entity)
         GROUP BY source, entity)
SELECT 'manifest_row_count::' || l.source || '.' || l.entity AS name,
       CASE WHEN l.landed = r.manifest_rows THEN 'pass' ELSE 'fail' END AS status,
       CAST(l.landed AS DOUBLE) AS observed,
       CASE WHEN r.manifest_rows IS NULL THEN 'a run recorded for this date'
            ELSE CAST(r.manifest_rows AS VARCHAR) || ' rows, as the newest run recorded' END AS expected,
       'error' AS severity
FROM landed l LEFT JOIN runs r USING (source, entity)"""


def _delta_sql(d: str) -> str:
    return f"""
WITH landed AS ({_LANDED_COUNTS_SQL}),
e AS (SELECT * FROM ingestion_manifest WHERE ingest_date < DATE '{d}'),
last_day AS (SELECT source, entity, max(ingest_date) AS ingest_date FROM e GROUP BY source, entity),
m AS (SELECT e.* FROM e JOIN last_day USING (source, entity, ingest_date)),
prev AS (SELECT source, entity, sum(row_count) AS prev_rows FROM m
         WHERE ingested_at_utc = (SELECT max(ingested_at_utc) FROM m m2
                                  WHERE m2.source = m.source AND m2.entity = m.entity)
         GROUP BY source, entity),
r AS (SELECT l.source, l.entity, p.prev_rows,
             CASE WHEN p.prev_rows = 0 THEN 1.0 ELSE CAST(l.landed AS DOUBLE) / p.prev_rows END AS ratio
      FROM landed l JOIN prev p USING (source, entity))
SELECT 'row_count_delta::' || source || '.' || entity AS name,
       CASE WHEN ratio >= 0.5 AND ratio <= 2.0 THEN 'pass' ELSE 'fail' END AS status,
       round(ratio, 4) AS observed, 'half to twice the ' || CAST(prev_rows AS VARCHAR) || ' rows of the day before' AS expected, 'warning' AS severity
FROM r"""


SNAPSHOT_DATE = "2026-08-10"
DQ_MANIFEST_ROW_COUNT_SQL = _manifest_sql(SNAPSHOT_DATE)
DQ_ROW_COUNT_DELTA_SQL = _delta_sql(SNAPSHOT_DATE)
_STAGING_CHECKS_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in [
    DQ_MANIFEST_ROW_COUNT_SQL, DQ_ROW_COUNT_DELTA_SQL, DQ_NOT_NULL_SQL, DQ_UNIQUE_SQL, DQ_REFERENTIAL_INTEGRITY_SQL])


def _summary_sql(checks_sql: str) -> str:
    return f"""
SELECT CASE WHEN count(*) FILTER (WHERE status = 'fail' AND severity = 'error') > 0 THEN 'fail' ELSE 'pass' END
           AS status,
       CAST(count(*) FILTER (WHERE status = 'fail' AND severity = 'error') AS BIGINT) AS failed_error_checks,
       CAST(count(*) FILTER (WHERE status = 'fail' AND severity = 'warning') AS BIGINT) AS failed_warning_checks,
       CAST(count(*) AS BIGINT) AS total_checks
FROM ({checks_sql})"""


STAGING_CHECKS_REPORT_SQL = _summary_sql(_STAGING_CHECKS_SQL)


_FACT = "fct_encounters"
DQ_FACT_ROW_COUNT_SQL = with_models(f"""
SELECT 'fact_grain::encounter_row_count' AS name, CASE WHEN f = l THEN 'pass' ELSE 'fail' END AS status,
       CAST(f AS DOUBLE) AS observed, 'equals landed encounter rows (' || CAST(l AS VARCHAR) || ')' AS expected,
       'error' AS severity
FROM (SELECT count(*) AS f FROM {_FACT}), (SELECT count(*) AS l FROM encounters)""", _FACT)
DQ_FACT_KEY_UNIQUE_SQL = with_models(_zero_sql("fact_grain::encounter_key_unique",
                                               "count(*) - count(DISTINCT encounter_key)", _FACT,
                                               "0 surplus encounter keys"), _FACT)
DQ_FOREIGN_KEYS_NOT_NULL_SQL = with_models(_zero_sql(
    "fact_integrity::foreign_keys_not_null",
    "count(*) FILTER (WHERE " + " OR ".join(f"{k} IS NULL" for k in FACT_DIMENSION_KEYS) + ")", _FACT,
    "0 rows with a null dimension key"), _FACT)
DQ_NON_NEGATIVE_SQL = with_models(_zero_sql(
    "financials::non_negative",
    "count(*) FILTER (WHERE " + " OR ".join(f"{a} < 0" for a in FACT_AMOUNTS) + ")", _FACT,
    "0 rows with a negative amount"), _FACT)
_MULTI_CURRENT = ("SELECT patient_id, CAST(count(*) AS BIGINT) AS current_rows FROM dim_patient WHERE is_current "
                  "GROUP BY patient_id HAVING count(*) > 1")
DQ_ONE_CURRENT_ROW_SQL = with_models(_zero_sql("scd2::one_current_row", "count(*)", f"({_MULTI_CURRENT})",
                                               "0 patients with more than one current version"), "dim_patient")
MART_CHECKS_REPORT_SQL = with_models(_summary_sql("\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in [
    f"""SELECT 'fact_grain::encounter_row_count' AS name, CASE WHEN f = l THEN 'pass' ELSE 'fail' END AS status,
       CAST(f AS DOUBLE) AS observed, '' AS expected, 'error' AS severity
       FROM (SELECT count(*) AS f FROM {_FACT}), (SELECT count(*) AS l FROM encounters)""",
    _zero_sql("k", "count(*) - count(DISTINCT encounter_key)", _FACT, ""),
    _zero_sql("n", "count(*) FILTER (WHERE " + " OR ".join(f"{k} IS NULL" for k in FACT_DIMENSION_KEYS) + ")",
              _FACT, ""),
    _zero_sql("g", "count(*) FILTER (WHERE " + " OR ".join(f"{a} < 0" for a in FACT_AMOUNTS) + ")", _FACT, ""),
    _zero_sql("c", "count(*)", f"({_MULTI_CURRENT})", "")])), _FACT, "dim_patient")

VIOLATIONS_MULTIPLE_CURRENT_SQL = with_models(_MULTI_CURRENT, "dim_patient")
VIOLATIONS_FANOUT_SQL = with_models(
    "SELECT encounter_id, CAST(count(*) AS BIGINT) AS fact_rows FROM fct_encounters GROUP BY encounter_id "
    "HAVING count(*) > 1", _FACT)
VIOLATIONS_UNIQUE_SQL = with_models("\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_COLUMNS), *dict.fromkeys(m for m, _ in UNIQUE_COLUMNS))
VIOLATIONS_NOT_NULL_SQL = with_models("\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows "
    f"FROM {m}" for m, c in NOT_NULL_COLUMNS), *dict.fromkeys(m for m, _ in NOT_NULL_COLUMNS))
VIOLATIONS_RELATIONSHIPS_SQL = with_models("\nUNION ALL\n".join(
    f"SELECT '{col}' AS relationship, f.encounter_id, CAST(f.{col} AS VARCHAR) AS missing_value "
    f"FROM fct_encounters f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {dim} d WHERE d.{dk} = f.{col})" for col, dim, dk in RELATIONSHIP_TESTS),
    _FACT, *dict.fromkeys(d for _, d, _ in RELATIONSHIP_TESTS))
