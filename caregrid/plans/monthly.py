"""Encounter fact and payer mart kept up to date month by month.

Claims and payments arrive for months after a visit, but on any day they touch
few visits.  ``refresh_months`` finds the visits whose claims changed since the
published state, rebuilds only their rows and rewrites only the months they lie
in, in the fact and in the mart.  Stored data of other months is not touched.

Every month of a table lies in the folder of the run that wrote it last.  One
small file, written at the end of a run, says which run that is for each month;
readers follow the newest such file, so a stopped run changes nothing and can
simply be run again.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions.keys import pack_keys, unpack_keys
from caregrid.operators.joins import broadcast_if_small
from caregrid.plans.facts import fact_claim_rollup
from caregrid.plans.marts import mart_payer_financials_monthly
from caregrid.plans.profiles import claims_as_of
from caregrid.plans.restatement import fact_as_of_sql
from caregrid.plans.staging import stg_claims
from caregrid.plans.warehouse import Warehouse
from caregrid.session import run_folder
from caregrid.sources import lake
from caregrid.sources.tables import write_table

FACT, MART = "fct_encounters", "mart_payer_financials_monthly"
DAILY_ENCOUNTERS = 1_000_000  # up to so many encounter ids are sent to every task, and the claims and visits stay in place
INPUTS = ["clinics", "payers", "providers", "patients", "patient_profile_history", "encounters", "claims"]


@dataclass(frozen=True)
class MonthlyState:
    """A published state: the day up to which claims are known, and the run that wrote each month."""

    as_of: dt.date
    runs: dict[str, str]


def read_state(spark: SparkSession, root: str) -> MonthlyState | None:
    """The newest published state, or None."""
    names = lake.list_dirs(spark, f"{root}/states")
    if not names:
        return None
    state = json.loads(lake.read_text_file(spark, f"{root}/states/{names[-1]}/state"))
    return MonthlyState(dt.date.fromisoformat(state["as_of"]), state["runs"])


def _write_months(df: DataFrame, day: str, root: str, table: str, run_id: str) -> None:
    """Write a table split by month; a large month is spread over tasks by day."""
    spread = pack_keys(df).repartitionByRange(*[c for c in (day, "encounter_id") if c in df.columns])
    (unpack_keys(spread, df).withColumn("month", F.date_format(day, "yyyy-MM"))
     .write.partitionBy("month").option("compression", "zstd").parquet(f"{root}/{table}/run={run_id}"))


def read_months(spark: SparkSession, root: str, table: str, like: DataFrame, runs: dict[str, str]) -> DataFrame:
    """The given months of a stored table, each from the run that wrote it; ``like`` has its columns."""
    paths = [f"{root}/{table}/run={run}/month={month}" for month, run in sorted(runs.items())]
    return spark.read.schema(like.schema).parquet(*paths) if paths else spark.createDataFrame([], like.schema)


def _publish(spark: SparkSession, root: str, run_id: str, state: MonthlyState) -> MonthlyState:
    text = json.dumps({"as_of": state.as_of.isoformat(), "runs": state.runs}, sort_keys=True)
    lake.write_text_file(spark, f"{root}/states/state={run_id}/state", text)
    return state


def _month_list(fact: DataFrame) -> list[str]:
    return [r.month for r in fact.select(F.date_format("encounter_date_key", "yyyy-MM").alias("month")).distinct().collect()]


def build_months(spark: SparkSession, landed: Mapping[str, DataFrame], root: str, as_of: dt.date) -> MonthlyState:
    """Build and publish every month, with the claims known on ``as_of``."""
    run_id = lake.new_run_id()
    wh = Warehouse(landed, claims_override=claims_as_of(stg_claims(landed["claims"]), as_of))
    _write_months(wh.fct_encounters, "encounter_date_key", root, FACT, run_id)
    fact = spark.read.schema(wh.fct_encounters.schema).parquet(f"{root}/{FACT}/run={run_id}")
    _write_months(mart_payer_financials_monthly(fact, wh.dim_payer), "month_start", root, MART, run_id)
    return _publish(spark, root, run_id, MonthlyState(as_of, {month: run_id for month in _month_list(fact)}))


def changed_encounters(claims: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Ids of encounters whose claims amount to something else on ``after`` than on ``before``.

    Looks only at encounters with a submission or a payment between the two days.
    """
    def arrived(column: str) -> F.Column:
        day = F.col(column).cast("date")
        return F.coalesce((day > F.lit(before)) & (day <= F.lit(after)), F.lit(False))

    def known(day: dt.date) -> DataFrame:
        return fact_claim_rollup(claims_as_of(touched, day)).select("encounter_id", F.struct(
            "billed_amount", "allowed_amount", F.coalesce("reimbursement_amount", F.lit(0)).alias("reimbursed"),
            F.coalesce("claim_status", F.lit("not_submitted")).alias("status"), "source_claim_count").alias("claims"))

    moved = claims.where(arrived("submitted_at") | arrived("paid_at")).select("encounter_id").distinct()
    touched = write_table(claims.join(broadcast_if_small(moved, DAILY_ENCOUNTERS), "encounter_id", "left_semi"),
                          run_folder(claims.sparkSession, "touched_claims"))
    old = known(before).withColumnRenamed("claims", "old")
    return (known(after).join(old, "encounter_id", "left").where(~F.col("claims").eqNullSafe(F.col("old")))
            .select("encounter_id"))


def refresh_months(spark: SparkSession, landed: Mapping[str, DataFrame], root: str, as_of: dt.date) -> list[str]:
    """Bring both tables from the published state to the claims known on ``as_of``; return the months rewritten.

    A month is rewritten exactly when rows of the fact change.  The result
    equals a full rebuild as long as only claims and payments are new.
    """
    state = read_state(spark, root)
    if state is None or as_of < state.as_of:
        raise ValueError(f"no published state up to {as_of} in {root}")
    run_id, claims = lake.new_run_id(), stg_claims(landed["claims"])
    changed = broadcast_if_small(write_table(changed_encounters(claims, state.as_of, as_of), f"{root}/work/run={run_id}/changed"),
                                 DAILY_ENCOUNTERS)
    wh = Warehouse({**{name: landed[name] for name in INPUTS},
                    "encounters": landed["encounters"].join(changed, "encounter_id", "left_semi")},
                   claims_override=claims_as_of(claims.join(changed, "encounter_id", "left_semi"), as_of))
    rebuilt = write_table(wh.fct_encounters, f"{root}/work/run={run_id}/{FACT}")
    months = sorted(_month_list(rebuilt))
    if months:
        stored = read_months(spark, root, FACT, rebuilt, {m: state.runs[m] for m in months})
        fact = stored.join(changed, "encounter_id", "left_anti").select(*rebuilt.columns).unionByName(rebuilt)
        _write_months(fact, "encounter_date_key", root, FACT, run_id)
        fact = read_months(spark, root, FACT, rebuilt, {m: run_id for m in months})
        _write_months(mart_payer_financials_monthly(fact, wh.dim_payer), "month_start", root, MART, run_id)
    _publish(spark, root, run_id, MonthlyState(as_of, state.runs | {m: run_id for m in months}))
    return months


def published_months(spark: SparkSession, landed: Mapping[str, DataFrame], root: str) -> tuple[DataFrame, DataFrame]:
    """The fact and the mart as last published."""
    state, wh = read_state(spark, root), Warehouse(landed)
    return (read_months(spark, root, FACT, wh.fct_encounters, state.runs),
            read_months(spark, root, MART, wh.mart_payer_financials_monthly, state.runs))


# SQL text of the refreshed mart (second-engine restatement used by the tests).
REFRESH_DATES = [dt.date(2026, 8, 9), dt.date(2026, 8, 10)]
DAILY_CLAIMS_REFRESH_SQL = fact_as_of_sql(REFRESH_DATES, "true", """
, old AS (SELECT * EXCLUDE (as_of_date) FROM fct WHERE as_of_date = DATE '2026-08-09')
, new AS (SELECT * EXCLUDE (as_of_date) FROM fct WHERE as_of_date = DATE '2026-08-10')
, changed AS (SELECT DISTINCT date_trunc('month', encounter_date_key) AS month
              FROM ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old)))
SELECT CAST(date_trunc('month', f.encounter_date_key) AS DATE) AS month_start, f.payer_key, d.payer_name, d.payer_type,
       CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(sum(f.billed_amount) AS DECIMAL(38,2)) AS billed_amount,
       CAST(sum(f.allowed_amount) AS DECIMAL(38,2)) AS allowed_amount,
       CAST(sum(f.reimbursement_amount) AS DECIMAL(38,2)) AS reimbursement_amount,
       CAST(sum(f.outstanding_amount) AS DECIMAL(38,2)) AS outstanding_amount,
       round(CAST(count(*) FILTER (WHERE f.claim_status = 'denied') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE f.claim_status <> 'not_submitted'), 0), 4) AS denial_rate,
       date_trunc('month', f.encounter_date_key) IN (SELECT month FROM changed) AS month_rewritten
FROM new f JOIN dim_payer d ON f.payer_key = d.payer_key GROUP BY ALL""")
