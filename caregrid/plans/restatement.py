"""Payer financials replayed as known at past dates.

Late claims restate earlier months: a claim submitted in March for a January
visit changes January's numbers.  ``financials_restated`` gives the payer mart
as it would have been published on each as-of date, without repeating visits or
claims for every date.  A claim is an event at the as-of date that first knows
it, and another at the one that first knows its payment.  Running totals of
these events tell between which as-of dates a visit's claims stayed the same,
and every such stretch is counted once.  Only the finished totals per payer,
month and stretch are spread over the as-of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions import month_start, rounded_ratio, to_money, to_total_money


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


# What the fact needs to know of a visit's claims, all of it summable over claims.
CLAIM_TOTALS = ["billed", "billed_known", "allowed", "allowed_known", "reimbursed", "denied", "above_denied",
                "unsubmitted", "above_unsubmitted", "with_status"]


def _first_known(day: Column, as_of_dates: list[dt.date]) -> Column:
    """Number of the first as-of date on or after a day, or of all dates if there is none."""
    return F.size(F.filter(F.array(*[F.lit(d) for d in as_of_dates]), lambda a: a < day))


def _status_counts(status: Column) -> dict[str, Column]:
    """Where a claim status stands among those that decide the roll-up, the greatest text of all claims."""
    return {"denied": status == "denied", "above_denied": status > "denied", "unsubmitted": status == "not_submitted",
            "above_unsubmitted": status > "not_submitted", "with_status": status.isNotNull()}


def claim_stretches(stg_claims: DataFrame, as_of_dates: list[dt.date]) -> DataFrame:
    """Totals of each encounter's claims for every stretch of as-of dates in which they stay the same.

    A stretch runs from date number ``since`` up to, not including, ``until``.
    The stretches of an encounter cover all dates; before its first claim the
    totals are zero.  Until its payment is known a claim is pending and nothing
    is reimbursed.  However many claims an encounter id has, they are added up
    before the running totals, which see at most one row per as-of date.
    """
    end = len(as_of_dates)
    zero = F.lit(0).cast("decimal(18,2)")
    known, paid = (_first_known(F.col(c).cast("date"), as_of_dates) for c in ("submitted_at", "paid_at"))
    claims = (stg_claims.where(F.col("encounter_id").isNotNull() & F.col("submitted_at").isNotNull())
              .select("*", known.alias("known"), F.when(F.col("paid_at").isNotNull(), paid).otherwise(0).alias("paid"))
              .where(F.col("known") < end))
    open_until = F.col("paid") > F.col("known")

    def count(flag: Column) -> Column:
        return F.coalesce(flag.cast("int"), F.lit(0))

    final, pending = _status_counts(F.col("claim_status")), _status_counts(F.lit("pending"))
    reimbursed = F.coalesce(F.col("reimbursement_amount"), zero)
    submitted = F.struct(
        F.col("known").alias("since"),
        F.coalesce("billed_amount", zero).alias("billed"), count(F.col("billed_amount").isNotNull()).alias("billed_known"),
        F.coalesce("allowed_amount", zero).alias("allowed"), count(F.col("allowed_amount").isNotNull()).alias("allowed_known"),
        F.when(open_until, zero).otherwise(reimbursed).alias("reimbursed"),
        *[F.when(open_until, count(pending[n])).otherwise(count(final[n])).alias(n) for n in final])
    payment = F.struct(
        F.col("paid").alias("since"), zero.alias("billed"), F.lit(0).alias("billed_known"), zero.alias("allowed"),
        F.lit(0).alias("allowed_known"), reimbursed.alias("reimbursed"),
        *[(count(final[n]) - count(pending[n])).alias(n) for n in final])
    events = F.when(open_until & (F.col("paid") < end), F.array(submitted, payment)).otherwise(F.array(submitted))
    changes = (claims.select("encounter_id", F.inline(events)).groupBy("encounter_id", "since")
               .agg(*[F.sum(c).alias(c) for c in CLAIM_TOTALS]))

    in_order = Window.partitionBy("encounter_id").orderBy("since")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = changes.select("encounter_id", "since", F.lead("since", 1, end).over(in_order).alias("until"),
                               F.row_number().over(in_order).alias("n"), *[F.sum(c).over(running).alias(c) for c in CLAIM_TOTALS])
    totals = [c for c in stretches.columns if c not in ("encounter_id", "n")]
    own = F.struct(*totals)
    before = F.struct(F.lit(0).alias("since"), F.col("since").alias("until"),
                      *[F.lit(0).cast(stretches.schema[c].dataType).alias(c) for c in CLAIM_TOTALS])
    first = (F.col("n") == 1) & (F.col("since") > 0)
    return stretches.select("encounter_id", F.inline(F.when(first, F.array(before, own)).otherwise(F.array(own))))


def financials_restated(wh, as_of_dates: list[dt.date]) -> DataFrame:
    """The payer mart as known on each of the ascending ``as_of_dates``, visits up to that date only."""
    end, zero = len(as_of_dates), F.lit(0).cast("decimal(18,2)")
    visits = (wh.encounter_base.select("encounter_id", "payer_key", "encounter_date_key", "base_encounter_cost",
                                       _first_known(F.col("encounter_date_key"), as_of_dates).alias("held"))
              .where(F.col("held") < end))
    seen = visits.join(claim_stretches(wh.stg("claims"), as_of_dates), "encounter_id", "left")
    seen = seen.withColumns({"since": F.greatest("held", F.coalesce("since", F.lit(0))), "until": F.coalesce("until", F.lit(end))})
    allowed, billed = (F.when(F.col(f"{c}_known") > 0, F.col(c)) for c in ("allowed", "billed"))
    base, reimbursed = F.col("base_encounter_cost"), F.coalesce("reimbursed", zero)
    denied = (F.col("denied") > 0) & (F.col("above_denied") == 0)
    submitted = (F.col("above_unsubmitted") > 0) | ((F.col("unsubmitted") == 0) & (F.col("with_status") > 0))
    money = {"billed_amount": F.coalesce(billed, base, zero), "allowed_amount": F.coalesce(allowed, zero),
             "reimbursement_amount": reimbursed,
             "outstanding_amount": F.greatest(zero, F.coalesce(allowed, base, zero) - reimbursed)}
    counts = ["encounter_count", "_denied", "_submitted"]
    totals = (seen.where("since < until")
              .groupBy(month_start("encounter_date_key").alias("month_start"), "payer_key", "since", "until")
              .agg(F.count(F.lit(1)).alias("encounter_count"), F.count_if(denied).alias("_denied"),
                   F.count_if(submitted).alias("_submitted"), *[F.sum(to_money(m)).alias(name) for name, m in money.items()]))
    as_of = F.explode(F.slice(F.array(*[F.lit(d) for d in as_of_dates]), F.col("since") + 1, F.col("until") - F.col("since")))
    restated = (totals.select(as_of.alias("as_of_date"), "month_start", "payer_key", *counts, *money)
                .groupBy("as_of_date", "month_start", "payer_key")
                .agg(*[F.sum(c).alias(c) for c in counts], *[to_total_money(F.sum(m)).alias(m) for m in money]))
    return restated.select("as_of_date", "month_start", "payer_key", "encounter_count", *money,
                           rounded_ratio(F.col("_denied"), F.col("_submitted"), 4).alias("denial_rate"))


RESTATEMENT_DATES = month_ends(dt.date(2025, 8, 1), dt.date(2026, 7, 1))


def fact_as_of_sql(dates: list[dt.date], visits: str, final: str) -> str:
    """SQL text of the encounter fact ``fct`` as known at several dates, for visits ``b`` under a condition, and a query on it."""
    from caregrid.plans import facts as _facts  # registers the model SQL texts
    from caregrid.plans.sqltext import with_models
    values = ", ".join(f"(DATE '{d.isoformat()}')" for d in dates)
    return with_models(f"""
, as_of_dates(as_of_date) AS (VALUES {values})
, claims_known AS (
  SELECT a.as_of_date, c.encounter_id, c.patient_id, c.payer_id, c.billed_amount, c.allowed_amount,
         CASE WHEN c.paid_at IS NOT NULL AND CAST(c.paid_at AS DATE) > a.as_of_date
              THEN CAST(0 AS DECIMAL(18,2)) ELSE c.reimbursement_amount END AS reimbursement_amount,
         CASE WHEN c.paid_at IS NOT NULL AND CAST(c.paid_at AS DATE) > a.as_of_date
              THEN 'pending' ELSE c.claim_status END AS claim_status
  FROM stg_claims c JOIN as_of_dates a ON CAST(c.submitted_at AS DATE) <= a.as_of_date)
, rollup AS (
  SELECT as_of_date, encounter_id, CAST(sum(billed_amount) AS DECIMAL(18,2)) AS billed_amount,
         CAST(sum(allowed_amount) AS DECIMAL(18,2)) AS allowed_amount,
         CAST(sum(reimbursement_amount) AS DECIMAL(18,2)) AS reimbursement_amount,
         max(claim_status) AS claim_status, count(*) AS source_claim_count
  FROM claims_known GROUP BY 1, 2)
, base AS (
  SELECT e.encounter_id, py.payer_key, CAST(e.start_ts AS DATE) AS encounter_date_key, e.base_encounter_cost
  FROM stg_encounters e
  JOIN dim_patient p ON e.patient_id = p.patient_id AND p.effective_from <= CAST(e.start_ts AS DATE)
       AND CAST(e.start_ts AS DATE) < coalesce(p.effective_to, DATE '9999-12-31')
  JOIN dim_provider pr ON e.provider_id = pr.provider_id
  JOIN dim_clinic_location cl ON e.clinic_id = cl.clinic_id
  JOIN dim_payer py ON e.payer_id = py.payer_id)
, fct AS (
  SELECT a.as_of_date, b.encounter_id, b.payer_key, b.encounter_date_key,
         CAST(coalesce(c.billed_amount, b.base_encounter_cost, 0) AS DECIMAL(18,2)) AS billed_amount,
         CAST(coalesce(c.allowed_amount, 0) AS DECIMAL(18,2)) AS allowed_amount,
         CAST(coalesce(c.reimbursement_amount, 0) AS DECIMAL(18,2)) AS reimbursement_amount,
         CAST(greatest(0, coalesce(c.allowed_amount, b.base_encounter_cost, 0) - coalesce(c.reimbursement_amount, 0))
              AS DECIMAL(18,2)) AS outstanding_amount,
         coalesce(c.claim_status, 'not_submitted') AS claim_status, coalesce(c.source_claim_count, 0) AS source_claim_count
  FROM base b JOIN as_of_dates a ON {visits}
  LEFT JOIN rollup c ON c.encounter_id = b.encounter_id AND c.as_of_date = a.as_of_date)
{final}""", "stg_claims", "stg_encounters", "dim_patient", "dim_provider", "dim_clinic_location", "dim_payer")


# SQL text of the month-end restatement (second-engine restatement used by the tests).
FINANCIALS_RESTATED_MONTH_END_SQL = fact_as_of_sql(RESTATEMENT_DATES, "b.encounter_date_key <= a.as_of_date", """
SELECT as_of_date, CAST(date_trunc('month', encounter_date_key) AS DATE) AS month_start, payer_key,
       CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(sum(billed_amount) AS DECIMAL(38,2)) AS billed_amount,
       CAST(sum(allowed_amount) AS DECIMAL(38,2)) AS allowed_amount,
       CAST(sum(reimbursement_amount) AS DECIMAL(38,2)) AS reimbursement_amount,
       CAST(sum(outstanding_amount) AS DECIMAL(38,2)) AS outstanding_amount,
       round(CAST(count(*) FILTER (WHERE claim_status = 'denied') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE claim_status <> 'not_submitted'), 0), 4) AS denial_rate
FROM fct GROUP BY 1, 2, 3""")
