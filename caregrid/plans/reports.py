"""Report tables behind the dashboard pages, evaluated with ``star_query``.

Each function takes a ``Warehouse`` and returns the result table of one
visual: headline cards (one row), by-month and by-dimension series, matrices
and the funnel.  The visuals take the filters of ``star_query``:
``fact_filter`` on the fact's own columns and ``dim_filters`` on attributes of
its dimensions.  ``refresh_pages`` evaluates whole pages under one selection
each, and reads the fact once per page.  ``reconcile_totals`` proves the reported numbers equal the fact exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.functions import to_total_money
from caregrid.operators.checks import union_all
from caregrid.plans import marts as _marts  # registers the mart SQL texts
from caregrid.plans.measures import (ENCOUNTER_MEASURES, REFERRAL_MEASURES, additive_measures, encounter_month, referral_month,
                                     encounter_dims, referral_dims, star_query)
from caregrid.plans.sqltext import with_models
from caregrid.sources.tables import write_table


def _enc(wh, measures, by=(), **kw) -> DataFrame:
    return star_query(wh.fct_encounters, ENCOUNTER_MEASURES, list(measures), list(by), encounter_dims(wh),
                      fact_columns=encounter_month() if "month_start" in by else None, **kw)


def _ref(wh, measures, by=(), **kw) -> DataFrame:
    return star_query(wh.fct_referrals, REFERRAL_MEASURES, list(measures), list(by), referral_dims(wh),
                      fact_columns=referral_month() if "month_start" in by else None, **kw)


def star_query_measures(wh) -> DataFrame:
    """All encounter measures by month, clinic state and payer type."""
    return _enc(wh, ["total_encounters", "completed_encounters", "no_show_encounters", "no_show_rate",
                     "completed_care_hours", "billed_amount", "allowed_amount", "reimbursement_amount",
                     "outstanding_amount", "reimbursement_rate", "denied_claims", "submitted_claims",
                     "denial_rate"], ["month_start", "state", "payer_type"])


def star_query_referral_measures(wh) -> DataFrame:
    """Referral measures by referral month, clinic state and source channel."""
    return _ref(wh, ["referrals", "intake_scheduled", "converted_referrals", "referral_conversion_rate"],
                ["month_start", "state", "source_channel"])


def utilization_cards(wh, **filters) -> DataFrame:
    return _enc(wh, ["total_encounters", "completed_encounters", "completed_care_hours", "no_show_rate"], **filters)


def completed_by_month(wh, **filters) -> DataFrame:
    return _enc(wh, ["completed_encounters"], ["month_start"], **filters)


def care_hours_by_clinic(wh, **filters) -> DataFrame:
    return _enc(wh, ["completed_care_hours"], ["clinic_key", "clinic_name"], **filters)


def specialty_clinic_matrix(wh, **filters) -> DataFrame:
    """Specialty of the provider x the encounter's clinic (not the provider's home clinic)."""
    return _enc(wh, ["completed_encounters", "no_show_rate"], ["specialty", "clinic_key", "clinic_name"], **filters)


def financial_cards(wh, **filters) -> DataFrame:
    return _enc(wh, ["billed_amount", "allowed_amount", "reimbursement_amount", "outstanding_amount",
                     "reimbursement_rate", "denial_rate"], **filters)


def billed_reimbursed_by_month(wh, **filters) -> DataFrame:
    return _enc(wh, ["billed_amount", "reimbursement_amount"], ["month_start"], **filters)


def outstanding_by_payer(wh, **filters) -> DataFrame:
    return _enc(wh, ["outstanding_amount"], ["payer_key", "payer_name"], **filters)


def payer_type_status_matrix(wh, **filters) -> DataFrame:
    return (_enc(wh, ["total_encounters", "billed_amount"], ["payer_type", "claim_status"], **filters)
            .withColumnRenamed("total_encounters", "encounters"))


def pivot_matrix(long_form: DataFrame, rows: list[str], column: str, value: str,
                 column_values: list[str] | None = None) -> DataFrame:
    """Wide form of a matrix report: one row per ``rows`` key, one column per ``column`` value.

    Pass ``column_values`` to fix the columns (and skip the pass that finds
    them); the long form has at most one row per cell, so ``first`` just
    places the value.
    """
    return long_form.groupBy(*rows).pivot(column, column_values).agg(F.first(value))


def funnel_cards(wh, **filters) -> DataFrame:
    return _ref(wh, ["referrals", "intake_scheduled", "converted_referrals", "referral_conversion_rate"], **filters)


def funnel_stages(wh, **filters) -> DataFrame:
    """The funnel as one row per stage (flags follow timestamps, so counts need not shrink)."""
    cards = _ref(wh, ["referrals", "intake_scheduled", "converted_referrals"], **filters)
    return cards.select(F.explode(F.array(
        F.struct(F.lit("referral").alias("stage"), F.lit(1).alias("stage_order"),
                 F.coalesce("referrals", F.lit(0)).cast("bigint").alias("count")),
        F.struct(F.lit("intake").alias("stage"), F.lit(2).alias("stage_order"),
                 F.coalesce("intake_scheduled", F.lit(0)).cast("bigint").alias("count")),
        F.struct(F.lit("converted").alias("stage"), F.lit(3).alias("stage_order"),
                 F.coalesce("converted_referrals", F.lit(0)).cast("bigint").alias("count")),
    )).alias("s")).select("s.*")


def conversion_by_month(wh, **filters) -> DataFrame:
    return _ref(wh, ["referral_conversion_rate"], ["month_start"], **filters)


def referrals_by_channel(wh, **filters) -> DataFrame:
    return _ref(wh, ["referrals", "converted_referrals"], ["source_channel"], **filters)


@dataclass(frozen=True)
class Page:
    """Visuals of one dashboard page, the attributes they show, and what the page's slicers select."""
    selection: str
    visuals: tuple[Callable[..., DataFrame], ...]
    grain: tuple[str, ...]
    fact_filter: Column | None = None
    dim_filters: dict[str, Column] = field(default_factory=dict)


#: Columns of a visual that name its rows; the others are measures or labels.
ROW_KEYS = ("month_start", "specialty", "clinic_key", "payer_key", "payer_type", "claim_status", "stage",
            "source_channel")
LABELS = ("clinic_name", "payer_name", "stage_order")
UTILIZATION = (utilization_cards, completed_by_month, care_hours_by_clinic, specialty_clinic_matrix)
FINANCIALS = (financial_cards, billed_reimbursed_by_month, outstanding_by_payer, payer_type_status_matrix)
FUNNEL = (funnel_cards, funnel_stages, conversion_by_month, referrals_by_channel)
#: Attributes that the visuals of a page show.
UTILIZATION_GRAIN = ("month_start", "specialty", "clinic_key", "clinic_name")
FINANCIALS_GRAIN = ("month_start", "payer_key", "payer_name", "payer_type", "claim_status")
FUNNEL_GRAIN = ("month_start", "source_channel")


def first_quarter_pages() -> list[Page]:
    """The three pages for January to March 2026, sliced by state and specialty, payer type and channel."""
    def months(day: str) -> Column:
        return (F.col(day) >= F.lit(dt.date(2026, 1, 1))) & (F.col(day) < F.lit(dt.date(2026, 4, 1)))

    visits, referred = months("encounter_date_key"), months("referral_date_key")
    return [
        Page("utilization", UTILIZATION, UTILIZATION_GRAIN, visits,
             {"state": F.col("state").isin("MN", "OR"),
              "specialty": F.col("specialty").isin("Physical Therapy", "Speech and Language")}),
        Page("financials", FINANCIALS, FINANCIALS_GRAIN, visits, {"payer_type": F.col("payer_type") == "commercial"}),
        Page("funnel", FUNNEL, FUNNEL_GRAIN, referred & (F.col("source_channel") == "walk_in")),
        Page("funnel_none", FUNNEL, FUNNEL_GRAIN, referred & (F.col("source_channel") == "fax")),
    ]


def refresh_pages(wh, pages: list[Page], folder: str) -> DataFrame:
    """Every number on the given pages: one row per selection, visual, row of the visual and measure.

    ``category`` and ``subcategory`` are the first and second key of the
    visual's row as text.  For each page the selected rows of the fact are
    summed up once, at the grain of everything the page shows, and stored in
    ``folder``; the visuals add up those few rows.  Store the facts first
    (``Warehouse.write_model``) if several pages use them.
    """
    def page_totals(page: Page) -> DataFrame:
        query, catalog = (_ref, REFERRAL_MEASURES) if all(v in FUNNEL for v in page.visuals) else (_enc, ENCOUNTER_MEASURES)
        totals = query(wh, additive_measures(catalog), page.grain, fact_filter=page.fact_filter, dim_filters=page.dim_filters)
        return write_table(totals, f"{folder}/{page.selection.replace(' ', '_')}")

    def numbers(page: Page, totals: DataFrame, visual: Callable[..., DataFrame]) -> DataFrame:
        table = visual(wh, partials=totals)
        keys = [F.col(c).cast("string") for c in table.columns if c in ROW_KEYS]
        first, second = [*keys, F.lit(None).cast("string"), F.lit(None).cast("string")][:2]
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in table.columns if c not in ROW_KEYS + LABELS]
        return table.select(F.lit(page.selection).alias("selection"), F.lit(visual.__name__).alias("report"),
                            first.alias("category"), second.alias("subcategory"), F.inline(F.array(*measures)))

    return union_all([numbers(page, totals, visual) for page in pages for totals in [page_totals(page)]
                      for visual in page.visuals])


def reconcile_totals(wh) -> DataFrame:
    """Reported totals (from the marts / star query) against the fact, exactly.

    Four rows: overall and for the busiest clinic-month (most fact rows, ties
    to the earlier month, then the smaller key), each for encounters and
    reimbursement.  Only one-row aggregates meet here, so the comparison is a
    join of tiny frames.
    """
    fct = wh.fct_encounters
    util = wh.mart_clinic_utilization_monthly
    fin = wh.mart_payer_financials_monthly
    month = F.trunc("encounter_date_key", "month")
    per_cm = fct.groupBy(month.alias("month_start"), "clinic_key").agg(
        F.count(F.lit(1)).alias("fact_encounters"), F.sum("reimbursement_amount").alias("fact_reimb"))
    top = per_cm.orderBy(F.col("fact_encounters").desc(), "month_start", "clinic_key").limit(1)
    report_cm = (_enc(wh, ["reimbursement_amount"], ["month_start", "clinic_key"])
                 .withColumnRenamed("reimbursement_amount", "report_reimb"))
    util_cm = util.select("month_start", "clinic_key", F.col("scheduled_encounters").alias("report_encounters"))
    cm = (top.join(util_cm, ["month_start", "clinic_key"], "left")
          .join(report_cm, ["month_start", "clinic_key"], "left"))
    overall = (fct.agg(F.count(F.lit(1)).alias("fact_encounters"), F.sum("reimbursement_amount").alias("fact_reimb"))
               .select("*", util.agg(F.sum("scheduled_encounters")).scalar().alias("report_encounters"),
                       fin.agg(F.sum("reimbursement_amount")).scalar().alias("report_reimb")))

    def rows(df: DataFrame, scope: str) -> DataFrame:
        return df.select(F.explode(F.array(
            F.struct(F.lit(scope).alias("scope"), F.lit("encounters").alias("metric"),
                     to_total_money(F.col("report_encounters")).alias("report_value"),
                     to_total_money(F.col("fact_encounters")).alias("fact_value")),
            F.struct(F.lit(scope).alias("scope"), F.lit("reimbursement").alias("metric"),
                     to_total_money(F.col("report_reimb")).alias("report_value"),
                     to_total_money(F.col("fact_reimb")).alias("fact_value")),
        )).alias("r")).select("r.*")

    both = rows(overall, "overall").unionByName(rows(cm, "clinic_month"))
    return both.withColumn("matches", F.col("report_value").eqNullSafe(F.col("fact_value")))


# SQL text of each report (second-engine restatement used by the tests).
_E = "fct_encounters f JOIN dim_clinic_location c ON f.clinic_key = c.clinic_key JOIN dim_payer p ON f.payer_key = p.payer_key"
_M = "CAST(date_trunc('month', f.encounter_date_key) AS DATE)"
_RM = "CAST(date_trunc('month', f.referral_date_key) AS DATE)"


def _div(n: str, d: str) -> str:
    return f"CAST({n} AS DOUBLE) / nullif(CAST({d} AS DOUBLE), 0)"


_CNT = "CAST(count(*) AS BIGINT)"
_DONE = "CAST(count(*) FILTER (WHERE f.encounter_status = 'completed') AS BIGINT)"
_NOSHOW = "CAST(count(*) FILTER (WHERE f.encounter_status = 'no_show') AS BIGINT)"
_DENIED = "CAST(count(*) FILTER (WHERE f.claim_status = 'denied') AS BIGINT)"
_SUBMITTED = "CAST(count(*) FILTER (WHERE f.claim_status <> 'not_submitted') AS BIGINT)"


def _money(c: str) -> str:
    return f"CAST(sum(f.{c}) AS DECIMAL(38,2))"


_HOURS = "CAST(sum(f.actual_duration_minutes) AS DOUBLE) / 60.0"

STAR_QUERY_MEASURES_SQL = with_models(f"""
SELECT {_M} AS month_start, c.state, p.payer_type, {_CNT} AS total_encounters, {_DONE} AS completed_encounters,
       {_NOSHOW} AS no_show_encounters, {_div(_NOSHOW, 'count(*)')} AS no_show_rate,
       {_HOURS} AS completed_care_hours, {_money('billed_amount')} AS billed_amount,
       {_money('allowed_amount')} AS allowed_amount, {_money('reimbursement_amount')} AS reimbursement_amount,
       {_money('outstanding_amount')} AS outstanding_amount,
       {_div('sum(f.reimbursement_amount)', 'sum(f.allowed_amount)')} AS reimbursement_rate,
       {_DENIED} AS denied_claims, {_SUBMITTED} AS submitted_claims, {_div(_DENIED, _SUBMITTED)} AS denial_rate
FROM {_E} GROUP BY 1, 2, 3""", "fct_encounters", "dim_clinic_location", "dim_payer")

STAR_QUERY_REFERRAL_MEASURES_SQL = with_models(f"""
SELECT {_RM} AS month_start, c.state, f.source_channel, {_CNT} AS referrals,
       CAST(sum(f.intake_scheduled_flag) AS BIGINT) AS intake_scheduled,
       CAST(sum(f.converted_flag) AS BIGINT) AS converted_referrals,
       {_div('sum(f.converted_flag)', 'count(*)')} AS referral_conversion_rate
FROM fct_referrals f JOIN dim_clinic_location c ON f.clinic_key = c.clinic_key GROUP BY 1, 2, 3""",
                                               "fct_referrals", "dim_clinic_location")

UTILIZATION_CARDS_SQL = with_models(f"""
SELECT {_CNT} AS total_encounters, {_DONE} AS completed_encounters, {_HOURS} AS completed_care_hours,
       {_div(_NOSHOW, 'count(*)')} AS no_show_rate FROM fct_encounters f""", "fct_encounters")

COMPLETED_BY_MONTH_SQL = with_models(f"""
SELECT {_M} AS month_start, {_DONE} AS completed_encounters FROM fct_encounters f GROUP BY 1""", "fct_encounters")

CARE_HOURS_BY_CLINIC_SQL = with_models(f"""
SELECT f.clinic_key, c.clinic_name, {_HOURS} AS completed_care_hours
FROM fct_encounters f JOIN dim_clinic_location c ON f.clinic_key = c.clinic_key GROUP BY 1, 2""",
                                       "fct_encounters", "dim_clinic_location")

SPECIALTY_CLINIC_MATRIX_SQL = with_models(f"""
SELECT pr.specialty, f.clinic_key, c.clinic_name, {_DONE} AS completed_encounters,
       {_div(_NOSHOW, 'count(*)')} AS no_show_rate
FROM fct_encounters f JOIN dim_provider pr ON f.provider_key = pr.provider_key
JOIN dim_clinic_location c ON f.clinic_key = c.clinic_key GROUP BY 1, 2, 3""",
                                          "fct_encounters", "dim_provider", "dim_clinic_location")

FINANCIAL_CARDS_SQL = with_models(f"""
SELECT {_money('billed_amount')} AS billed_amount, {_money('allowed_amount')} AS allowed_amount,
       {_money('reimbursement_amount')} AS reimbursement_amount, {_money('outstanding_amount')} AS outstanding_amount,
       {_div('sum(f.reimbursement_amount)', 'sum(f.allowed_amount)')} AS reimbursement_rate,
       {_div(_DENIED, _SUBMITTED)} AS denial_rate FROM fct_encounters f""", "fct_encounters")

BILLED_REIMBURSED_BY_MONTH_SQL = with_models(f"""
SELECT {_M} AS month_start, {_money('billed_amount')} AS billed_amount,
       {_money('reimbursement_amount')} AS reimbursement_amount FROM fct_encounters f GROUP BY 1""",
                                             "fct_encounters")

OUTSTANDING_BY_PAYER_SQL = with_models(f"""
SELECT f.payer_key, p.payer_name, {_money('outstanding_amount')} AS outstanding_amount
FROM fct_encounters f JOIN dim_payer p ON f.payer_key = p.payer_key GROUP BY 1, 2""", "fct_encounters", "dim_payer")

PAYER_TYPE_STATUS_MATRIX_SQL = with_models(f"""
SELECT p.payer_type, f.claim_status, {_CNT} AS encounters, {_money('billed_amount')} AS billed_amount
FROM fct_encounters f JOIN dim_payer p ON f.payer_key = p.payer_key GROUP BY 1, 2""", "fct_encounters", "dim_payer")

FUNNEL_CARDS_SQL = with_models(f"""
SELECT {_CNT} AS referrals, CAST(sum(f.intake_scheduled_flag) AS BIGINT) AS intake_scheduled,
       CAST(sum(f.converted_flag) AS BIGINT) AS converted_referrals,
       {_div('sum(f.converted_flag)', 'count(*)')} AS referral_conversion_rate FROM fct_referrals f""",
                               "fct_referrals")

FUNNEL_STAGES_SQL = with_models("""
SELECT 'referral' AS stage, 1 AS stage_order, CAST(count(*) AS BIGINT) AS count FROM fct_referrals
UNION ALL SELECT 'intake', 2, CAST(coalesce(sum(intake_scheduled_flag), 0) AS BIGINT) FROM fct_referrals
UNION ALL SELECT 'converted', 3, CAST(coalesce(sum(converted_flag), 0) AS BIGINT) FROM fct_referrals""",
                                "fct_referrals")

CONVERSION_BY_MONTH_SQL = with_models(f"""
SELECT {_RM} AS month_start, {_div('sum(f.converted_flag)', 'count(*)')} AS referral_conversion_rate
FROM fct_referrals f GROUP BY 1""", "fct_referrals")

REFERRALS_BY_CHANNEL_SQL = with_models(f"""
SELECT f.source_channel, {_CNT} AS referrals, CAST(sum(f.converted_flag) AS BIGINT) AS converted_referrals
FROM fct_referrals f GROUP BY 1""", "fct_referrals")

RECONCILE_TOTALS_SQL = with_models(f"""
, cm AS (SELECT {_M} AS month_start, f.clinic_key, count(*) AS n, sum(f.reimbursement_amount) AS r
         FROM fct_encounters f GROUP BY 1, 2 ORDER BY n DESC, month_start, clinic_key LIMIT 1)
, compared AS (SELECT 'overall' AS scope, 'encounters' AS metric,
       CAST((SELECT sum(scheduled_encounters) FROM mart_clinic_utilization_monthly) AS DECIMAL(38,2)) AS report_value,
       CAST((SELECT count(*) FROM fct_encounters) AS DECIMAL(38,2)) AS fact_value
UNION ALL SELECT 'overall', 'reimbursement',
       CAST((SELECT sum(reimbursement_amount) FROM mart_payer_financials_monthly) AS DECIMAL(38,2)),
       CAST((SELECT sum(reimbursement_amount) FROM fct_encounters) AS DECIMAL(38,2))
UNION ALL SELECT 'clinic_month', 'encounters',
       CAST((SELECT m.scheduled_encounters FROM mart_clinic_utilization_monthly m JOIN cm
             ON m.month_start = cm.month_start AND m.clinic_key = cm.clinic_key) AS DECIMAL(38,2)),
       CAST((SELECT n FROM cm) AS DECIMAL(38,2))
UNION ALL SELECT 'clinic_month', 'reimbursement',
       CAST((SELECT sum(f.reimbursement_amount) FROM fct_encounters f JOIN cm
             ON {_M} = cm.month_start AND f.clinic_key = cm.clinic_key) AS DECIMAL(38,2)),
       CAST((SELECT r FROM cm) AS DECIMAL(38,2)))
SELECT *, report_value IS NOT DISTINCT FROM fact_value AS matches FROM compared""",
                                   "fct_encounters", "mart_clinic_utilization_monthly",
                                   "mart_payer_financials_monthly")
