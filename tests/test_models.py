"""Warehouse models: SQL restatements on the shared tables, and hand-computed cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import clean_tables, frame, money, T
from caregrid import jobs
from caregrid.functions import rounded_ratio
from caregrid.plans import comparisons, dimensions, facts, marts, profiles, quarantine, reports, restatement, staging
from caregrid.plans.warehouse import Warehouse
from compare import assert_same

CASES = [
    ("stg_encounters", staging.STG_ENCOUNTERS_SQL), ("dim_patient", dimensions.DIM_PATIENT_SQL),
    ("dim_date", dimensions.DIM_DATE_SQL), ("int_claims_by_encounter", facts.INT_CLAIMS_BY_ENCOUNTER_SQL),
    ("fct_encounters", facts.FCT_ENCOUNTERS_SQL), ("fct_referrals", facts.FCT_REFERRALS_SQL),
    ("mart_clinic_utilization_monthly", marts.MART_CLINIC_UTILIZATION_MONTHLY_SQL),
    ("mart_payer_financials_monthly", marts.MART_PAYER_FINANCIALS_MONTHLY_SQL),
    ("mart_referral_funnel_monthly", marts.MART_REFERRAL_FUNNEL_MONTHLY_SQL),
    ("care_and_referrals_by_language_quarter", comparisons.CARE_AND_REFERRALS_BY_LANGUAGE_QUARTER_SQL),
    ("measures_by_patient_and_calendar", comparisons.MEASURES_BY_PATIENT_AND_CALENDAR_SQL),
    ("financials_restated_month_end", restatement.FINANCIALS_RESTATED_MONTH_END_SQL),
    ("clinic_weekly_capacity", comparisons.CLINIC_WEEKLY_CAPACITY_SQL),
    ("staging_quarantine", quarantine.STAGING_QUARANTINE_SQL),
    ("visits_restated_by_profile_changes", profiles.VISITS_RESTATED_BY_PROFILE_CHANGES_SQL),
    ("star_query_measures", reports.STAR_QUERY_MEASURES_SQL), ("reconcile_totals", reports.RECONCILE_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_model_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_fact_formulas_by_hand(spark):
    wh = Warehouse(clean_tables(spark))
    rows = {r.encounter_id: r for r in wh.fct_encounters.collect()}
    assert set(rows) == {"ENC-1", "ENC-2", "ENC-3"}
    e1 = rows["ENC-1"]
    # 10:00:59 -> 11:01:01 crosses 61 minute boundaries.
    assert e1.actual_duration_minutes == 61
    # denied + paid rolls up to 'paid' (code-point maximum); amounts sum over both claims.
    assert e1.claim_status == "paid" and e1.source_claim_count == 2
    assert e1.billed_amount == Decimal("200.00") and e1.allowed_amount == Decimal("160.00")
    assert e1.outstanding_amount == Decimal("90.00")
    # An unclaimed no-show is billed and outstanding at base cost, allowed 0.
    e2 = rows["ENC-2"]
    assert (e2.claim_status, e2.billed_amount, e2.allowed_amount, e2.outstanding_amount,
            e2.actual_duration_minutes) == ("not_submitted", Decimal("80.00"), Decimal("0.00"), Decimal("80.00"), 0)


def test_point_in_time_join_drops_gaps_and_multiplies_overlaps(spark):
    t = clean_tables(spark)
    t["patient_profile_history"] = t["patient_profile_history"].unionByName(frame(spark, "patient_profile_history", [
        ("PAT-2", "Dallas", "TX", "en", "PAY-002", dt.date(2026, 2, 1), None, True)]))  # overlap from Feb 1
    t["encounters"] = t["encounters"].unionByName(frame(spark, "encounters", [
        ("ENC-4", "PAT-1", "PRV-01", "CLN-001", "PAY-001", T(2024, 6, 1, 9), T(2024, 6, 1, 10), 60, "x",
         "completed", money(10))]))  # before any version
    ids = [r.encounter_id for r in Warehouse(t).fct_encounters.collect()]
    assert sorted(ids) == ["ENC-1", "ENC-2", "ENC-3", "ENC-3"]


def test_salted_as_of_join_equals_plain(spark, sf001):
    plain = Warehouse.from_folder(spark, sf001, hot_key_rows=None).fct_encounters
    for kw in ({"hot_key_rows": 50, "salts": 7}, {"hot_key_rows": 50}):  # fixed and per-key bucket counts
        salted = Warehouse.from_folder(spark, sf001, **kw).fct_encounters
        assert plain.count() == salted.count()
        assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_hot_keys_get_buckets_by_size(spark, sf001):
    from caregrid.operators.joins import hot_keys
    enc = spark.read.parquet(f"{sf001}/encounters.parquet")
    rows = {r.patient_id: r._n for r in hot_keys(enc, "patient_id", 100).collect()}
    top = enc.where("patient_id = 'PAT-000000000000'").count()
    assert rows["PAT-000000000000"] == -(-top // 100)


def test_rates_round_like_published_dashboards(spark):
    row = spark.range(1).select(rounded_ratio(F.lit(57), F.lit(800), 4).alias("r"),
                                rounded_ratio(F.lit(1), F.lit(0), 4).alias("z")).collect()[0]
    assert row.r == 0.0712 and row.z is None


def test_marts_total_equal_fact_totals(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    fct = wh.fct_encounters.agg(F.count(F.lit(1)).alias("n"), F.sum("reimbursement_amount").alias("r")).collect()[0]
    util = wh.mart_clinic_utilization_monthly.agg(F.sum("scheduled_encounters")).collect()[0][0]
    fin = wh.mart_payer_financials_monthly.agg(F.sum("reimbursement_amount")).collect()[0][0]
    assert util == fct.n and fin == fct.r
    assert all(r.matches for r in reports.reconcile_totals(wh).collect())


def test_star_query_filters_flow_from_dimensions(spark):
    from caregrid.plans.measures import ENCOUNTER_MEASURES, encounter_dims, star_query
    wh = Warehouse(clean_tables(spark))
    out = star_query(wh.fct_encounters, ENCOUNTER_MEASURES, ["total_encounters", "no_show_rate"], ["clinic_name"],
                     encounter_dims(wh), dim_filters={"payer_type": F.col("payer_type") == "medicaid_managed"})
    got = {r.clinic_name: (r.total_encounters, r.no_show_rate) for r in out.collect()}
    assert got == {"North": (1, 1.0), "South": (1, 0.0)}


def test_more_hot_keys_than_any_list_limit(spark):
    from caregrid.operators.joins import hot_keys, lookup_join
    facts = spark.range(6000).selectExpr("id AS fact_id", "id % 1500 AS k")
    assert hot_keys(facts, "k", 4).count() == 1500
    lookup = spark.range(1500).selectExpr("id AS k", "id * 2 AS double_k")
    joined = lookup_join(facts, lookup, "k", hot_key_rows=2)
    assert joined.where("double_k = 2 * k").count() == 6000


def test_empty_selection_counts_zero(spark):
    from caregrid.plans.measures import ENCOUNTER_MEASURES, star_query
    wh = Warehouse(clean_tables(spark))
    row = star_query(wh.fct_encounters.where("false"), ENCOUNTER_MEASURES,
                     ["total_encounters", "completed_encounters"], []).collect()[0]
    assert (row.total_encounters, row.completed_encounters) == (0, 0)


def test_pivot_matrix_wide_form(spark):
    wh = Warehouse(clean_tables(spark))
    long_form = reports.payer_type_status_matrix(wh)
    wide = reports.pivot_matrix(long_form, ["payer_type"], "claim_status", "encounters",
                                ["not_submitted", "paid", "pending", "denied"])
    got = {r.payer_type: (r.not_submitted, r.paid, r.pending, r.denied) for r in wide.collect()}
    assert got == {"commercial": (None, 1, None, None), "medicaid_managed": (1, None, 1, None)}
