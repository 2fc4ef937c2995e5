"""Timeliness reports against brute-force answers computed in plain Python."""

import math

from pyspark.sql import functions as F

from caregrid.plans import timeliness
from caregrid.plans.staging import stg_claims, stg_encounters, stg_referrals


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return got is None
    lo, hi = max(0, math.floor((q - 0.01) * n) - 1), min(n - 1, math.ceil((q + 0.01) * n))
    return values[lo] <= got <= values[hi]


def test_claim_submission_lag(spark, odd_dir):
    claims = stg_claims(spark.read.parquet(f"{odd_dir}/claims.parquet"))
    enc = stg_encounters(spark.read.parquet(f"{odd_dir}/encounters.parquet"))
    got = {r.payer_id: r for r in timeliness.claim_submission_lag(claims, enc).collect()}
    visit = {}
    for r in enc.select("encounter_id", F.col("start_ts").cast("date").alias("d")).collect():
        if r.encounter_id is not None and r.d is not None:
            visit[r.encounter_id] = min(visit.get(r.encounter_id, r.d), r.d)
    per = {}
    for c in claims.collect():
        p = per.setdefault(c.payer_id, {"n": 0, "sub": [], "pay": []})
        p["n"] += 1
        if c.encounter_id in visit:
            p["sub"].append((c.submitted_at.date() - visit[c.encounter_id]).days)
        if c.paid_at is not None and c.paid_at >= c.submitted_at:
            p["pay"].append((c.paid_at.date() - c.submitted_at.date()).days)
    assert set(got) == set(per)
    for k, p in per.items():
        g = got[k]
        assert g.claims == p["n"] and g.claims_with_visit == len(p["sub"])
        assert g.late_submissions == sum(d > 90 for d in p["sub"])
        assert _within_rank(p["sub"], 0.5, g.median_submit_days) and _within_rank(p["sub"], 0.9, g.p90_submit_days)
        assert _within_rank(p["pay"], 0.5, g.median_pay_days) and _within_rank(p["pay"], 0.9, g.p90_pay_days)


def test_referral_stage_durations(spark, odd_dir):
    ref = stg_referrals(spark.read.parquet(f"{odd_dir}/referrals.parquet"))
    got = {(r.clinic_id, r.source_channel): r for r in timeliness.referral_stage_durations(ref).collect()}
    per = {}
    for r in ref.collect():
        p = per.setdefault((r.clinic_id, r.source_channel), {"n": 0, "i": 0, "c": 0, "ti": [], "tc": []})
        p["n"] += 1
        p["i"] += r.intake_scheduled_at is not None
        p["c"] += r.converted_at is not None
        if r.intake_scheduled_at is not None and r.intake_scheduled_at.date() >= r.referral_date:
            p["ti"].append((r.intake_scheduled_at.date() - r.referral_date).days)
        if r.converted_at is not None and r.intake_scheduled_at is not None and r.converted_at >= r.intake_scheduled_at:
            p["tc"].append((r.converted_at.date() - r.intake_scheduled_at.date()).days)
    assert set(got) == set(per)
    for k, p in per.items():
        g = got[k]
        assert (g.referrals, g.intakes, g.conversions) == (p["n"], p["i"], p["c"])
        assert _within_rank(p["ti"], 0.5, g.median_days_to_intake)
        assert _within_rank(p["tc"], 0.9, g.p90_days_intake_to_conversion)
