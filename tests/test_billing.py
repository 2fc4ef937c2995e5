"""The work list of wrongly billed claims, by hand and against SQL."""

from builders import D, T, clean_tables, frame, money
from caregrid import jobs
from caregrid.plans.billing import CLAIMS_BILLED_TO_WRONG_PAYER_SQL, claims_billed_to_wrong_payer
from compare import assert_same


def test_only_claims_outside_the_cover_of_the_day(spark):
    t = clean_tables(spark)
    # Made-up claims of PAT-1, who changed from PAY-001 to PAY-002 on 2026-01-01: right, old payer (twice), no payer, unknown visit.
    claim = lambda name, visit, payer: (name, visit, "PAT-2", payer, T(2026, 2, 5), None, money(1), money(1), money(0), "pending")
    t["claims"] = frame(spark, "claims", [claim("A", "ENC-2", "PAY-002"), claim("B", "ENC-2", "PAY-001"), claim("B", "ENC-2", "PAY-001"),
                                          claim("C", "ENC-1", None), claim("D", "ENC-9", "PAY-001")])

    def found():
        rows = claims_billed_to_wrong_payer(t["claims"], t["encounters"], t["patient_profile_history"], hot_key_rows=1).collect()
        return sorted((r.claim_id, r.covered_payer_ids) for r in rows)

    assert found() == [("B", ["PAY-002"]), ("C", ["PAY-001"])]
    # An overlapping version that names the old payer covers claim B.
    t["patient_profile_history"] = t["patient_profile_history"].unionByName(frame(spark, "patient_profile_history", [
        ("PAT-1", "Austin", "TX", "en", "PAY-001", D(2026, 1, 15), None, True)]))
    assert found() == [("C", ["PAY-001"])]


def test_work_list_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(jobs.claims_billed_to_wrong_payer(spark, odd_dir), odd_dir, CLAIMS_BILLED_TO_WRONG_PAYER_SQL)
