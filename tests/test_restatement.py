"""Payer financials as known at past dates, computed by hand."""

from decimal import Decimal

from builders import D, T, clean_tables, frame, money
from caregrid.plans.restatement import financials_restated
from caregrid.plans.warehouse import Warehouse

DATES = [D(2025, 8, 31), D(2025, 9, 30), D(2025, 10, 31), D(2025, 11, 30), D(2026, 1, 31), D(2026, 2, 28)]


def restated(tables):
    return {(r.as_of_date, r.month_start, r.encounter_count): tuple(r)[4:]
            for r in financials_restated(Warehouse(tables), DATES).drop("payer_key").select(
                "as_of_date", "month_start", "encounter_count", "encounter_count", "billed_amount", "allowed_amount",
                "reimbursement_amount", "outstanding_amount", "denial_rate").collect()}


def amounts(*values):
    return tuple(Decimal(v).quantize(Decimal("0.01")) for v in values)


def test_claims_restate_months_as_they_arrive_and_are_paid(spark):
    got = restated(clean_tables(spark))
    september = {k[0]: v for k, v in got.items() if k[1] == D(2025, 9, 1)}
    assert september == {
        DATES[1]: (*amounts(100, 80, 0, 80), 1.0),      # one denied claim
        DATES[2]: (*amounts(200, 160, 0, 160), 0.0),    # sent again, payment pending
        DATES[3]: (*amounts(200, 160, 70, 90), 0.0),    # paid
        DATES[4]: (*amounts(200, 160, 70, 90), 0.0), DATES[5]: (*amounts(200, 160, 70, 90), 0.0)}
    # February: a no-show without a claim, at its base cost, beside a visit with a pending claim.
    assert {k: v for k, v in got.items() if k[1] == D(2026, 2, 1)} == {(DATES[5], D(2026, 2, 1), 2): (*amounts(170, 60, 0, 140), 0.0)}


def test_odd_claims(spark):
    t = clean_tables(spark)
    # Made-up claims of ENC-3: without a submission date, of no encounter, paid before it was sent, without amounts.
    t["claims"] = frame(spark, "claims", [
        ("C1", "ENC-3", "PAT-2", "PAY-002", None, None, money(5), money(5), money(5), "paid"),
        ("C2", None, "PAT-2", "PAY-002", T(2026, 2, 1), None, money(5), money(5), money(5), "paid"),
        ("C3", "ENC-3", "PAT-2", "PAY-002", T(2026, 2, 4), T(2026, 1, 1), None, None, money(7), None)])
    got = restated(t)
    # The base cost stands in for missing amounts; without a status nothing counts as submitted.
    assert got[DATES[5], D(2026, 2, 1), 2] == (*amounts(170, 0, 7, 163), None)
    t["claims"] = t["claims"].limit(0)
    assert restated(t)[DATES[5], D(2026, 2, 1), 2] == (*amounts(170, 0, 0, 170), None)
