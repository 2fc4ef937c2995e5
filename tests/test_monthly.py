"""Monthly refresh: only touched months are rewritten, and the result equals a full rebuild."""

import os

import pytest

from builders import D, T, clean_tables, frame, money
from caregrid import jobs
from caregrid.plans import monthly
from compare import assert_same


def files(root):
    return {os.path.join(folder, f) for table in (monthly.FACT, monthly.MART)
            for folder, _, names in os.walk(f"{root}/{table}") for f in names if f.endswith(".parquet")}


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_late_payment_rewrites_its_month_only(spark, scratch, monkeypatch):
    t, root = clean_tables(spark), f"{scratch}/monthly"
    monthly.build_months(spark, t, root, D(2025, 10, 31))
    before, state = files(root), monthly.read_state(spark, root)
    assert set(state.runs) == {"2025-09", "2026-02"}

    # The payment of 2025-11-01 restates September; a run stopped before its last file changes nothing.
    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(monthly, "_publish", stop)
        monthly.refresh_months(spark, t, root, D(2025, 11, 1))
    assert monthly.read_state(spark, root) == state
    assert monthly.refresh_months(spark, t, root, D(2025, 11, 1)) == ["2025-09"]
    assert before <= files(root) and not any("month=2026-02" in f for f in files(root) - before)
    fact, mart = monthly.published_months(spark, t, root)
    paid = {r.encounter_id: (r.reimbursement_amount, r.claim_status) for r in fact.collect()}
    assert paid == {"ENC-1": (money(70), "paid"), "ENC-2": (money(0), "not_submitted"), "ENC-3": (money(0), "not_submitted")}

    rebuilt = f"{scratch}/rebuilt"
    monthly.build_months(spark, t, rebuilt, D(2025, 11, 1))
    assert [rows(df) for df in (fact, mart)] == [rows(df) for df in monthly.published_months(spark, t, rebuilt)]
    done = files(root)
    assert monthly.refresh_months(spark, t, root, D(2025, 11, 1)) == [] and files(root) == done
    with pytest.raises(ValueError):
        monthly.refresh_months(spark, t, root, D(2025, 10, 1))


def test_claims_that_change_nothing_rewrite_nothing(spark, scratch):
    t, root = clean_tables(spark), f"{scratch}/monthly"
    # Made-up claims: of an unknown visit, and a payment of nothing that leaves the claim pending.
    t["claims"] = t["claims"].unionByName(frame(spark, "claims", [
        ("C8", "ENC-99", "PAT-1", "PAY-001", T(2026, 3, 1), None, money(5), money(5), money(5), "paid"),
        ("C9", "ENC-2", "PAT-1", "PAY-002", T(2026, 2, 5), T(2026, 3, 1), money(80), money(80), None, "pending")]))
    monthly.build_months(spark, t, root, D(2026, 2, 28))
    assert monthly.refresh_months(spark, t, root, D(2026, 3, 1)) == []


def test_refreshed_mart_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(jobs.daily_claims_refresh(spark, odd_dir), odd_dir, monthly.DAILY_CLAIMS_REFRESH_SQL)


def test_hashed_keys_travel_packed(spark):
    from caregrid.functions.keys import pack_keys, unpack_keys
    from caregrid.plans.warehouse import Warehouse
    fact = Warehouse(clean_tables(spark)).fct_encounters
    packed = pack_keys(fact)
    assert dict(packed.dtypes)["patient_key"] == "binary" and dict(packed.dtypes)["encounter_date_key"] == "date"
    assert rows(unpack_keys(packed, fact)) == rows(fact)
    assert "unhex(patient_key" in fact._jdf.queryExecution().optimizedPlan().toString()
