"""The paged reader returns every record exactly once, whatever the page size."""

import json
import os

import pytest

from caregrid.session import ship_package
from caregrid.sources.paged import read_paged_entity

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Made-up referral records for the test, including a repeated record and nulls.
RECORDS = [{"referral_id": f"REF-{i:03d}", "patient_id": None if i % 7 == 0 else f"PAT-{i}", "clinic_id": "CLN-001",
            "referral_date": "2026-01-02", "source_channel": "Web ", "referral_status": "new",
            "intake_scheduled_at": "2026-01-03T10:00:00" if i % 2 else None, "converted_at": None}
           for i in range(23)]
RECORDS.append(dict(RECORDS[3]))


@pytest.fixture(scope="module")
def shipped(spark):
    ship_package(spark, ROOT, "tests")
    return spark


@pytest.mark.parametrize("page_size,pages_per_task", [(1, 3), (5, 2), (500, 20), (2000, 1)])
def test_every_record_once(shipped, page_size, pages_per_task):
    df = read_paged_entity(shipped, "crm", "referrals", page_size=page_size, pages_per_task=pages_per_task,
                           fetcher="tests.page_fetchers:list_pages", records_json=json.dumps(RECORDS))
    rows = sorted((r.referral_id, r.patient_id, str(r.intake_scheduled_at)) for r in df.collect())
    assert len(rows) == len(RECORDS)
    assert rows.count(("REF-003", "PAT-3", "2026-01-03 10:00:00")) == 2


def test_total_mismatch_fails(shipped):
    df = read_paged_entity(shipped, "crm", "referrals", page_size=5, fetcher="tests.page_fetchers:list_pages",
                           records_json=json.dumps(RECORDS), total_lie=3)
    with pytest.raises(Exception):
        df.collect()


def test_large_entities_take_more_pages_a_task():
    from caregrid.sources.paged import pages_for_a_task
    assert [pages_for_a_task(pages) for pages in (0, 300, 5_000, 200_000)] == [20, 20, 50, 200]
