"""File extracts and the whole ingest job."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from caregrid.sources import extracts

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_json_array_extract(spark, scratch):
    # Made-up referral records: one lacks a key, one carries an unknown key, one repeats.
    recs = [{"referral_id": "REF-1", "patient_id": "PAT-1", "clinic_id": "CLN-1", "referral_date": "2026-01-02",
             "source_channel": "Web ", "referral_status": "new", "intake_scheduled_at": "2026-01-03T10:00:00",
             "converted_at": None, "unknown_field": 7},
            {"referral_id": "REF-2", "clinic_id": "CLN-1", "referral_date": "2026-01-05", "referral_status": "new"}]
    recs.append(dict(recs[1]))
    os.makedirs(f"{scratch}/crm")
    with open(f"{scratch}/crm/referrals.json", "w") as fh:
        json.dump(recs, fh, indent=2)
    df = extracts.read_json_arrays(spark, f"{scratch}/crm/referrals.json", "referrals")
    rows = sorted(df.collect(), key=lambda r: r.referral_id)
    assert len(rows) == 3 and "unknown_field" not in df.columns
    assert rows[0].intake_scheduled_at == dt.datetime(2026, 1, 3, 10) and rows[0].source_channel == "Web "
    assert rows[1].patient_id is None and rows[1] == rows[2]
    # Damaged files, made up for the test: one cut short, one with a second array behind the first.
    for name, text in (("short", '[{"referral_id": "REF-3", '), ("junk", '[{"referral_id": "REF-3"}]\n[{}]')):
        with open(f"{scratch}/crm/{name}.json", "w") as fh:
            fh.write(text)
        with pytest.raises(Exception):
            extracts.read_json_arrays(spark, f"{scratch}/crm/{name}.json", "referrals").collect()


def test_array_elements_are_decoded_one_at_a_time():
    # Made-up arrays; the damage behind the first element shows only once the reader gets there.
    elements = extracts.array_elements('[{"a": 1.50}, oops')
    assert next(elements) == {"a": "1.50"}
    with pytest.raises(ValueError):
        next(elements)
    assert list(extracts.array_elements(' [ ]\n')) == []
    assert list(extracts.array_elements('[1,\n"],[" , [null] ]')) == [1, "],[", [None]]
    for damaged in ("", "{}", "[", "[1", "[1,", "[1,]", "[,1]", "[1 2]", "[1]]", "[1] [2]", "\ufeff[1]"):
        with pytest.raises(ValueError):
            list(extracts.array_elements(damaged))


def _csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_simulator_exports_map_onto_entities(spark, scratch):
    # Made-up simulator exports: lower-case headers, no ORGANIZATION or SPECIALITY on providers,
    # zone suffixes on times, empty payer and class cells.
    _csv(f"{scratch}/patients.csv", "Id,BIRTHDATE,GENDER\np1,2019-04-02,F\n")
    _csv(f"{scratch}/organizations.csv", 'Id,NAME,CITY,STATE\no1,"The ""Sun"", Inc",Austin,TX\n')
    _csv(f"{scratch}/providers.csv", "id,name\nd1,Dr A\n")
    _csv(f"{scratch}/encounters.csv",
         "Id,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,BASE_ENCOUNTER_COST\n"
         "e1,2026-01-02T10:00:00Z,2026-01-02T10:45:30+02:00,p1,o1,d1,,,129.16\n")
    out = extracts.import_simulator_exports(spark, scratch)
    p = out["patients"].collect()[0]
    assert (p.patient_id, p.birth_date, p.created_at) == ("PAT-SYN-p1", dt.date(2019, 4, 2), dt.datetime(2019, 4, 2))
    c = out["clinics"].collect()[0]
    assert (c.clinic_name, c.timezone) == ('The "Sun", Inc', "America/New_York")
    pr = out["providers"].collect()[0]
    assert (pr.provider_id, pr.clinic_id, pr.specialty, pr.weekly_capacity_hours, pr.active_flag) == (
        "PRV-SYN-d1", "CLN-SYN-", "GENERAL PRACTICE", 32, True)
    e = out["encounters"].collect()[0]
    assert (e.start_ts, e.end_ts) == (dt.datetime(2026, 1, 2, 10), dt.datetime(2026, 1, 2, 10, 45, 30))
    assert (e.payer_id, e.session_type, e.status, e.scheduled_duration_minutes) == (
        "PAY-SYN-UNKNOWN", "encounter", "completed", 60)
    assert str(e.base_encounter_cost) == "129.16"
