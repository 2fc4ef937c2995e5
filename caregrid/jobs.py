"""Job entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per landed entity
(``<tables_dir>/<entity>.parquet``).  Jobs that the daily run stores (facts and
marts) write their table to a new folder under the session's shared work root
and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.plans.warehouse import Warehouse
from caregrid.session import apply_runtime_conf, run_folder, work_root
from caregrid.sources.tables import TableFolder, write_table


def _wh(spark: SparkSession, tables_dir: str, **kw) -> Warehouse:
    apply_runtime_conf(spark)
    return Warehouse.from_folder(spark, tables_dir, **kw)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{run_folder(spark, name)}/{name}")


# staging views --------------------------------------------------------------
def stg_patients(spark, tables_dir):
    return _wh(spark, tables_dir).stg("patients")


def stg_providers(spark, tables_dir):
    return _wh(spark, tables_dir).stg("providers")


def stg_clinics(spark, tables_dir):
    return _wh(spark, tables_dir).stg("clinics")


def stg_payers(spark, tables_dir):
    return _wh(spark, tables_dir).stg("payers")


def stg_encounters(spark, tables_dir):
    return _wh(spark, tables_dir).stg("encounters")


def stg_patient_profile_history(spark, tables_dir):
    return _wh(spark, tables_dir).stg("patient_profile_history")


def stg_referrals(spark, tables_dir):
    return _wh(spark, tables_dir).stg("referrals")


def stg_claims(spark, tables_dir):
    return _wh(spark, tables_dir).stg("claims")


# dimensions and facts -------------------------------------------------------
def dim_clinic_location(spark, tables_dir):
    return _wh(spark, tables_dir).dim_clinic_location


def dim_provider(spark, tables_dir):
    return _wh(spark, tables_dir).dim_provider


def dim_payer(spark, tables_dir):
    return _wh(spark, tables_dir).dim_payer


def dim_patient(spark, tables_dir):
    return _wh(spark, tables_dir).dim_patient


def dim_date(spark, tables_dir):
    return _wh(spark, tables_dir).dim_date


def int_claims_by_encounter(spark, tables_dir):
    return _wh(spark, tables_dir).int_claims_by_encounter


def fct_encounters(spark, tables_dir):
    """Build the encounter fact and store it as a table."""
    return _stored(spark, "fct_encounters", _wh(spark, tables_dir).fct_encounters)


def fct_referrals(spark, tables_dir):
    """Build the referral fact and store it as a table."""
    return _stored(spark, "fct_referrals", _wh(spark, tables_dir).fct_referrals)


# marts ----------------------------------------------------------------------
def mart_clinic_utilization_monthly(spark, tables_dir):
    return _stored(spark, "mart_clinic_utilization_monthly",
                   _wh(spark, tables_dir).mart_clinic_utilization_monthly)


def mart_payer_financials_monthly(spark, tables_dir):
    return _stored(spark, "mart_payer_financials_monthly",
                   _wh(spark, tables_dir).mart_payer_financials_monthly)


def mart_referral_funnel_monthly(spark, tables_dir):
    return _stored(spark, "mart_referral_funnel_monthly",
                   _wh(spark, tables_dir).mart_referral_funnel_monthly)


# measures and report tables ------------------------------------------------
def star_query_measures(spark, tables_dir):
    from caregrid.plans import reports
    return reports.star_query_measures(_wh(spark, tables_dir))


def star_query_referral_measures(spark, tables_dir):
    from caregrid.plans import reports
    return reports.star_query_referral_measures(_wh(spark, tables_dir))


def utilization_cards(spark, tables_dir):
    from caregrid.plans import reports
    return reports.utilization_cards(_wh(spark, tables_dir))


def completed_by_month(spark, tables_dir):
    from caregrid.plans import reports
    return reports.completed_by_month(_wh(spark, tables_dir))


def care_hours_by_clinic(spark, tables_dir):
    from caregrid.plans import reports
    return reports.care_hours_by_clinic(_wh(spark, tables_dir))


def specialty_clinic_matrix(spark, tables_dir):
    from caregrid.plans import reports
    return reports.specialty_clinic_matrix(_wh(spark, tables_dir))


def financial_cards(spark, tables_dir):
    from caregrid.plans import reports
    return reports.financial_cards(_wh(spark, tables_dir))


def billed_reimbursed_by_month(spark, tables_dir):
    from caregrid.plans import reports
    return reports.billed_reimbursed_by_month(_wh(spark, tables_dir))


def outstanding_by_payer(spark, tables_dir):
    from caregrid.plans import reports
    return reports.outstanding_by_payer(_wh(spark, tables_dir))


def payer_type_status_matrix(spark, tables_dir):
    from caregrid.plans import reports
    return reports.payer_type_status_matrix(_wh(spark, tables_dir))


def funnel_cards(spark, tables_dir):
    from caregrid.plans import reports
    return reports.funnel_cards(_wh(spark, tables_dir))


def funnel_stages(spark, tables_dir):
    from caregrid.plans import reports
    return reports.funnel_stages(_wh(spark, tables_dir))


def conversion_by_month(spark, tables_dir):
    from caregrid.plans import reports
    return reports.conversion_by_month(_wh(spark, tables_dir))


def referrals_by_channel(spark, tables_dir):
    from caregrid.plans import reports
    return reports.referrals_by_channel(_wh(spark, tables_dir))


def report_pages_sliced(spark, tables_dir):
    """All visuals of the three dashboard pages under their slicers; each page reads its stored fact once."""
    from caregrid.plans import reports
    wh, folder = _wh(spark, tables_dir), run_folder(spark, "report_pages_sliced")
    wh.materialize(folder, ["fct_encounters", "fct_referrals"])
    return reports.refresh_pages(wh, reports.first_quarter_pages(), f"{folder}/pages")


def care_and_referrals_by_language_quarter(spark, tables_dir):
    from caregrid.plans import comparisons
    return comparisons.care_and_referrals_by_language_quarter(_wh(spark, tables_dir))


def measures_by_patient_and_calendar(spark, tables_dir, languages: tuple[str, ...] = ("Spanish", "Somali", "Hmong"),
                                     weekdays: tuple[int, int] = (1, 5)):
    """Weekday attendance and referrals of patients who speak selected languages, by the patient's state and day."""
    from caregrid.plans import comparisons
    return comparisons.measures_by_patient_and_calendar(_wh(spark, tables_dir), list(languages), weekdays)


def clinic_weekly_capacity(spark, tables_dir, first_week: str = "2025-08-11", weeks: int = 52):
    from caregrid.plans import comparisons
    return comparisons.clinic_weekly_capacity(_wh(spark, tables_dir), _date(first_week), weeks)


def reconcile_totals(spark, tables_dir):
    """Reported totals against the fact; the fact is stored once and every side reads it."""
    from caregrid.plans import reports
    wh = _wh(spark, tables_dir)
    wh.write_model("fct_encounters", run_folder(spark, "reconcile_totals"))
    return reports.reconcile_totals(wh)


# data quality ---------------------------------------------------------------
SNAPSHOT_DATE = "2026-08-10"


def _date(d: str):
    import datetime as dt
    return dt.date.fromisoformat(d)


def _landed(spark, tables_dir) -> TableFolder:
    apply_runtime_conf(spark)
    return TableFolder(spark, tables_dir)


def dq_not_null(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_not_null(_landed(spark, tables_dir))


def dq_unique(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_unique(_landed(spark, tables_dir))


def dq_referential_integrity(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_referential_integrity(_landed(spark, tables_dir))


def dq_manifest_row_count(spark, tables_dir, ingest_date: str = SNAPSHOT_DATE):
    from caregrid.plans import quality
    t = _landed(spark, tables_dir)
    return quality.dq_manifest_row_count(t, t["ingestion_manifest"], _date(ingest_date))


def dq_row_count_delta(spark, tables_dir, ingest_date: str = SNAPSHOT_DATE):
    from caregrid.plans import quality
    t = _landed(spark, tables_dir)
    return quality.dq_row_count_delta(t, t["ingestion_manifest"], _date(ingest_date))


def dq_exactly_one_current(spark, tables_dir):
    from caregrid.plans import quality
    t = _landed(spark, tables_dir)
    return quality.dq_exactly_one_current(t["patients"], t["patient_profile_history"])


def dq_id_prefix(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_id_prefix(_landed(spark, tables_dir))


def dq_fact_row_count(spark, tables_dir):
    from caregrid.plans import quality
    wh = _wh(spark, tables_dir)
    return quality.dq_fact_row_count(wh.fct_encounters, wh.landed["encounters"])


def dq_fact_key_unique(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_fact_key_unique(_wh(spark, tables_dir).fct_encounters)


def dq_foreign_keys_not_null(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_foreign_keys_not_null(_wh(spark, tables_dir).fct_encounters)


def dq_non_negative(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_non_negative(_wh(spark, tables_dir).fct_encounters)


def dq_one_current_row(spark, tables_dir):
    from caregrid.plans import quality
    return quality.dq_one_current_row(_wh(spark, tables_dir).dim_patient)


def _report_back(spark, checks, name):
    from caregrid.operators.checks import write_report
    path = f"{run_folder(spark, name)}/report"
    return write_report(checks, path)


def staging_checks_report(spark, tables_dir, ingest_date: str = SNAPSHOT_DATE):
    """Run the staging suite, write its JSON report, return the verdict row."""
    from caregrid.plans import quality
    t = _landed(spark, tables_dir)
    checks = quality.staging_checks(t, t["ingestion_manifest"], _date(ingest_date))
    return _report_back(spark, checks, "staging_checks_report")


def mart_checks_report(spark, tables_dir, ingest_date: str = SNAPSHOT_DATE):
    """Check the built models and write the JSON report; publish them only on a pass.  Returns the verdict row."""
    from caregrid.plans import pipeline
    return pipeline.check_and_publish(spark, _wh(spark, tables_dir), run_folder(spark, "mart_checks_report"),
                                      _date(ingest_date), database="checked_marts")


def staging_quarantine(spark, tables_dir):
    """Split the landed tables into accepted and rejected rows; return the rejected ones by key and reason."""
    from caregrid.plans import quarantine
    return quarantine.quarantine(_landed(spark, tables_dir), run_folder(spark, "staging_quarantine"))


def _models(wh):
    return {n: getattr(wh, n) for n in ("dim_clinic_location", "dim_provider", "dim_payer", "dim_patient",
                                         "dim_date", "fct_encounters", "fct_referrals")}


def violations_unique(spark, tables_dir):
    from caregrid.plans import quality
    return quality.violations_unique(_models(_wh(spark, tables_dir)))


def violations_not_null(spark, tables_dir):
    from caregrid.plans import quality
    return quality.violations_not_null(_models(_wh(spark, tables_dir)))


def violations_relationships(spark, tables_dir):
    """Relationship tests over the fact, stored once so that each test reads only its columns."""
    from caregrid.plans import quality
    wh = _wh(spark, tables_dir)
    fact = wh.write_model("fct_encounters", run_folder(spark, "violations_relationships"))
    return quality.violations_relationships(fact, _models(wh))


def violations_fanout(spark, tables_dir):
    from caregrid.plans import quality
    return quality.violations_fanout(_wh(spark, tables_dir).fct_encounters)


def violations_multiple_current(spark, tables_dir):
    from caregrid.plans import quality
    return quality.violations_multiple_current(_wh(spark, tables_dir).dim_patient)


# profile history over time --------------------------------------------------
def patient_profile_as_of(spark, tables_dir, as_of: str = "2026-01-01"):
    from caregrid.plans import profiles
    return profiles.patient_profile_as_of(_wh(spark, tables_dir).dim_patient, _date(as_of))


def as_of_profile_violations(spark, tables_dir):
    from caregrid.plans import profiles
    wh = _wh(spark, tables_dir)
    return profiles.as_of_profile_violations(wh.stg("encounters"), wh.stg("patient_profile_history"),
                                             hot_key_rows=wh.hot_key_rows)


def scd2_apply_changes(spark, tables_dir):
    """Merge the change feed into the history and store the new version set."""
    from caregrid.plans import profiles
    t = _landed(spark, tables_dir)
    merged = profiles.scd2_apply_changes(_wh(spark, tables_dir).stg("patient_profile_history"),
                                         t["profile_change_feed"])
    return _stored(spark, "patient_profile_history_merged", merged)


def visits_restated_by_profile_changes(spark, tables_dir):
    from caregrid.plans import profiles
    wh = _wh(spark, tables_dir)
    return profiles.visits_restated_by_profile_changes(wh.stg("encounters"), wh.stg("patient_profile_history"),
                                                       wh.landed["profile_change_feed"], hot_key_rows=wh.hot_key_rows)


def claims_as_of(spark, tables_dir, as_of: str = "2026-06-30"):
    from caregrid.plans import profiles
    return profiles.claims_as_of(_wh(spark, tables_dir).stg("claims"), _date(as_of))


def financials_restated_month_end(spark, tables_dir):
    """Payer financials as known at each month end of the activity window."""
    from caregrid.plans import restatement
    return restatement.financials_restated(_wh(spark, tables_dir), restatement.RESTATEMENT_DATES)


# lake and pipeline -----------------------------------------------------------
def raw_snapshot_write(spark, tables_dir, ingest_date: str = SNAPSHOT_DATE):
    """Write the claims table as a dated raw JSON-lines snapshot; return (object_key, row_count)."""
    from caregrid.sources import lake
    root = run_folder(spark, "raw_snapshot_write")
    attempt = lake.write_raw_snapshot(_landed(spark, tables_dir)["claims"], root, "finance", "claims",
                                      _date(ingest_date))
    return lake.snapshot_files(spark, attempt, root).select("object_key", "row_count")


def run_summary(spark, tables_dir, ingest_date: str = SNAPSHOT_DATE):
    from caregrid.plans import pipeline
    t = _landed(spark, tables_dir)
    landed = {e: t[e] for e in ("patients", "providers", "clinics", "encounters", "patient_profile_history",
                                "referrals", "payers", "claims")}
    return pipeline.run_summary(landed, t["ingestion_manifest"], _date(ingest_date))


# approximate aggregates and the no-show model -------------------------------
def approx_distinct_patients_clinic_month(spark, tables_dir):
    from caregrid.plans import sketches
    return sketches.approx_distinct_patients_clinic_month(_wh(spark, tables_dir).stg("encounters"))


def approx_duration_quantiles(spark, tables_dir):
    from caregrid.plans import sketches
    return sketches.approx_duration_quantiles(_wh(spark, tables_dir).stg("encounters"))


def no_show_risk_model(spark, tables_dir, train_from: str = "2026-01-01", test_from: str = "2026-05-01",
                       snapshot: str = SNAPSHOT_DATE):
    """Train on past outcomes (features from earlier periods), then score every still-scheduled encounter."""
    from caregrid.plans import risk_model
    wh = _wh(spark, tables_dir)
    tables = [wh.stg(e) for e in ("encounters", "patients", "payers", "providers")]
    work_root(spark)
    model = risk_model.fit_no_show_model(*tables, _date(train_from), _date(test_from), _date(snapshot))
    return risk_model.score_scheduled(model, *tables, _date(snapshot))


def no_show_model_evaluation(spark, tables_dir, train_from: str = "2026-01-01", test_from: str = "2026-05-01",
                             snapshot: str = "2026-08-11"):
    """Held-out quality of the no-show model on the snapshot that was repaired at the source."""
    from caregrid.plans import risk_model, staging
    apply_runtime_conf(spark)
    t = TableFolder(spark, tables_dir)
    names = {"encounters": "clean_encounters", "patients": "clean_patients", "payers": "payers", "providers": "providers"}
    tables = [staging.STAGING[entity](t[name]) for entity, name in names.items()]
    work_root(spark)
    model = risk_model.fit_no_show_model(*tables, _date(train_from), _date(test_from), _date(snapshot))
    return risk_model.evaluate_no_show_model(model, *tables, _date(test_from), _date(snapshot))


# timeliness -------------------------------------------------------------------
def claim_submission_lag(spark, tables_dir):
    from caregrid.plans import timeliness
    wh = _wh(spark, tables_dir)
    return timeliness.claim_submission_lag(wh.stg("claims"), wh.stg("encounters"))


def referral_stage_durations(spark, tables_dir):
    from caregrid.plans import timeliness
    return timeliness.referral_stage_durations(_wh(spark, tables_dir).stg("referrals"))


def daily_claims_refresh(spark, tables_dir, published: str = "2026-08-09", as_of: str = "2026-08-10"):
    """Publish the fact and the payer mart as known on one day, then bring them up to the next.

    Returns the refreshed mart and which of its months were rewritten.
    """
    from caregrid.plans import monthly
    apply_runtime_conf(spark)
    landed, root = TableFolder(spark, tables_dir), run_folder(spark, "daily_claims_refresh")
    monthly.build_months(spark, landed, root, _date(published))
    months = monthly.refresh_months(spark, landed, root, _date(as_of))
    _, mart = monthly.published_months(spark, landed, root)
    return mart.withColumn("month_rewritten", F.date_format("month_start", "yyyy-MM").isin(months))


def claims_billed_to_wrong_payer(spark, tables_dir):
    """Claims sent to a payer that did not cover the patient on the day of the visit."""
    from caregrid.plans import billing
    t = _landed(spark, tables_dir)
    return billing.claims_billed_to_wrong_payer(t["claims"], t["encounters"], t["patient_profile_history"])


def patient_history_by_feeds(spark, tables_dir, second_feed: str = "2026-08-16", buckets: int = 64):
    """Store the profile history in buckets of patients and merge the changes as two feeds, split by day of receipt."""
    from caregrid.plans import patient_buckets
    root, feed = run_folder(spark, "patient_history"), _landed(spark, tables_dir)["profile_change_feed"]
    patient_buckets.build_history(_wh(spark, tables_dir).stg("patient_profile_history"), root, buckets)
    late = F.coalesce(F.col("received_at") >= F.lit(_date(second_feed)), F.lit(False))
    for part in (feed.where(~late), feed.where(late)):
        patient_buckets.merge_feed(part, root)
    return patient_buckets.stored_versions(spark, root)
