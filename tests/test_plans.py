"""Plan shapes that matter at scale."""

from pyspark.sql import functions as F

from builders import D, T, clean_tables
from caregrid.plans import profiles
from caregrid.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_is_a_keyed_join_without_broadcast(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wh = Warehouse.from_folder(spark, sf001)
        plan = _plan(wh.fct_encounters)
        assert "SortMergeJoin" in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_models_run_without_python_udfs(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    for df in (wh.fct_encounters, wh.fct_referrals, wh.mart_payer_financials_monthly, wh.dim_date):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    plan = wh.dim_date._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<start_ts:timestamp_ntz>" in plan


def test_strict_lookup_fails_on_gap(spark):
    t = clean_tables(spark)
    wh = Warehouse(t)
    assert profiles.require_single_version(wh.stg("encounters"), wh.stg("patient_profile_history")).count() == 0
    gap = t["patient_profile_history"].where(F.col("effective_from") != F.lit("2026-01-01").cast("date"))
    strict = profiles.require_single_version(wh.stg("encounters"), gap)
    try:
        strict.collect()
        raise AssertionError("expected the strict lookup to fail")
    except Exception as e:
        assert "not exactly one version" in str(e)


def test_register_views(spark):
    names = Warehouse(clean_tables(spark)).register_views(prefix="t_")
    assert spark.sql("select count(*) from t_stg_encounters").collect()[0][0] == 3
    assert "t_int_claims_by_encounter" in names


def test_unused_claims_are_not_scanned(spark, sf001):
    from caregrid import jobs
    plan = _plan(jobs.completed_by_month(spark, sf001))
    assert "claims.parquet" not in plan
    scans = [line for line in plan.splitlines() if "encounters.parquet" in line and "ReadSchema" in line]
    assert scans and all("base_encounter_cost" not in s and "session_type" not in s for s in scans)


def test_quarantine_leaves_rows_in_place_for_short_key_lists(spark, scratch):
    from caregrid.plans import quarantine
    visits = spark.createDataFrame([("E1", "P1", 1), ("E2", "P9", 1), (None, "P1", 2)], "encounter_id string, patient_id string, _copies long")
    patients = spark.createDataFrame([("P1",)], "patient_id string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = quarantine.judge_rows(visits, "encounter_id", [("patient_id", patients)])
        plan = _plan(judged)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and plan.count("BroadcastHashJoin") == 2
        assert {(r.encounter_id, r.outcome, r.n_rows) for r in judged.collect()} == {
            ("E1", "accepted", 1), ("E2", "orphan", 1), (None, "null_key", 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_visits_travel_once_to_their_restated_period(spark):
    t = clean_tables(spark)
    feed = spark.createDataFrame(  # a late change made up for the test
        [("CHG-1", "PAT-1", D(2026, 1, 15), 1, "Austin", "TX", None, "PAY-002", T(2026, 8, 11))],
        "change_id string, patient_id string, change_date date, sequence_no int, city string, state string, "
        "preferred_language string, payer_id string, received_at timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = profiles.visits_restated_by_profile_changes(t["encounters"], t["patient_profile_history"], feed, hot_key_rows=2)
        plan = _plan(found)
        assert plan.count("Exchange hashpartitioning") <= 3 and "Window" not in plan
        assert [(r.encounter_id, r.payer_id, r.previous_profiles) for r in found.collect()] == [("ENC-2", "PAY-002", 1)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tasks_take_a_bounded_share_of_the_data(spark):
    from caregrid.session import apply_runtime_conf
    apply_runtime_conf(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
