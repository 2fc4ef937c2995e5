"""The no-show model learns a planted signal and is scored on held-out visits."""

import datetime as dt
import os

from pyspark.sql import functions as F

from caregrid import jobs
from caregrid.entities import SCHEMAS
from caregrid.plans import risk_model
from caregrid.sources.tables import write_measured


def test_model_learns_patient_history(spark):
    # Made-up visits: patients with an odd number no-show 70% of the time, others 5%.
    base = spark.range(12_000).select(
        F.format_string("ENC-%06d", F.col("id")).alias("encounter_id"),
        F.format_string("PAT-%04d", F.col("id") % 400).alias("patient_id"),
        F.lit("PRV-1").alias("provider_id"), F.lit("CLN-1").alias("clinic_id"), F.lit("PAY-1").alias("payer_id"),
        (F.lit(dt.datetime(2025, 9, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(F.col("id") % 340, F.lit(10))).alias("start_ts"),
        F.lit(None).cast("timestamp_ntz").alias("end_ts"), F.lit(60).alias("scheduled_duration_minutes"),
        F.lit("speech_session").alias("session_type"),
        F.when(F.rand(7) < F.when((F.col("id") % 400) % 2 == 1, 0.7).otherwise(0.05), "no_show")
        .otherwise("completed").alias("encounter_status"),
        F.lit(100).cast("decimal(18,2)").alias("base_encounter_cost"))
    patients = spark.createDataFrame([], SCHEMAS["patients"])
    payers = spark.createDataFrame([("PAY-1", "Acme", "commercial")], SCHEMAS["payers"])
    providers = spark.createDataFrame([], SCHEMAS["providers"])
    model = risk_model.fit_no_show_model(base, patients, payers, providers, dt.date(2026, 1, 1), dt.date(2026, 5, 1),
                                         dt.date(2026, 8, 10), hot_key_rows=None)
    m = risk_model.evaluate_no_show_model(model, base, patients, payers, providers, dt.date(2026, 5, 1),
                                          dt.date(2026, 8, 10), hot_key_rows=None).collect()[0]
    assert m.auc > 0.8
    assert m.log_loss < m.base_rate_log_loss


def test_model_beats_the_base_rate_on_held_out_visits(spark, data_root):
    m = jobs.no_show_model_evaluation(spark, os.path.join(data_root, "sf0.1")).first()
    assert m.rows > 5_000 and m.auc > 0.7 and m.log_loss < 0.95 * m.base_rate_log_loss
    assert abs(m.mean_predicted - m.observed_rate) < 0.02


def test_visits_with_unknown_attributes_are_scored(spark):
    # Made-up visits of unknown patients, providers and payers; the second has no time yet.
    ahead = [("E1", None, "P?", None, "X", dt.datetime(2026, 8, 12, 9), None, 30, None, "scheduled", None),
             ("E2", "A", None, None, None, None, None, None, None, "scheduled", None)]
    past = [(f"H{i}", None, "P?", None, "X", dt.datetime(2026, 1, 1 + i % 28, 9), None, 30, None,
             "completed" if i % 3 else "no_show", None) for i in range(60)]
    visits = spark.createDataFrame(ahead + past, """encounter_id string, patient_id string, provider_id string, clinic_id string,
        payer_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, scheduled_duration_minutes int, session_type string,
        encounter_status string, base_encounter_cost decimal(18,2)""")
    others = [spark.createDataFrame([], SCHEMAS[t]) for t in ("patients", "payers", "providers")]
    model = risk_model.fit_no_show_model(visits, *others, dt.date(2026, 1, 15), dt.date(2026, 5, 1), dt.date(2026, 8, 10))
    scored = risk_model.score_scheduled(model, visits, *others, dt.date(2026, 8, 10)).collect()
    assert {r.encounter_id for r in scored} == {"E1", "E2"} and all(0 <= r.no_show_probability <= 1 for r in scored)


def test_visits_are_scored_after_rows_were_counted_while_writing(spark, scratch):
    _, counted = write_measured(spark.range(3), f"{scratch}/counted", {"rows": F.count(F.lit(1))})
    assert counted == {"rows": 3}
    test_visits_with_unknown_attributes_are_scored(spark)
