"""No-show risk: learn the probability that a scheduled visit becomes a no-show.

Labelled rows are past encounters whose outcome is known (completed or
no-show; status compared case- and blank-insensitively).  Time is split in
three: features always come from an earlier period than the labels they
predict, so no row ever sees its own outcome.  Visits before ``train_from``
give the features of the training rows (visits from ``train_from`` to
``test_from``); all visits before ``test_from`` give the features of the
held-out rows (``test_from`` to the snapshot); all labelled visits give the
features for scoring the still-scheduled ones.  Features are built with
aggregates, never per-row Python:

* smoothed no-show rate of the patient, of the provider and of the clinic in
  the feature period;
* number of the patient's visits in the feature period;
* session type, scheduled minutes, weekday and hour of the visit, the last two
  as categories, since late afternoons and Mondays stand out;
* patient age at the visit, also as a band of three years, the provider's
  specialty and the payer type of the encounter's payer.

Per-key rates are joined back with a skew-proof lookup join (the shared
walk-in record holds a tenth of all visits).  The model is Spark ML logistic
regression, trained distributed; scoring is a plain projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.operators.joins import broadcast_if_small, hot_keys, lookup_join
from caregrid.session import run_folder

PRIOR_WEIGHT = 5.0
AGE_BAND_YEARS, LAST_AGE_BAND = 3, 10
RATE_KEYS = ["patient_id", "provider_id", "clinic_id"]


def _outcome() -> F.Column:
    return F.lower(F.trim(F.col("encounter_status")))


def labelled_encounters(stg_encounters: DataFrame, snapshot: dt.date) -> DataFrame:
    o = _outcome()
    return (stg_encounters.where(o.isin("completed", "no_show") & F.col("start_ts").isNotNull()
                                 & (F.col("start_ts").cast("date") <= F.lit(snapshot)))
            .withColumn("label", (o == "no_show").cast("double")))


def _rate_features(rows: DataFrame, history: DataFrame, base_rate: F.Column,
                   hot: dict[str, DataFrame | None]) -> DataFrame:
    out = rows
    for k in RATE_KEYS:
        stats = (history.where(F.col(k).isNotNull()).groupBy(k)
                 .agg(F.sum("label").alias(f"_{k}_ns"), F.count(F.lit(1)).alias(f"_{k}_n")))
        out = lookup_join(out, stats, k, "left", hot=hot[k], salt_by=["encounter_id"])
        ns = F.coalesce(F.col(f"_{k}_ns"), F.lit(0.0))
        n = F.coalesce(F.col(f"_{k}_n"), F.lit(0)).cast("double")
        out = (out.withColumn(f"{k}_rate", (ns + base_rate * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT))
               .withColumn(f"{k}_visits", n)
               .drop(f"_{k}_ns", f"_{k}_n"))
    return out


def feature_frame(rows: DataFrame, history: DataFrame, patients: DataFrame, payers: DataFrame, providers: DataFrame,
                  hot_key_rows: int | None = 250_000) -> DataFrame:
    """Features of ``rows`` computed from the labelled ``history`` (an earlier period).

    Unknown times, ages, providers and payers are categories of their own.
    """
    # Hot keys are found once on the incoming rows, not on the progressively joined frame.
    hot = {k: hot_keys(rows, k, hot_key_rows) if hot_key_rows else None for k in RATE_KEYS}
    r = rows.withColumn("_base", history.agg(F.avg("label")).scalar())
    r = _rate_features(r, history, F.coalesce(F.col("_base"), F.lit(0.0)), hot)
    birth = patients.groupBy("patient_id").agg(F.min("birth_date").alias("_birth"))
    r = lookup_join(r, birth, "patient_id", "left", hot=hot["patient_id"],
                    salt_by=["encounter_id"])
    skills = providers.groupBy("provider_id").agg(F.min("specialty").alias("_specialty"))
    r = lookup_join(r, skills, "provider_id", "left", hot=hot["provider_id"], salt_by=["encounter_id"])
    pay = broadcast_if_small(payers.select("payer_id", "payer_type").dropDuplicates(["payer_id"]))
    r = r.join(pay, "payer_id", "left")
    age = F.months_between(F.col("start_ts").cast("date"), F.col("_birth")) / F.lit(12.0)
    return r.select(
        "*",
        F.coalesce(F.when(age >= 0, age), F.lit(-1.0)).alias("age_years"),
        F.coalesce(F.col("scheduled_duration_minutes"), F.lit(0)).cast("double").alias("minutes"),
        F.when(age >= 0, F.least(F.floor(age / AGE_BAND_YEARS), F.lit(LAST_AGE_BAND - 1))).otherwise(LAST_AGE_BAND)
        .cast("double").alias("age_band"),
        F.coalesce(F.dayofweek("start_ts") - 1, F.lit(7)).cast("double").alias("weekday"),
        F.coalesce(F.hour("start_ts"), F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.col("_specialty"), F.lit("unknown")).alias("specialty"),
        F.coalesce(F.col("session_type"), F.lit("unknown")).alias("session"),
        F.coalesce(F.col("payer_type"), F.lit("unknown")).alias("payer_kind"),
    ).drop("_base", "_birth", "_specialty")


def _pipeline() -> Pipeline:
    names, codes = ["session", "payer_kind", "specialty"], ["weekday", "hour", "age_band"]
    idx = StringIndexer(inputCols=names, outputCols=[f"{c}_idx" for c in names], handleInvalid="keep")
    vectors = [f"{c}_vec" for c in names + codes]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in names] + codes, outputCols=vectors, handleInvalid="keep")
    nums = [f"{k}_rate" for k in RATE_KEYS] + ["patient_id_visits", "age_years", "minutes"]
    vec = VectorAssembler(inputCols=nums + vectors, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[idx, ohe, vec, lr])


def _day() -> F.Column:
    return F.col("start_ts").cast("date")


def fit_no_show_model(stg_encounters: DataFrame, stg_patients: DataFrame, stg_payers: DataFrame, stg_providers: DataFrame,
                      train_from: dt.date, test_from: dt.date, snapshot: dt.date,
                      hot_key_rows: int | None = 250_000) -> PipelineModel:
    """Fit on visits in [train_from, test_from) with features from visits before ``train_from``.

    The training features are checkpointed (written to the session's
    checkpoint folder) before fitting, so the optimizer's passes read a
    stored table instead of recomputing the joins.  The model is stored and
    read back: a freshly fitted one keeps a training summary that refers to the
    session, which cannot be sent to tasks once the session has counted rows
    while writing.
    """
    labelled = labelled_encounters(stg_encounters, snapshot)
    train_rows = labelled.where((_day() >= F.lit(train_from)) & (_day() < F.lit(test_from)))
    train = feature_frame(train_rows, labelled.where(_day() < F.lit(train_from)), stg_patients, stg_payers,
                          stg_providers, hot_key_rows).checkpoint(eager=True)
    path = f"{run_folder(train.sparkSession, 'no_show_model')}/model"
    _pipeline().fit(train).save(path)
    return PipelineModel.load(path)


def evaluate_no_show_model(model: PipelineModel, stg_encounters: DataFrame, stg_patients: DataFrame,
                           stg_payers: DataFrame, stg_providers: DataFrame, test_from: dt.date, snapshot: dt.date,
                           hot_key_rows: int | None = 250_000) -> DataFrame:
    """Held-out metrics on visits from ``test_from`` to the snapshot (features from before ``test_from``):
    one row with rows, observed no-show rate, mean predicted probability, log loss of the model and of
    the constant base rate, and the area under the ROC curve."""
    from pyspark.ml.functions import vector_to_array
    labelled = labelled_encounters(stg_encounters, snapshot)
    history = labelled.where(_day() < F.lit(test_from))
    test = model.transform(feature_frame(labelled.where(_day() >= F.lit(test_from)), history, stg_patients,
                                         stg_payers, stg_providers, hot_key_rows)).checkpoint()
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    b = F.least(F.greatest(history.agg(F.avg("label")).scalar(), F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("label")
    scored = test.select(
        y, p.alias("p"), (-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll"),
        (-(y * F.log(b) + (1 - y) * F.log(1 - b))).alias("ll_base"))
    metrics = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("observed_rate"),
                         F.avg("p").alias("mean_predicted"), F.avg("ll").alias("log_loss"),
                         F.avg("ll_base").alias("base_rate_log_loss"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(test)
    return metrics.withColumn("auc", F.lit(auc))


def score_scheduled(model: PipelineModel, stg_encounters: DataFrame, stg_patients: DataFrame,
                    stg_payers: DataFrame, stg_providers: DataFrame, snapshot: dt.date, hot_key_rows: int | None = 250_000) -> DataFrame:
    """No-show probability of every encounter still ahead: scheduled, or dated after the snapshot and not called off."""
    history = labelled_encounters(stg_encounters, snapshot)
    upcoming = stg_encounters.where((_outcome() == "scheduled")
                                    | ((F.col("start_ts").cast("date") > F.lit(snapshot))
                                       & ~F.coalesce(_outcome(), F.lit("")).isin("cancelled", "rescheduled")))
    scored = model.transform(feature_frame(upcoming.withColumn("label", F.lit(0.0)), history, stg_patients,
                                           stg_payers, stg_providers, hot_key_rows))
    return probability_of_no_show(scored)


def probability_of_no_show(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return scored.select("encounter_id", "patient_id", "clinic_id", "session_type", "start_ts",
                         vector_to_array("probability")[1].alias("no_show_probability"))
