"""Split a landed snapshot that fails its gate into usable and quarantined rows.

A row is rejected for the first reason that applies: its key is null; it
repeats another row; a different row has its key; or a row that it refers to
is missing or was itself rejected.  So rejections spread from patients to
their encounters and on to the claims, and what is left passes the key and
reference checks of the staging suite.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.entities import ENTITY_BY_NAME, RELATIONSHIPS
from caregrid.operators.checks import union_all
from caregrid.operators.joins import hot_keys, is_small, lookup_join
from caregrid.session import run_folder
from caregrid.sources.tables import write_table

#: Tables that are split, parents first; the others are accepted whole.
SPLIT_TABLES = ["patients", "encounters", "claims", "referrals", "patient_profile_history"]
ACCEPTED = "accepted"
BROADCAST_KEYS = 500_000  # lists of up to so many keys go to every executor, so that the rows stay where they are


def judge_rows(copies: DataFrame, key: str | None, parents: list[tuple[str, DataFrame]],
               hot_key_rows: int | None = 250_000) -> DataFrame:
    """Distinct rows with ``outcome`` (accepted or a reason) and ``n_rows``, the rows it holds for.

    ``copies`` holds the distinct rows and their number ``_copies``; it is read
    once per reference, so store it first.  ``parents`` lists a reference column with the accepted keys it may name.  A
    repeated row appears twice: once for itself, once for its surplus copies.
    Short lists of keys are broadcast; for longer ones the rows are shuffled, and
    keys with very many rows are split over several tasks.
    """
    columns = [c for c in copies.columns if c != "_copies"]

    def attach(facts: DataFrame, lookup: DataFrame, column: str, checked: DataFrame) -> DataFrame:
        if is_small(checked, BROADCAST_KEYS):
            return facts.join(F.broadcast(lookup), column, "left")
        hot = hot_keys(copies, column, hot_key_rows) if hot_key_rows else None
        return lookup_join(facts, lookup, column, hot=hot, salt_by=columns)

    judged, fate = copies, F.lit(ACCEPTED)
    for i, (column, accepted) in reversed(list(enumerate(parents))):
        known = accepted.select(F.col(accepted.columns[0]).alias(column), F.lit(True).alias(f"_known{i}")).distinct()
        judged = attach(judged, known, column, accepted)
        fate = F.when(F.col(f"_known{i}").isNull(), F.lit("orphan")).otherwise(fate)
    no_key = F.lit(False)
    if key:
        clashes = (copies.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
                   .where("_versions > 1"))
        clashes = write_table(clashes, run_folder(copies.sparkSession, "clashing_keys"))
        judged = attach(judged, clashes, key, clashes)
        fate = F.when(F.col("_versions").isNotNull(), F.lit("conflicting_key")).otherwise(fate)
        no_key = F.col(key).isNull()
    outcomes = F.when(no_key, F.array(F.struct(F.lit("null_key").alias("outcome"), F.col("_copies").alias("n_rows")))) \
        .otherwise(F.array(F.struct(fate.alias("outcome"), F.lit(1).cast("bigint").alias("n_rows")),
                           F.struct(F.lit("repeated_row").alias("outcome"), (F.col("_copies") - 1).alias("n_rows"))))
    return judged.select(*columns, F.inline(outcomes)).where("n_rows > 0")


def quarantine(landed: Mapping[str, DataFrame], folder: str, hot_key_rows: int | None = 250_000) -> DataFrame:
    """Write every split table to ``folder/<table>``, one subfolder per outcome, and count the rejected rows.

    ``outcome=accepted`` holds the rows to go on with; the other subfolders hold
    rejected rows under their reason, with the number of equal ones.  Returns
    (table_name, row_key, reason, rejected_rows); the profile history has no
    key of its own and is listed by patient.
    """
    accepted = {name: landed[name] for name in ("providers", "clinics", "payers")}
    rejected = []
    for name in SPLIT_TABLES:
        key = ENTITY_BY_NAME[name].key
        parents = [(column, accepted[parent].select(parent_key))
                   for _, child, column, parent, parent_key in RELATIONSHIPS if child == name]
        copies = landed[name].groupBy(*landed[name].columns).agg(F.count(F.lit(1)).alias("_copies"))
        judged = judge_rows(write_table(copies, f"{folder}/_distinct/{name}"), key, parents, hot_key_rows)
        judged.write.mode("errorifexists").partitionBy("outcome").parquet(f"{folder}/{name}")
        stored = judged.sparkSession.read.schema(judged.schema).parquet(f"{folder}/{name}")
        accepted[name] = stored.where(F.col("outcome") == ACCEPTED).select(*landed[name].columns)
        rejected.append(stored.where(F.col("outcome") != ACCEPTED)
                        .groupBy(F.lit(name).alias("table_name"), F.col(key or "patient_id").alias("row_key"),
                                 F.col("outcome").alias("reason"))
                        .agg(F.sum("n_rows").alias("rejected_rows")))
    return union_all(rejected)


def _judged_sql(table: str, key: str | None, orphan: str) -> str:
    """Distinct rows of a table with the number of equal ones and the fate of one of them."""
    no_key = f"{key} IS NULL" if key else "false"
    clash = f"count(*) OVER (PARTITION BY {key}) > 1" if key else "false"
    return f"""
{table}_seen AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL),
{table}_judged AS (
    SELECT *, CASE WHEN {no_key} THEN 'null_key' WHEN {clash} THEN 'conflicting_key' WHEN {orphan} THEN 'orphan' END AS fate
    FROM {table}_seen),
{table}_rejected AS (
    SELECT '{table}' AS table_name, {key or 'patient_id'} AS row_key, fate AS reason,
           CASE WHEN fate = 'null_key' THEN copies ELSE 1 END AS n FROM {table}_judged WHERE fate IS NOT NULL
    UNION ALL
    SELECT '{table}', {key or 'patient_id'}, 'repeated_row', copies - 1 FROM {table}_judged
    WHERE copies > 1 AND fate IS DISTINCT FROM 'null_key')"""


def _missing_sql(column: str, parent: str, condition: str = "true") -> str:
    return f"({column} IS NULL OR {column} NOT IN (SELECT {column} FROM {parent} WHERE {condition} AND {column} IS NOT NULL))"


# SQL text of the quarantine (second-engine restatement used by the tests).
_PATIENT = _missing_sql("patient_id", "patients_judged", "fate IS NULL")
STAGING_QUARANTINE_SQL = "WITH " + ",".join([
    _judged_sql("patients", "patient_id", "false"),
    _judged_sql("encounters", "encounter_id", " OR ".join([
        _PATIENT, _missing_sql("provider_id", "providers"), _missing_sql("clinic_id", "clinics")])),
    _judged_sql("claims", "claim_id", " OR ".join([
        _missing_sql("encounter_id", "encounters_judged", "fate IS NULL"), _PATIENT, _missing_sql("payer_id", "payers")])),
    _judged_sql("referrals", "referral_id", _PATIENT),
    _judged_sql("patient_profile_history", None, _PATIENT),
]) + "\nSELECT table_name, row_key, reason, CAST(sum(n) AS BIGINT) AS rejected_rows FROM (" + " UNION ALL ".join(
    f"SELECT * FROM {table}_rejected" for table in SPLIT_TABLES) + ") GROUP BY 1, 2, 3"
