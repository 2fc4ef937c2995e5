"""Work lists for billing staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.operators.temporal import point_in_time_join


def claims_billed_to_wrong_payer(claims: DataFrame, encounters: DataFrame, history: DataFrame,
                                 hot_key_rows: int | None = 250_000) -> DataFrame:
    """Claims sent to a payer that did not cover the patient on the day of the visit.

    ``covered_payer_ids`` lists who did, in order.  Overlapping profile versions
    and repeated visits all count as cover.  Claims without a known visit or a
    valid profile are left out, and repeated rows appear once.  Cover is reduced
    to one row per encounter id before it meets the claims; the list holds payers, of
    which there are few.
    """
    visits = (encounters.where(F.col("patient_id").isNotNull() & F.col("encounter_id").isNotNull())
              .select("encounter_id", "patient_id", F.col("start_ts").cast("date").alias("visit_date")).distinct())
    versions = (history.where(F.col("payer_id").isNotNull())
                .select("patient_id", "effective_from", "effective_to", F.col("payer_id").alias("covering")).distinct())
    cover = (point_in_time_join(visits, versions, "patient_id", "visit_date", hot_key_rows=hot_key_rows, salt_by=["encounter_id"])
             .groupBy("encounter_id").agg(F.sort_array(F.collect_set("covering")).alias("covered_payer_ids")))
    is_covered = F.coalesce(F.array_contains("covered_payer_ids", F.col("payer_id")), F.lit(False))
    return claims.join(cover, "encounter_id").where(~is_covered).select(*claims.columns, "covered_payer_ids").distinct()


# SQL text of the work list (second-engine restatement used by the tests).
CLAIMS_BILLED_TO_WRONG_PAYER_SQL = """
WITH cover AS (
    SELECT e.encounter_id, list(DISTINCT h.payer_id ORDER BY h.payer_id) AS covered_payer_ids
    FROM encounters e JOIN patient_profile_history h ON h.patient_id = e.patient_id
         AND h.effective_from <= CAST(e.start_ts AS DATE)
         AND (h.effective_to IS NULL OR CAST(e.start_ts AS DATE) < h.effective_to)
    WHERE h.payer_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT c.*, v.covered_payer_ids FROM claims c JOIN cover v ON c.encounter_id = v.encounter_id
WHERE c.payer_id IS NULL OR NOT list_contains(v.covered_payer_ids, c.payer_id)"""
