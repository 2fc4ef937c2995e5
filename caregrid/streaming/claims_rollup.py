"""Per-encounter claim roll-up maintained continuously from a claim stream.

The aggregates are those of the batch roll-up (binary string maxima, sums of
non-null amounts, row counts), kept in Spark's state store per encounter id;
each micro-batch emits the updated encounters.  Maxima, sums and counts do not
depend on arrival order or batch boundaries, so the final state equals the
batch roll-up over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caregrid.entities import SCHEMAS
from caregrid.plans.facts import ROLLUP_COLUMNS, claim_rollup_aggregates
from caregrid.streaming.sink import compact, idempotent_batch_writer, latest_rows


def claims_rollup_stream(claims_stream: DataFrame) -> DataFrame:
    return claims_stream.groupBy("encounter_id").agg(*claim_rollup_aggregates()).select(*ROLLUP_COLUMNS)


def start_claims_rollup(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                        max_files_per_trigger: int | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Start the roll-up over files arriving in ``source_dir``; resume from ``checkpoint_dir``."""
    reader = spark.readStream.schema(SCHEMAS["claims"]).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (claims_rollup_stream(reader.load(source_dir)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(idempotent_batch_writer(output_dir)).start())


ROLLUP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("encounter_id", T.StringType()), ("patient_id", T.StringType()), ("payer_id", T.StringType()),
    ("billed_amount", T.DecimalType(18, 2)), ("allowed_amount", T.DecimalType(18, 2)),
    ("reimbursement_amount", T.DecimalType(18, 2)), ("claim_status", T.StringType()),
    ("source_claim_count", T.LongType())]])


def current_claims_rollup(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_rows(spark, output_dir, ["encounter_id"], ROLLUP_COLUMNS[1:], ROLLUP_SCHEMA)


def compact_claims_rollup(spark: SparkSession, output_dir: str) -> str | None:
    """Fold the emitted roll-up batches into one base so readers scan a bounded set."""
    return compact(spark, output_dir, ["encounter_id"], ROLLUP_COLUMNS[1:])
