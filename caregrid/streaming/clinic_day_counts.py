"""Encounters per clinic, day and status from an encounter stream, exact repeats dropped.

Exact repeated rows are recognised by a SHA-256 digest of the whole row, so
the de-duplication state holds 32-byte keys instead of full rows.  No
watermark evicts that state, because back-filled rows up to two years old may
arrive in any order and must still be de-duplicated and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caregrid.entities import SCHEMAS
from caregrid.sources.lake import MICROSECONDS
from caregrid.streaming.sink import compact, idempotent_batch_writer, latest_rows

KEYS = ["clinic_id", "day", "status"]
SCHEMA = T.StructType([T.StructField("clinic_id", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("status", T.StringType()), T.StructField("encounters", T.LongType())])


def clinic_day_counts_stream(encounters_stream: DataFrame) -> DataFrame:
    cols = SCHEMAS["encounters"].fieldNames()
    row = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampNTZFormat": MICROSECONDS})
    digest = F.unhex(F.sha2(row, 256))
    distinct_rows = encounters_stream.withColumn("_digest", digest).dropDuplicates(["_digest"])
    return (distinct_rows.groupBy("clinic_id", F.col("start_ts").cast("date").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("encounters")))


def start_clinic_day_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                            max_files_per_trigger: int | None = None,
                            source_format: str = "parquet") -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["encounters"]).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (clinic_day_counts_stream(reader.load(source_dir)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(idempotent_batch_writer(output_dir)).start())


def current_clinic_day_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_rows(spark, output_dir, KEYS, ["encounters"], SCHEMA)


def compact_clinic_day_counts(spark: SparkSession, output_dir: str) -> str | None:
    """Fold the emitted count batches into one base so readers scan a bounded set."""
    return compact(spark, output_dir, KEYS, ["encounters"])
