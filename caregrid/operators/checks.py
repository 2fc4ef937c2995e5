"""Check results as DataFrames.

A check result row is ``(name, status, observed, expected, severity)``.  Every
check here is one aggregate (or an anti join of pre-aggregated keys) that
returns a single row per check; suites are unions of such rows, so only the
final verdict ever reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("observed", T.DoubleType()), T.StructField("expected", T.StringType()),
    T.StructField("severity", T.StringType()),
])
REPORT_SCHEMA = "status string, failed_error_checks bigint, failed_warning_checks bigint, total_checks bigint"


def check_row(name: Column | str, observed: Column, passed: Column, expected: Column | str,
              severity: str = "error") -> list[Column]:
    """Columns of one check result; use inside ``select`` over a one-row aggregate."""
    return [
        (F.lit(name) if isinstance(name, str) else name).alias("name"),
        F.when(passed, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        observed.cast("double").alias("observed"),
        (F.lit(expected) if isinstance(expected, str) else expected).alias("expected"),
        F.lit(severity).alias("severity"),
    ]


def zero_check(df_one_row: DataFrame, name: str, observed: str, expected: str,
               severity: str = "error") -> DataFrame:
    """A check that passes when the ``observed`` column of a one-row frame is 0."""
    o = F.coalesce(F.col(observed), F.lit(0))
    return df_one_row.select(*check_row(name, o, o == 0, expected, severity))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows, null keys and distinct non-null keys of one table, in one aggregate."""
    k = F.col(key)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(k.isNull()).alias("null_keys"),
                  F.count_distinct(k).alias("distinct_keys"))


def summarize(checks: DataFrame, *more: Column) -> DataFrame:
    """Verdict of a suite: fail when any error-severity check failed; ``more`` are further named aggregates."""
    failed = F.col("status") == "fail"
    return checks.agg(
        F.count_if(failed & (F.col("severity") == "error")).cast("bigint").alias("failed_error_checks"),
        F.count_if(failed & (F.col("severity") == "warning")).cast("bigint").alias("failed_warning_checks"),
        F.count(F.lit(1)).cast("bigint").alias("total_checks"), *more,
    ).select(F.when(F.col("failed_error_checks") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
             "failed_error_checks", "failed_warning_checks", "total_checks", *(["checks"] if more else []))


def write_report(checks: DataFrame, path: str) -> DataFrame:
    """Write one JSON document with the verdict and every check; return the written summary.

    Verdict and list come from one aggregation, so the suite is computed once.
    It holds one row per check, a number bounded by the suite.
    """
    listed = F.sort_array(F.collect_list(F.struct(*CHECK_SCHEMA.fieldNames()))).alias("checks")
    summarize(checks, listed).coalesce(1).write.mode("errorifexists").json(path)
    return checks.sparkSession.read.schema(REPORT_SCHEMA).json(path)


def orphan_counts(tables, relationships) -> DataFrame:
    """Orphan rows of many child-to-parent links in one pass: (name, orphans).

    ``relationships`` holds ``(name, child, child_col, parent, parent_col)``.
    Every child table is scanned once, emitting one tagged key per link; keys
    are counted per (link, value) with partial aggregation, parents' keys are
    de-duplicated per parent table, and a single anti join on (parent, key)
    finds the orphans.  Null child keys never match, so they count as orphans.
    """
    children = {}
    for name, child, ck, parent, pk in relationships:
        children.setdefault(child, []).append((name, ck, f"{parent}.{pk}"))
    child_keys = union_all([
        tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("_rel"), F.lit(target).alias("_parent"), F.col(ck).cast("string").alias("_k"))
            for name, ck, target in links])).alias("c")).select("c.*")
        for child, links in children.items()])
    per_key = child_keys.groupBy("_rel", "_parent", "_k").agg(F.count(F.lit(1)).alias("_n"))
    parents = {f"{parent}.{pk}": (parent, pk) for _, _, _, parent, pk in relationships}
    parent_keys = union_all([
        tables[parent].select(F.lit(target).alias("_parent"), F.col(pk).cast("string").alias("_k"))
        .where(F.col("_k").isNotNull())
        for target, (parent, pk) in parents.items()]).distinct()
    orphans = (per_key.join(parent_keys, ["_parent", "_k"], "left_anti")
               .groupBy("_rel").agg(F.sum("_n").alias("orphans")))
    names = per_key.sparkSession.createDataFrame([(r[0],) for r in relationships], "_rel string")
    return (names.join(orphans, "_rel", "left")
            .select(F.col("_rel").alias("name"), F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans")))
