"""Temporal operators: point-in-time joins against validity intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.operators.joins import broadcast_if_small, hot_keys, salt_columns, spread_null_key
from caregrid.session import run_folder
from caregrid.sources.tables import write_table

OPEN_END = dt.date(9999, 12, 31)


def valid_on(day: F.Column, valid_from: F.Column, valid_to: F.Column) -> F.Column:
    """``valid_from <= day < coalesce(valid_to, 9999-12-31)``: half-open validity."""
    return (valid_from <= day) & (day < F.coalesce(valid_to, F.lit(OPEN_END)))


def long_histories(versions: DataFrame, key: str, valid_from: str, valid_to: str, min_versions: int) -> DataFrame:
    """Keys with at least ``min_versions`` versions, and how their time is cut into periods.

    A key gets ``_n`` periods of ``_days`` days, the first starting on
    ``_first``: about one per version, or fewer and longer ones where versions
    overlap so much that they would reach into more than four on average.
    """
    span = F.datediff(F.max(valid_from), F.min(valid_from)) + 1
    still_open = F.count_if(F.col(valid_to).isNull() & F.col(valid_from).isNotNull())
    covered = F.coalesce(F.sum(F.greatest(F.datediff(valid_to, valid_from), F.lit(0))), F.lit(0)) + still_open * span
    days = F.ceil(F.greatest(span, covered / 4) / F.count(valid_from)).cast("int")
    found = (versions.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(valid_from).alias("versions"), F.min(valid_from).alias("_first"), span.alias("span"), days.alias("_days"))
             .where(F.col("versions") >= min_versions)
             .select(key, "_first", "_days", F.ceil(F.col("span") / F.col("_days")).alias("_n")))
    return write_table(found, run_folder(versions.sparkSession, "long_histories"))


def add_periods(facts: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str, valid_to: str,
                long: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the periods of long histories in ``_period``.

    A fact lies in one period; a version is repeated in each one that it
    reaches into.  Days before the first period count to it, days after the
    last one to that.  Keys with short histories keep period 0 on both sides.
    """
    def period(d: F.Column) -> F.Column:
        at = F.floor(F.datediff(d, F.col("_first")) / F.col("_days"))
        return F.greatest(F.lit(0), F.least(at, F.col("_n") - 1)).cast("int")

    lookup = broadcast_if_small(long)
    f = (facts.join(lookup, key, "left")
         .withColumn("_period", F.when(F.col("_n").isNull() | F.col(day).isNull(), 0).otherwise(period(F.col(day)))))
    last_day = F.date_sub(F.coalesce(F.col(valid_to), F.lit(OPEN_END)), 1)
    reached = (F.when(F.col("_n").isNull(), F.array(F.lit(0)))
               .when(F.col(valid_from) <= last_day, F.sequence(period(F.col(valid_from)), period(last_day))))
    v = versions.join(lookup, key, "left").withColumn("_period", F.explode(reached))  # a version valid on no day goes
    return f.drop("_n", "_first", "_days"), v.drop("_n", "_first", "_days")


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, day: str,
                       valid_from: str = "effective_from", valid_to: str = "effective_to",
                       how: str = "inner", hot_key_rows: int | None = None,
                       salts: int | None = None, salt_by: list[str] | None = None,
                       long_history: int | None = None) -> DataFrame:
    """Join each fact to the version of its key that is valid on the fact's day.

    The key equality makes this a shuffled (sort-merge) join on the key with
    the interval as a residual condition, never a nested loop.  Cost per key
    is facts x versions, so when ``hot_key_rows`` is given, keys with at least
    that many facts are salted into buckets of about that many facts (or
    ``salts`` buckets when given) and their versions are replicated per
    bucket: a key holding a third of all facts is then split across many
    tasks.  In a left join, facts with a null key get a synthetic
    never-matching key, so they do not pile into one partition.  ``salt_by``
    names the columns that tell a key's facts apart (the day unless given).  Versions
    keep their own column names; the key column appears once.

    With ``long_history``, keys with at least that many versions are also
    matched by period, so a fact meets only the versions around its day and
    the cost of such a key follows its matches.
    """
    hot = hot_keys(facts, key, hot_key_rows) if hot_key_rows else None

    salt_by = salt_by or [day]
    long = long_histories(versions, key, valid_from, valid_to, long_history) if long_history else None
    by_period = long is not None and not long.isEmpty()
    if by_period:
        facts, versions = add_periods(facts, versions, key, day, valid_from, valid_to, long)
        versions = versions.withColumnRenamed("_period", "_v_period")
    f, v = salt_columns(facts, versions, key, hot, salts, salt_by)
    f = f.withColumn("_jk", spread_null_key(facts, key, salt_by) if how == "left" else F.col(key))
    v = v.withColumnRenamed(key, "_v_key").withColumnRenamed("_salt", "_v_salt")
    cond = ((f["_jk"] == v["_v_key"]) & (f["_salt"] == v["_v_salt"])
            & valid_on(f[day], v[valid_from], v[valid_to]))
    if by_period:
        cond &= f["_period"] == v["_v_period"]
    return f.join(v, cond, how).drop("_jk", "_v_key", "_v_salt", "_salt", "_period", "_v_period")


def count_matching_versions(facts: DataFrame, versions: DataFrame, key: str, day: str,
                            valid_from: str = "effective_from", valid_to: str = "effective_to",
                            group_cols: list[str] | None = None, hot_key_rows: int | None = None,
                            salts: int | None = None) -> DataFrame:
    """Number of versions valid on each fact's day (0 when none, e.g. a null key).

    Versions are first reduced to (key, from, to, multiplicity) so repeated
    version rows are counted without travelling one by one; facts are
    de-duplicated on ``group_cols`` before the (optionally salted) left as-of
    join.
    """
    group_cols = group_cols or [key, day]
    ver = (versions.where(F.col(key).isNotNull())
           .groupBy(key, valid_from, valid_to).agg(F.count(F.lit(1)).alias("_mult")))
    f = facts.select(*group_cols).distinct()
    joined = point_in_time_join(f, ver, key, day, valid_from, valid_to, how="left",
                                hot_key_rows=hot_key_rows, salts=salts)
    return (joined.groupBy(*group_cols)
            .agg(F.coalesce(F.sum("_mult"), F.lit(0)).cast("bigint").alias("matching_versions")))
