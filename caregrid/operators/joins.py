"""Join helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.session import run_folder
from caregrid.sources.tables import write_table


def is_small(df: DataFrame, max_rows: int = 100_000) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check is cheap for the small
    reference tables it is meant for.  The answer is remembered on the
    DataFrame object, so a dimension reused by several joins is checked once.
    """
    memo = getattr(df, "_caregrid_small", None)
    if memo is None or memo[0] != max_rows:
        memo = (max_rows, df.limit(max_rows + 1).count() <= max_rows)
        try:
            df._caregrid_small = memo
        except AttributeError:
            pass
    return memo[1]


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, checked: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    ``checked`` may name the frame ``df`` was projected from, so the size
    check is shared.  A larger side is returned unmarked and the planner
    falls back to a shuffled join.
    """
    if is_small(checked if checked is not None else df, max_rows):
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Every key carrying at least ``min_rows`` rows, with its number of salt
    buckets ``_n`` (about ``min_rows`` rows per bucket).

    The per-key count is partially aggregated before the shuffle, so even a
    key holding a third of the table costs one small partial row per task.
    The list is written to the shared folder once, so checking its size and
    joining it do not count the keys again.
    """
    found = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= min_rows)
             .select(key, F.lit(True).alias("_hot"), F.ceil(F.col("count") / F.lit(min_rows)).cast("int").alias("_n")))
    return write_table(found, run_folder(df.sparkSession, "hot_keys"))


def salt_columns(facts: DataFrame, dims: DataFrame, key: str, hot: DataFrame | None,
                 salts: int | None = None, salt_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Spread hot keys over salt buckets for a skew-proof equi-join.

    Fact rows of a hot key get a deterministic salt from a hash of the
    ``salt_by`` columns (their first column unless given), which should differ
    between the rows of a key; the matching dimension rows are replicated once
    per bucket.  Only those columns are read for the salt, so the scan stays
    narrow.  The bucket count is the key's own ``_n`` (or ``salts`` when
    given), so a bigger key is split into more tasks.  Cold keys keep salt 0 on
    both sides.  The list of hot keys is broadcast only if it is small.
    """
    if hot is None or (salts is not None and salts <= 1):
        return facts.withColumn("_salt", F.lit(0)), dims.withColumn("_salt", F.lit(0))
    n = F.lit(salts) if salts is not None else F.col("_n")
    hb = broadcast_if_small(hot)
    row_hash = F.xxhash64(*(salt_by or facts.columns[:1]))
    f = (facts.join(hb, key, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, n.cast("long"))).otherwise(F.lit(0)))
         .drop("_hot", "_n"))
    d = (dims.join(hb, key, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), n - 1))
                                         .otherwise(F.array(F.lit(0)))))
         .drop("_hot", "_n"))
    return f, d


def spread_null_key(df: DataFrame, key: str, salt_by: list[str] | None = None) -> F.Column:
    """Join key for the probe side of a left join: the key itself, or for a null
    key a synthetic value that can match nothing.

    A shuffled join hashes every null-key row to the same partition; the
    synthetic values (a control-character prefix no identifier carries, plus a
    hash of the ``salt_by`` columns) spread those rows without a second pass
    over the input.
    """
    row_hash = F.xxhash64(*(salt_by or df.columns[:1]))
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\u0001null-"), row_hash.cast("string")))


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                hot_key_rows: int | None = None, salts: int | None = None,
                hot: DataFrame | None = None, salt_by: list[str] | None = None) -> DataFrame:
    """Equi-join facts to a table with (at most) one row per key, skew-proof.

    With ``hot_key_rows`` (or a precomputed ``hot`` key list), facts of keys
    carrying that many rows are spread over buckets of about that size (or
    ``salts`` buckets when given) and their lookup rows replicated, so a key
    holding a third of the facts does not land in one task.
    """
    if hot is None and hot_key_rows:
        hot = hot_keys(facts, key, hot_key_rows)

    f, d = salt_columns(facts, lookup, key, hot, salts, salt_by)
    if how != "left":
        return f.join(d, [key, "_salt"], how).drop("_salt")
    f = f.withColumn("_jk", spread_null_key(facts, key, salt_by))
    d = d.withColumnRenamed(key, "_lk").withColumnRenamed("_salt", "_lsalt")
    return (f.join(d, (F.col("_jk") == F.col("_lk")) & (F.col("_salt") == F.col("_lsalt")), "left")
            .drop("_jk", "_lk", "_salt", "_lsalt"))
