"""Type-2 history maintenance: merge a change feed into versioned history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def apply_changes(history: DataFrame, changes: DataFrame, key: str, attrs: list[str],
                  valid_from: str = "effective_from", valid_to: str = "effective_to",
                  change_day: str = "change_day", change_order: list[Column] | None = None,
                  history_order: list[Column] | None = None) -> DataFrame:
    """Rebuild gap-free, non-overlapping versions from history plus changes.

    Every distinct history row is an event on its ``valid_from`` day and every
    change an event on ``change_day``.  On one day the last event wins (history
    before changes, then ``history_order`` -- ascending ``(column, nulls_last)``
    pairs -- or ``change_order``, ascending); an event whose
    attributes equal the previous kept one (null-safe) is a no-op and dropped.
    Each remaining event opens a version that runs until the next one; the
    last is current.  Late and future-dated changes simply land on their day,
    so a late change splits the version it falls into.

    All work is windowed per key, so one key's versions are ordered inside one
    task; the cost per key is its number of versions and changes, not facts.
    Re-applying the same changes to the result changes nothing.
    """
    change_order = change_order or []
    history_order = history_order or []
    h = history.select(key, *attrs, valid_from, valid_to).distinct()
    h_events = h.select(key, *attrs, F.col(valid_from).alias("_day"), F.lit(0).alias("_src"),
                        *[c.alias(f"_h{i}") for i, (c, _) in enumerate(history_order)],
                        *[F.lit(None).alias(f"_c{i}") for i in range(len(change_order))])
    c_events = changes.select(key, *attrs, F.col(change_day).alias("_day"), F.lit(1).alias("_src"),
                              *[F.lit(None).alias(f"_h{i}") for i in range(len(history_order))],
                              *[c.alias(f"_c{i}") for i, c in enumerate(change_order)])
    events = h_events.unionByName(c_events, allowMissingColumns=False)
    # Last event of each day: reverse of the ascending tie-break order.
    desc = [F.col("_src").desc()]
    for i, (_, last) in enumerate(history_order):
        h_col = F.col(f"_h{i}")
        desc.append(h_col.desc_nulls_first() if last else h_col.desc_nulls_last())
    for i in range(len(change_order)):
        desc.append(F.col(f"_c{i}").desc_nulls_last())
    per_day = Window.partitionBy(key, "_day").orderBy(*desc)
    last_of_day = (events.withColumn("_rn", F.row_number().over(per_day)).where(F.col("_rn") == 1)
                   .select(key, *attrs, "_day"))
    by_day = Window.partitionBy(key).orderBy("_day")
    unchanged = F.lit(True)
    for a in attrs:
        unchanged = unchanged & _same(F.col(a), F.lag(a).over(by_day))
    first = F.lag("_day").over(by_day).isNull()
    kept = last_of_day.withColumn("_noop", ~first & unchanged).where(~F.col("_noop"))
    return kept.select(
        key, *attrs, F.col("_day").alias(valid_from),
        F.lead("_day").over(by_day).alias(valid_to),
    ).withColumn("is_current", F.col(valid_to).isNull())
