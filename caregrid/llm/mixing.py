"""Mix sources to target weights by repeating and leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.operators.joins import broadcast_if_small
from caregrid.session import run_folder
from caregrid.sources.tables import write_table

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size in proportion.  No target exceeds ``max_repeats``
    times its source; what a full source leaves over goes to the others by
    weight.  That is a water level: sources fill up in the order of their room
    per unit of weight, and the level is set by those that never fill.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    room = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    (place % len(weights) + 1).cast("int")))
            .withColumn("room", (F.col("source_size") * max_repeats).cast("double"))
            .withColumn("fills_at", F.col("room") / F.col("weight")))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, here_on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(here_on)
    open_level = F.when(level <= F.col("fills_at"), level)
    return (room.withColumn("level", open_level)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least("room", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def chance(*keys) -> Column:
    """A repeatable uniform number from 0 to 1 for the given columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


#: One pivotal step: of two fractions, one becomes 0 or 1 and the other takes the rest of the mass, each
#: keeping its expectation.  ``open`` is the pair's survivor, ``done`` collects the settled documents.
PIVOT = """
aggregate(units, named_struct('key', cast(null as bigint), 'size', 0L, 'part', cast(0 as double),
                              'done', cast(array() as array<struct<key:bigint,extra:int>>)),
  (acc, x) -> CASE
    WHEN acc.key IS NULL THEN named_struct('key', x.key, 'size', x.size, 'part', x.part, 'done', acc.done)
    WHEN acc.part + x.part < 1 THEN
      CASE WHEN x.luck * (acc.part + x.part) < acc.part
        THEN named_struct('key', acc.key, 'size', acc.size, 'part', acc.part + x.part,
                          'done', array_append(acc.done, named_struct('key', x.key, 'extra', 0)))
        ELSE named_struct('key', x.key, 'size', x.size, 'part', acc.part + x.part,
                          'done', array_append(acc.done, named_struct('key', acc.key, 'extra', 0))) END
    ELSE
      CASE WHEN x.luck * (2 - acc.part - x.part) < 1 - x.part
        THEN named_struct('key', x.key, 'size', x.size, 'part', acc.part + x.part - 1,
                          'done', array_append(acc.done, named_struct('key', acc.key, 'extra', 1)))
        ELSE named_struct('key', acc.key, 'size', acc.size, 'part', acc.part + x.part - 1,
                          'done', array_append(acc.done, named_struct('key', x.key, 'extra', 1))) END
  END)"""


def pivotal_extras(units: DataFrame, fan_in: int = 256) -> DataFrame:
    """Round fractions to 0 or 1 so that their sum per source hardly changes.

    ``units`` has ``source``, ``key`` (distinct), ``size`` and ``part``, the
    fraction.  Documents of a source are lined up by size, largest first, in
    groups of about ``fan_in``; within a group mass moves between neighbours of
    similar size until one document with a fraction is left.  These survivors
    form the groups of the next round, a tree that ends with one per source,
    which a single draw settles.  Returns ``key`` and ``extra`` (0 or 1).
    """
    folder = run_folder(units.sparkSession, "mixing")
    line = Window.partitionBy("source").orderBy(F.col("size").desc())
    starts = (units.groupBy("source", "size").agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(line) - F.col("n"))
              .select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "start"))
    place = F.col("start") + F.pmod(F.xxhash64("key", F.lit(1)), F.col("n"))
    rows = (units.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .select("source", "key", "size", "part", place.alias("place")))
    settled, step, last = None, 0, False
    while not last:
        step += 1
        group = F.floor(F.col("place") / fan_in)
        item = F.struct((-F.col("size")).alias("order"), "key", "size", "part", chance("key", F.lit(step)).alias("luck"))
        folded = (rows.groupBy("source", group.alias("place"))
                  .agg(F.sort_array(F.collect_list(item)).alias("units"))
                  .select("source", "place", F.expr(PIVOT).alias("fold")))
        folded = write_table(folded, f"{folder}/{step}")
        done = folded.select(F.explode("fold.done").alias("d")).select("d.key", "d.extra")
        settled = done if settled is None else settled.union(done)
        rows = folded.select("source", "fold.key", "fold.size", "fold.part", "place")
        last = (folded.agg(F.max("place")).first()[0] or 0) == 0
    final = rows.select("key", (chance("key", F.lit(0)) < F.col("part")).cast("int").alias("extra"))
    return settled.union(final)


def mix_sources(docs: DataFrame, weights: list[float] = (1, 2, 3), max_repeats: int = 3,
                large_share: float = 0.005) -> DataFrame:
    """How often each document goes into the mix.

    Returns ``doc_id``, ``text_key``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` for every row of ``docs``.  A source's documents
    are all repeated equally often on average: whole repeats for all, and the
    remaining fraction by pivotal rounding, see :func:`pivotal_extras`.
    Documents that make up over ``large_share`` of their source, a few hundred at
    most, are settled first; the others share what those leave of the target, so one
    very long document does not push a source off its target.

    Draws depend on the documents alone, so reruns agree.  Null texts have
    size 0; a null source is a source of its own.  Rows that repeat an id and
    text share one decision.  ``text_key`` is a hash of the text that tells
    rows with the same id apart.
    """
    store = lambda df: write_table(df, run_folder(docs.sparkSession, "mixing"))
    sized = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    sources = store(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   list(weights), max_repeats))
    rated = with_source(sized, sources).withColumn("key", F.xxhash64("doc_id", "text_key", "source"))
    is_large = F.col("size") > F.col("source_size") * large_share
    large = store(rounded(rated.where(is_large).withColumn(
        "repeats", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))))
    spent = large.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("spent"),
                                        F.sum("size").alias("large_size"))
    rest = store(sources.join(
        spent.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", ((F.col("target") - F.coalesce("spent", F.lit(0)))
                   / F.nullif(F.col("source_size") - F.coalesce("large_size", F.lit(0)), F.lit(0))).alias("repeats")))
    repeats = F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), F.coalesce("repeats", F.lit(0.0))))
    small = rounded(with_source(rated.where(~is_large), rest).withColumn("repeats", repeats))
    return large.union(small)


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` decided."""
    decided = mixed.where("copies > 0").select(F.struct("doc_id", "text_key", "source").alias("row"), "copies").distinct()
    rows = docs.select(F.struct("*").alias("doc"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_key"), "source").alias("row"))
    return rows.join(decided, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of the source table, which has one row per source, nulls included."""
    return rows.join(broadcast_if_small(sources.withColumnRenamed("source", "_source")),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def rounded(rated: DataFrame) -> DataFrame:
    """Replace the fractional ``repeats`` of each document by whole ``copies``."""
    part = F.col("repeats") - F.floor("repeats")
    extras = pivotal_extras(rated.where(part > 0).select("source", "key", "size", part.alias("part")).distinct())
    copies = F.floor("repeats") + F.coalesce("extra", F.lit(0))
    return rated.join(extras, "key", "left").select(
        "doc_id", "text_key", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
