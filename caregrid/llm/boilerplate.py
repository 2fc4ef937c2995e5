"""Remove lines that many different sites share.

A licence line or a cookie notice is not a duplicate document, but it recurs
on site after site.  What counts is on how many distinct sites a line stands,
not how often: a site may repeat its own lines at will.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.session import run_folder
from caregrid.sources.tables import write_table


#: Parts, by document, into which the copies of each line are split, so that no task gets all copies of a common one.
PARTS = 16


def line_key(line: Column) -> Column:
    """Hash of a line without surrounding white space."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v")))


def shared_lines(docs: DataFrame, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """Keys of lines that stand on at least ``min_sites`` distinct sites.

    Each line's sites are gathered in a HyperLogLog sketch, merged by
    aggregation, so a line found everywhere costs one sketch per part.  Only
    lines whose estimate is too near the threshold to be sure, four standard
    errors of the sketch, are counted exactly.  Blank lines and rows without a
    site take no part; repeated rows change nothing, and an empty table has no
    shared lines.
    """
    line = F.explode(F.transform(F.split("text", "\n"), line_key)).alias("line")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")
    lines = (docs.where(F.col("source").isNotNull()).select("source", part, line)
             .where(F.col("line") != line_key(F.lit(""))))
    in_parts = lambda keys: keys.select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    often = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites)
    often = write_table(often.select("line"), run_folder(docs.sparkSession, "boilerplate"))
    sketches = (lines.join(in_parts(often), ["line", "part"], "left_semi").groupBy("line", "part")
                .agg(F.hll_sketch_agg("source", F.lit(sketch_bits)).alias("sketch")))
    sites = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites")
    counted = write_table(sketches.groupBy("line").agg(sites), run_folder(docs.sparkSession, "boilerplate"))
    margin = max(1.0, 4 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    unsure = counted.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (lines.join(in_parts(unsure), ["line", "part"], "left_semi").select("line", "source").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return counted.where(F.col("sites") > min_sites + margin).select("line").union(exact.select("line"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """Drop every line that stands on at least ``min_sites`` sites from all texts.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the site.  Returns
    ``doc_id``, ``text`` without those lines, ``n_lines`` and ``n_removed`` for
    every row; a null text stays null and has no lines.  Rows without a site
    are cleaned too, though their lines do not count.
    """
    shared = write_table(shared_lines(docs, min_sites), run_folder(docs.sparkSession, "boilerplate"))
    row = F.xxhash64("doc_id", "text").alias("row")
    found = (docs.select(row, F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
             .join(shared, "line").groupBy("row").agg(F.collect_set("line").alias("drop")))
    lines = F.split("text", "\n")
    kept = F.when(F.col("drop").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("drop", line_key(line))))
    return (docs.select("doc_id", "text", row).join(found, "row", "left")
            .select("doc_id", "text", kept.alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("kept"))
                    .cast("long").alias("n_removed")))
