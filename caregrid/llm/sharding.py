"""Cut a table into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.operators.joins import broadcast_if_small
from caregrid.session import run_folder
from caregrid.sources.tables import write_table

ADDRESS_BITS = 128


def row_bytes(df: DataFrame) -> Column:
    """Size of a row: the bytes of its texts plus 8 for every other column."""
    return sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) if t == "string" else F.lit(8)
                for c, t in df.dtypes), F.lit(0)).cast("long")


def directory(rows: DataFrame, max_bytes: int, spare_bits: int = 3) -> DataFrame:
    """The directory ``(cell, shard)`` of rows given as ``(address, n_bytes)``.

    A shard is the shortest address prefix whose rows fit ``max_bytes``: a
    bucket is split on one more bit only while it is too large.  The first pass
    adds up the sizes of all prefixes up to ``spare_bits`` more bits than an even
    spread needs; only buckets that still do not fit go to another pass.  A
    ``cell`` is the prefix at the end of the pass that found its shard, so one
    join per pass places the rows.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = (total // max_bytes).bit_length() + spare_bits
    found, depth, open_rows = None, 0, rows
    while open_rows is not None:
        top = min(ADDRESS_BITS, depth + step)
        cells = (open_rows.groupBy(F.substring("address", 1, top).alias("cell"))
                 .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")))
        levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(top))).alias("bits")).withColumn(
            "prefix", F.expr("substring(cell, 1, bits)"))
        fits = (levels.groupBy("prefix").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n"))
                .where((F.col("n_bytes") <= max_bytes) | (F.col("n") == 1) | (F.length("prefix") == ADDRESS_BITS))
                .select("prefix"))
        placed = levels.join(fits, "prefix").groupBy("cell").agg(F.min("prefix").alias("shard"))
        placed = write_table(placed, f"{run_folder(rows.sparkSession, 'directory')}")
        found = placed if found is None else found.union(placed)
        left = open_rows.join(placed, F.substring("address", 1, top) == F.col("cell"), "left_anti")
        open_rows, depth = (None if top == ADDRESS_BITS or left.isEmpty() else left), top
    return found


def shard(df: DataFrame, keys: list[str], max_bytes: int = 1 << 26) -> DataFrame:
    """Add ``shard`` (``s`` and the address prefix in bits) and ``shard_row_bytes`` to every row.

    Rows are addressed by the hash of ``keys``; the shards of a table are
    balanced whatever its keys look like and each holds at most ``max_bytes``
    (see :func:`row_bytes`).  A single row above the limit has a shard of its
    own.  A small table is one shard, named by the empty prefix, and an empty
    table has none.  Rows with equal keys, nulls included, are told apart by
    further address bits from a row number, for which the table is first
    written to the shared folder.  Columns of the input that bear the names of
    the two results are replaced; all others are kept, whatever their names.
    """
    names = [c for c in df.columns if c not in ("shard", "shard_row_bytes")]
    kept = df.select(*[F.col(f"`{c}`") for c in names])
    bits = lambda h: F.lpad(F.bin(h), 64, "0")
    stored = write_table(
        kept.select(F.struct("*").alias("row"), row_bytes(kept).alias("shard_row_bytes"), F.xxhash64(*keys).alias("hash"),
                    F.monotonically_increasing_id().alias("number")), run_folder(df.sparkSession, "sharding"))
    address = F.concat(bits(F.col("hash")), bits(F.xxhash64("number")))
    cells = directory(stored.select(address.alias("address"), F.col("shard_row_bytes").alias("n_bytes")), max_bytes)
    depths = [r[0] for r in cells.select(F.length("cell")).distinct().collect()]
    out = None
    for depth in sorted(depths):
        part = broadcast_if_small(cells.where(F.length("cell") == depth))
        rows = stored.join(part, F.substring(address, 1, depth) == F.col("cell"))
        rows = rows.select("row.*", F.concat(F.lit("s"), "shard").alias("shard"), "shard_row_bytes")
        out = rows if out is None else out.union(rows)
    return kept.withColumn("shard", F.lit("")).withColumn("shard_row_bytes", F.lit(0).cast("long")) if out is None else out


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write every shard to a folder ``shard=<name>`` of its own at a new path and return the table read back.

    One task writes a whole shard, which its byte limit keeps small.
    """
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
