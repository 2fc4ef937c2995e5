"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the natural key.

    Composite parts are joined with a vertical bar and dates are rendered as
    yyyy-MM-dd.  ``concat`` (not ``concat_ws``) is used on purpose so that a
    null part yields a null key instead of being skipped.
    """
    cols = []
    for i, p in enumerate(parts):
        c = F.col(p) if isinstance(p, str) else p
        if i:
            cols.append(F.lit("|"))
        cols.append(c.cast(T.StringType()))
    return F.md5(F.concat(*cols) if len(cols) > 1 else cols[0])


def pack_keys(df: DataFrame) -> DataFrame:
    """Hold the hashed keys (text columns named ``*_key``) in 16 bytes instead of 32 characters.

    Hashes do not compress, so they make up most of a fact row where rows are
    shuffled.  :func:`unpacked_key` gives the key back.
    """
    return df.withColumns({f.name: F.unhex(f.name) for f in df.schema if _is_key(f)})


def unpack_keys(df: DataFrame, like: DataFrame) -> DataFrame:
    """Undo :func:`pack_keys` for the keys of ``like``."""
    return df.withColumns({f.name: unpacked_key(f.name) for f in like.schema if _is_key(f)})


def unpacked_key(key: Column | str) -> Column:
    return F.lower(F.hex(key))


def _is_key(field: T.StructField) -> bool:
    return field.name.endswith("_key") and isinstance(field.dataType, T.StringType)
