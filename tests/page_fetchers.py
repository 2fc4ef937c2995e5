"""Paged sources for the reader tests, served from an in-memory list built by the test."""

from __future__ import annotations

import json


def list_pages(options):
    """Pages over a JSON list given in the options; optionally lies about its total."""
    records = json.loads(options["records_json"])
    lie = int(options.get("total_lie", 0))

    def fetch(source, entity, offset, limit):
        chunk = records[offset:offset + limit]
        end = offset + len(chunk)
        return {"records": chunk, "offset": offset, "limit": limit, "total": len(records) + lie,
                "next_offset": end if end < len(records) else None}
    return fetch


_TABLES = {}


def table_folder_pages(options):
    """Pages over the Parquet tables of a folder, in stored row order."""
    import datetime as dt
    import decimal

    import pyarrow.parquet as pq
    folder = options["tables_dir"]

    def value(v):
        if isinstance(v, (dt.date, dt.datetime)):
            return v.isoformat()
        if isinstance(v, decimal.Decimal):
            return float(v)
        return v

    def fetch(source, entity, offset, limit):
        path = f"{folder}/{entity}.parquet"
        if path not in _TABLES:
            _TABLES[path] = pq.read_table(path)
        t = _TABLES[path]
        chunk = [{k: value(v) for k, v in r.items()} for r in t.slice(offset, limit).to_pylist()]
        end = offset + len(chunk)
        return {"records": chunk, "offset": offset, "limit": limit, "total": t.num_rows,
                "next_offset": end if end < t.num_rows else None}
    return fetch
