"""Offset/limit paged sources read in parallel with the Python Data Source API.

A paged source answers ``fetch(source, entity, offset, limit)`` with a page
``{"records": [...], "offset", "limit", "total", "next_offset"}``.  The driver
fetches the first page only to learn ``total``, splits ``[0, total)`` into
ranges of whole pages, and each executor task fetches its own pages.  Records
leave the reader as JSON text and are typed by Spark's ``from_json`` against
the entity's schema, so parsing stays in the JVM.

Every page is checked: its offset, its size (``min(limit, total - offset)``)
and its ``total`` must match the plan, and the last page must carry no next
offset.  Any mismatch or failed fetch fails the job instead of returning a
partial entity.

The fetcher is named by an import path ``"package.module:function"`` so it can
be imported on executors.  Without one, pages come from ``url_template``, the
address of a page with the fields ``{source}``, ``{entity}``, ``{offset}`` and
``{limit}`` where the service expects them.
"""

from __future__ import annotations

import importlib
import json
from typing import Callable, Iterator
from urllib import request
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from caregrid.entities import SCHEMAS

DEFAULT_PAGE_SIZE = 500
MAX_PAGE_SIZE = 2000


def pages_for_a_task(pages: int) -> int:
    """Pages that one task fetches: more for a large entity, as each task has a start and a raw file of its own."""
    return min(200, max(20, pages // 100))


def template_fetcher(url_template: str, timeout: float) -> Callable[[str, str, int, int], dict]:
    """Fetch pages from addresses made by filling in a template."""
    def page(source: str, entity: str, offset: int, limit: int) -> dict:
        address = url_template.format(source=quote(source), entity=quote(entity), offset=offset, limit=limit)
        with request.urlopen(address, timeout=timeout) as answer:
            return json.load(answer)
    return page


def resolve_fetcher(options: dict) -> Callable[[str, str, int, int], dict]:
    spec = options.get("fetcher")
    if not spec:
        return template_fetcher(options["url_template"], float(options.get("timeout", 30)))
    module, _, attr = spec.partition(":")
    factory = getattr(importlib.import_module(module), attr)
    return factory(options)


class PageRange(InputPartition):
    def __init__(self, start: int, end: int, total: int):
        self.start, self.end, self.total = start, end, total


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.source = options["source"]
        self.entity = options["entity"]
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")
        self.pages_per_task = int(options["pages_per_task"]) if "pages_per_task" in options else None

    def partitions(self):
        first = resolve_fetcher(self.options)(self.source, self.entity, 0, self.page_size)
        total = int(first["total"])
        step = self.page_size * (self.pages_per_task or pages_for_a_task(-(-total // self.page_size)))
        return [PageRange(s, min(s + step, total), total) for s in range(0, total, step)] or [PageRange(0, 0, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        fetch = resolve_fetcher(self.options)
        offset = partition.start
        while offset < partition.end:
            limit = min(self.page_size, partition.end - offset)
            page = fetch(self.source, self.entity, offset, self.page_size)
            records = page.get("records") or []
            expected = min(self.page_size, partition.total - offset)
            if int(page.get("offset", -1)) != offset or int(page.get("total", -1)) != partition.total:
                raise RuntimeError(f"{self.source}/{self.entity}: page at {offset} changed offset or total")
            if len(records) != expected:
                raise RuntimeError(f"{self.source}/{self.entity}: page at {offset} returned {len(records)} "
                                   f"records, expected {expected} of announced total {partition.total}")
            last = offset + expected >= partition.total
            if last and page.get("next_offset") is not None:
                raise RuntimeError(f"{self.source}/{self.entity}: more records than the announced total")
            for r in records[:limit]:
                yield (json.dumps(r),)
            offset += limit


class PagedSource(DataSource):
    """``spark.read.format("caregrid_paged")`` with options source, entity, page_size,
    pages_per_task and either url_template or fetcher."""

    @classmethod
    def name(cls) -> str:
        return "caregrid_paged"

    def schema(self):
        return StructType([StructField("record", StringType())])

    def reader(self, schema):
        return PagedReader(dict(self.options))


def read_paged_entity(spark: SparkSession, source: str, entity: str, page_size: int = DEFAULT_PAGE_SIZE,
                      **options: str) -> DataFrame:
    """One whole entity from a paged source, typed by its entity schema."""
    from caregrid.session import ship_package
    ship_package(spark)
    spark.dataSource.register(PagedSource)
    raw = (spark.read.format(PagedSource.name())
           .option("source", source).option("entity", entity).option("page_size", str(page_size))
           .options(**{k: str(v) for k, v in options.items()}).load())
    typed = raw.select(F.from_json("record", SCHEMAS[entity], {"mode": "FAILFAST"}).alias("r"))
    return typed.select("r.*")
