"""Counts taken while tables are written decide the same checks as a scan of the stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from builders import T, frame
from caregrid.plans import quality
from caregrid.sources.tables import write_measured

DAY = dt.date(2026, 8, 10)


def test_rows_are_counted_while_written(spark, scratch):
    metrics = {"rows": F.count(F.lit(1)), "odd": F.count_if(F.col("id") % 2 == 1)}
    stored, counts = write_measured(spark.range(0, 1_001, 1, 7).repartition(3), f"{scratch}/full", metrics)
    assert counts == {"rows": 1_001, "odd": 500} and stored.count() == 1_001
    for name, empty in (("filtered", spark.range(5).where("id > 9")), ("limited", spark.range(5).limit(0)),
                        ("built", spark.createDataFrame([], "id long"))):
        stored, counts = write_measured(empty, f"{scratch}/{name}", metrics)
        assert counts == {"rows": 0, "odd": 0} and stored.columns == ["id"]
