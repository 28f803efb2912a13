"""Deliveries that are split, repeated, replaced or empty, and batches that stop half-way."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tripstar.jobs.common import new_warehouse
from tripstar.sources import tables

AT = datetime(2019, 7, 1)
TRIP = "1,2019-01-05 10:00:00,2019-01-05 10:20:00,1,2.50,1,N,161,237,1,12.00,0.50,0.50,2.00,0.00,0.30,15.30,0.00"


def test_an_empty_batch_hides_an_unfinished_one(spark):
    wh = new_warehouse(spark, "stale-rows")
    rows = spark.createDataFrame([(1, "zone")], "stage_id long, reason string")
    from tripstar.plans.warehouse import RESULT_FIELDS

    full = rows.select(*(F.col(n) if n in rows.columns else F.lit(None).cast(t).alias(n) for n, t in RESULT_FIELDS))
    wh.write_results(full, 1)
    wh.write_results(full.limit(0), 1)
    wh.commit(1, "lenient", AT)
    assert wh.results().count() == 0
