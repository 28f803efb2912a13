"""Loads do no more work than their rows need: few jobs per batch, no joins, sorts or wide groups in vain."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tripstar.jobs.common import new_warehouse
from tripstar.operators.loader import STRICT, eligible_rows
from tripstar.operators.quality import duplicate_stage_rows
from tripstar.plans import loading
from tripstar.plans.warehouse import OPEN_FILES, LoadInterrupted, Warehouse
from tripstar.schemas import CSV_COLUMNS
from tripstar.sources import tables

AT = datetime(2019, 7, 1)


def _plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def _ready(spark, purpose):
    folder = oracle.data_dir("sf0.001")
    wh = new_warehouse(spark, purpose)
    wh.attach("stage", f"{folder}/trip_records.parquet")
    loading.build_star(wh, tables.zone_lookup(spark, folder), tables.code_members(spark, folder), AT)
    return wh


def _jobs(spark, action):
    """Number of Spark jobs that ``action`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_a_batch_costs_two_jobs_and_has_its_exact_rows(spark):
    few, many = _ready(spark, "few"), _ready(spark, "many")
    ids = sorted(r[0] for r in eligible_rows(few.stage(), STRICT).select("stage_id").collect())
    size = len(ids) // 12
    jobs = [_jobs(spark, lambda: loading.drain(few, STRICT, len(ids), AT)), _jobs(spark, lambda: loading.drain(many, STRICT, size, AT))]
    batches = many.last_committed_batch()
    assert batches >= 12 and jobs[1] - jobs[0] <= 2 * batches + 5
    found = {r["stage_id"]: r["batch_id"] for r in many.results().select("stage_id", "batch_id").collect()}
    assert found == {stage_id: 1 + n // size for n, stage_id in enumerate(ids)}


def test_a_restarted_drain_costs_two_jobs_a_batch(spark):
    wh = _ready(spark, "stopped-early")
    ids = sorted(r[0] for r in eligible_rows(wh.stage(), STRICT).select("stage_id").collect())
    size = len(ids) // 12
    with pytest.raises(LoadInterrupted):
        loading.drain(wh, STRICT, size, AT, stop_before_commit_of=3)
    jobs = _jobs(spark, lambda: loading.drain(wh, STRICT, size, AT))
    assert jobs <= 2 * wh.last_committed_batch() + 40
    found = {r["stage_id"]: r["batch_id"] for r in wh.results().select("stage_id", "batch_id").collect()}
    assert found == {stage_id: 1 + n // size for n, stage_id in enumerate(ids)}


def test_more_batches_need_no_more_jobs(spark):
    few, many = _ready(spark, "few-jobs"), _ready(spark, "many-jobs")
    size = eligible_rows(few.stage(), STRICT).count()
    jobs = [_jobs(spark, lambda: loading.drain(wh, STRICT, n, AT)) for wh, n in ((few, size), (many, size // 40))]
    assert many.last_committed_batch() >= 40 and jobs[1] <= jobs[0] + 5


def test_an_unfinished_batch_is_hidden_and_a_reopened_warehouse_continues_it(spark):
    wh, moment = _ready(spark, "reopened"), datetime(2019, 7, 1, 12, 30, 5, 250)
    size = eligible_rows(wh.stage(), STRICT).count() // 6
    with pytest.raises(LoadInterrupted):
        loading.drain(wh, STRICT, size, moment, stop_before_commit_of=3)
    again = Warehouse(spark, wh.root)
    assert again._events == wh._events and again._events[-1].at == moment
    assert again.results().count() == 2 * size and again.next_batch_id() == 3


def test_an_arriving_file_is_loaded_without_a_join_with_earlier_results(spark):
    folder = oracle.data_dir("sf0.001")
    stage = tables.trip_stage(spark, folder)
    first, second = sorted(r[0] for r in stage.select("archivo_origen").distinct().collect())[:2]
    wh = new_warehouse(spark, "arriving")
    loading.incremental_month_load(wh, stage.where(F.col("archivo_origen") == first), tables.zone_lookup(spark, folder),
                                   tables.code_members(spark, folder), STRICT, datetime(2019, 1, 1), AT)
    rows = stage.where(F.col("archivo_origen") == second)
    wh.replace_stage_files(rows)
    pending = loading.pending_rows(wh, STRICT)
    assert "LeftAnti" not in _plan(pending)
    assert pending.count() == eligible_rows(rows, STRICT).count() > 0


def test_stage_is_written_without_a_sort_and_whole(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    wh = new_warehouse(spark, "many-files")
    with pytest.raises(KeyError), wh.unsorted_partitions():
        assert int(spark.conf.get(key)) == OPEN_FILES
        raise KeyError
    assert spark.conf.get(key) == before
    # Made up for this test: one task meets more files than it may keep open.
    names = F.concat(F.lit("file "), (F.col("stage_id") % (3 * OPEN_FILES)).cast("string"))
    rows = tables.trip_stage(spark, oracle.data_dir("sf0.001")).coalesce(1).withColumn("archivo_origen", names)
    stored = wh.write_stage(rows)
    assert stored.count() == rows.count() and stored.exceptAll(rows).count() == 0


def test_only_rows_with_a_repeated_hash_are_grouped_by_all_fields(spark):
    stage = tables.trip_stage(spark, oracle.data_dir("sf0.001")).dropDuplicates(["archivo_origen", *CSV_COLUMNS])
    # Made up for this test: copies of ten trips, with NULLs in one field.
    ten = stage.orderBy("stage_id").limit(10).withColumn("VendorID", F.lit(None).cast("tinyint"))
    copies = [ten.withColumn("stage_id", F.col("stage_id") + 10**6 * n) for n in (1, 2, 3)]
    found = duplicate_stage_rows(stage.unionByName(copies[0]).unionByName(copies[1]).unionByName(copies[2]), CSV_COLUMNS)
    assert "LeftSemi" in _plan(found)
    copied = [r for r in found.collect() if r["copies"] >= 3]
    assert len(copied) == 10
