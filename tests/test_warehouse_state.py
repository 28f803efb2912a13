"""Stored warehouse behaviour: reruns, batches, restarts, resets and reloads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tripstar.jobs.common import loaded_warehouse, new_warehouse
from tripstar.operators.loader import LENIENT, STRICT
from tripstar.plans import loading
from tripstar.plans.warehouse import LoadInterrupted
from tripstar.sources import tables

AT = datetime(2019, 7, 1)


def folder():
    return oracle.data_dir("sf0.01")


def _ids(df):
    return sorted(r[0] for r in df.select("stage_id").collect())


def _fresh(spark, purpose):
    wh = new_warehouse(spark, purpose)
    wh.attach("stage", f"{folder()}/trip_records.parquet")
    loading.build_star(wh, tables.zone_lookup(spark, folder()), tables.code_members(spark, folder()), AT)
    return wh


def test_rerun_adds_nothing(spark):
    wh = loaded_warehouse(spark, folder(), STRICT, "rerun")
    facts, rejects = _ids(wh.facts()), _ids(wh.rejects())
    loading.load_pending(wh, STRICT, AT)
    assert _ids(wh.facts()) == facts and _ids(wh.rejects()) == rejects
    assert wh.pending(F.lit(True)).where("procesado = false").join(wh.results(), "stage_id", "left_semi").count() == 0


def test_batches_equal_one_load_and_restart(spark):
    one = loaded_warehouse(spark, folder(), STRICT, "one")
    small = _fresh(spark, "small-batches")
    batches = loading.drain(small, STRICT, 7_000, AT)
    assert len(batches) > 1
    assert _ids(small.facts()) == _ids(one.facts()) and _ids(small.rejects()) == _ids(one.rejects())
    stopped = _fresh(spark, "stopped")
    with pytest.raises(LoadInterrupted):
        loading.drain(stopped, STRICT, 7_000, AT, stop_before_commit_of=2)
    assert stopped.last_committed_batch() == 1
    loading.drain(stopped, STRICT, 7_000, AT)
    assert stopped.facts().count() == one.facts().count()
    assert _ids(stopped.facts()) == _ids(one.facts())


def test_outcomes_partition_the_stage(spark):
    stage = tables.trip_stage(spark, folder())
    for rules in (STRICT, LENIENT):
        wh = loaded_warehouse(spark, folder(), rules, f"partition-{rules.name}")
        view = wh.stage_view()
        loaded, rejected = wh.facts().count(), wh.rejects().count()
        before = stage.where(F.coalesce(F.col("procesado"), F.lit(True))).count()
        pending = view.where(~F.col("procesado")).count()
        assert loaded + rejected + before + pending == stage.count()
        assert loaded > 0
