"""Approximate reports within their stated error, and the shape of the load plan."""

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tripstar.jobs import reports
from tripstar.jobs.common import trip_star
from tripstar.operators.loader import LENIENT, STRICT


@pytest.fixture(scope="module")
def facts(spark):
    return trip_star(spark, oracle.data_dir("sf0.01"), LENIENT).facts.cache()


def test_fare_quantiles_within_rank_error(spark, facts):
    values = {}
    for r in facts.select("rate_code_id", "monto_total_usd").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for row in reports.fare_quantiles_by_rate(spark, oracle.data_dir("sf0.01")).collect():
        data = sorted(values[row["rate_code_id"]])
        n = len(data)
        assert row["viajes"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks, (row, q)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (row, q)


def test_distinct_routes_within_five_percent(spark, facts):
    exact = {}
    stage = trip_star(spark, oracle.data_dir("sf0.01"), LENIENT)
    days = stage.calendar.where("minuto = 0").select("tiempo_id", F.to_date("fecha_completa").alias("fecha"))
    keyed = facts.join(days, facts.tiempo_recogida_id == days.tiempo_id)
    for r in keyed.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("pickup_location_id", "dropoff_location_id").alias("d")
    ).collect():
        exact[r["fecha"]] = (r["n"], r["d"])
    got = reports.distinct_routes_per_day_approx(spark, oracle.data_dir("sf0.01")).collect()
    assert len(got) == len(exact)
    for row in got:
        n, d = exact[row["fecha"]]
        assert row["viajes"] == n
        assert abs(row["rutas"] - d) <= 0.05 * d, (row, d)


def test_load_plan_broadcasts_dimensions_and_stays_in_the_jvm(spark):
    star = trip_star(spark, oracle.data_dir("sf0.01"), STRICT)
    plan = star.outcomes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 7
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "trip_records.parquet" in line]
    assert any("PushedFilters: [" in line and "IsNotNull(tpep_pickup_datetime)" in line for line in scan)
