"""Analyses over the facts on a few rows whose results are worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests import oracle
from tripstar.jobs.common import trip_star
from tripstar.operators import analysis
from tripstar.operators.loader import LENIENT


def at(day, hour=0, minute=0):
    return datetime(2020, 1, day, hour, minute)


def test_trips_under_way_across_midnight(spark):
    calendar = spark.range(1, 2881).select(
        F.col("id").alias("tiempo_id"), F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, id - 1)").alias("fecha_completa")
    )
    # One trip over midnight, one twice, one that ends where it starts, one that ends before it starts.
    facts = spark.createDataFrame(
        [(1439, 1443, 2), (1441, 1442, 1), (1441, 1442, 1), (5, 5, 9), (9, 3, 9)], "tiempo_recogida_id long, tiempo_destino_id long, pasajeros_cantidad int"
    )
    rows = {r[0]: tuple(r)[1:] for r in analysis.trips_under_way(facts, calendar).collect()}
    busy = {k: v for k, v in rows.items() if v != (0, 0)}
    assert len(rows) == 2880
    assert busy == {at(1, 23, 58): (1, 2), at(1, 23, 59): (1, 2), at(2, 0, 0): (3, 4), at(2, 0, 1): (1, 2)}
    assert {tuple(r)[1:] for r in analysis.trips_under_way(facts.limit(0), calendar).collect()} == {(0, 0)}


def test_zone_history_and_its_trips(spark):
    zones = spark.createDataFrame([(1, "A", "X", None)], "location_id int, zona string, distrito string, servicio_zona string")
    updates = spark.createDataFrame(
        [
            (1, 1, "X", "A", None, at(2)),  # changes nothing
            (2, 1, "X", "lost", None, at(3)),
            (3, 1, "X", "AIRPORT", None, at(3)),  # same time, later entry
            (4, 1, None, "AIRPORT", None, at(5)),
            (5, 2, "Y", "B", "s", at(4)),  # a new zone
            (6, None, "Y", "B", "s", at(4)),
            (7, 1, "Y", "B", "s", None),
        ],
        "update_id long, LocationID int, Borough string, Zone string, service_zone string, updated_at timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [(1, at(1), Decimal(5)), (1, at(3), Decimal(7)), (1, at(4, 23), Decimal(-2)), (1, at(5), Decimal(1)), (2, at(9), Decimal(3))],
        "pickup_location_id int, tpep_pickup_datetime timestamp_ntz, monto_total_usd decimal(8,2)",
    )
    found = analysis.trips_by_zone_version(facts, analysis.zone_versions(zones, updates)).orderBy("location_id", "version")
    assert [tuple(r) for r in found.collect()] == [
        (1, 1, None, at(3), "A", "X", None, False, 1, Decimal(5)),
        (1, 2, at(3), at(5), "AIRPORT", "X", None, True, 2, Decimal(5)),
        (1, 3, at(5), None, "AIRPORT", None, None, True, 1, Decimal(1)),
        (2, 1, at(4), None, "B", "Y", "s", False, 1, Decimal(3)),
    ]


def test_cube_keeps_zones_without_borough_apart(spark):
    zones = spark.createDataFrame([(1, None), (2, "X")], "location_id int, distrito string")
    facts = spark.createDataFrame(
        [(at(1), 1, 1, 1, 1, Decimal(5), Decimal(1)), (at(1), 2, 1, 1, 1, Decimal(-3), Decimal(0))],
        "tpep_pickup_datetime timestamp_ntz, pickup_location_id int, vendor_id int, payment_type int, rate_code_id int, monto_total_usd decimal(8,2), propina_usd decimal(8,2)",
    )
    rows = analysis.trip_cube(facts, zones).collect()
    assert len(rows) == 16 * 3 and len({tuple(r)[:6] for r in rows}) == 48
    top = {(r["distrito"], r["todos_distritos"]): (r["viajes"], r["ingreso"]) for r in rows if r["anio_mes"] is None and r["vendor_id"] is r["payment_type"] is r["rate_code_id"] is None}
    assert top == {(None, True): (2, Decimal(2)), (None, False): (1, Decimal(5)), ("X", False): (1, Decimal(-3))}


def test_expected_fares(spark):
    """On staged trips the error is far below that of the rate's median, and the judged amounts have no influence."""
    facts = trip_star(spark, oracle.data_dir("sf0.001"), LENIENT).timed_facts
    first = date(2019, 6, 1)
    fares = {r["stage_id"]: r for r in analysis.expected_fares(facts, first).collect()}
    assert len(fares) == facts.where("tpep_pickup_datetime >= '2019-06-01'").count()
    usual = facts.where("tpep_pickup_datetime < '2019-06-01'").groupBy("rate_code_id").agg(F.median("tarifa_base_usd").alias("usual"))
    plain = facts.where("tpep_pickup_datetime >= '2019-06-01'").join(usual, "rate_code_id").agg(F.median(F.abs(F.col("tarifa_base_usd") - F.col("usual")))).first()[0]
    error = sorted(abs(r["desviacion"]) for r in fares.values())[len(fares) // 2]
    assert error <= 0.2 * plain
    changed = facts.withColumn("tarifa_base_usd", F.when(F.col("tpep_pickup_datetime") >= "2019-06-01", 1).otherwise(F.col("tarifa_base_usd")).cast("decimal(8,2)"))
    assert {r["stage_id"]: r["tarifa_esperada"] for r in analysis.expected_fares(changed, first).collect()} == {k: r["tarifa_esperada"] for k, r in fares.items()}
    nothing_before = analysis.expected_fares(facts, date(2018, 1, 1))
    assert nothing_before.where("tarifa_esperada != 0").count() == 0 and nothing_before.count() == facts.count()
