"""Warehouses that are kept current: streams, retries, summaries and reloads."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tripstar.jobs.common import build_star
from tripstar.operators.calendar_dim import build_time_dimension, mark_holidays
from tripstar.operators.forecast import zone_hour_forecast
from tripstar.operators.loader import LENIENT
from tripstar.operators.reports import holiday_demand
from tripstar.plans import loading
from tripstar.plans.warehouse import Warehouse
from tripstar.schemas import FACT_VIEW_COLUMNS
from tripstar.sources import tables

AT = datetime(2019, 7, 1)
ORIGIN = datetime(2019, 1, 1)
COLUMNS = ["archivo_origen", *[c for c in FACT_VIEW_COLUMNS if c != "stage_id"]]


def same_rows(a, b):
    a, b = (x.select(COLUMNS) for x in (a, b))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def empty_star(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tripstar-wh-"))
    wh.publish("dim_ubicacion", loading.dims.load_zone_dimension(None, tables.zone_lookup(spark, folder), None, AT))
    loading.build_code_dimensions(wh, tables.code_members(spark, folder), AT)
    loading.seed_lenient_members(wh, AT)
    return wh


def test_late_calendar_gives_time_rejects_another_try(spark):
    folder = oracle.data_dir("sf0.001")
    stage = tables.trip_stage(spark, folder).where("procesado = false")
    wh = empty_star(spark, folder)
    files = sorted(r[0] for r in stage.select("archivo_origen").distinct().collect())
    for name in [files[0], files[-1], *files[1:-1]]:
        wh.replace_stage_files(stage.where(F.col("archivo_origen") == name))
        wh.restaged([name], AT)
        loading.keep_current(wh, [name], LENIENT, ORIGIN, AT)
    star = build_star(spark, stage, tables.zone_lookup(spark, folder), tables.code_members(spark, folder), LENIENT)
    assert same_rows(wh.results().where("reason is null"), star.outcomes.where("reason is null"))
    assert wh.rejects().exceptAll(star.outcomes.where("reason is not null").select("stage_id", "reason")).count() == 0


def test_holidays_by_hand(spark):
    # Made-up holiday list: a revised name, a withdrawn one, one outside the calendar.
    listed = [(1, date(2019, 1, 1), "Old", datetime(2018, 1, 1)), (2, date(2019, 1, 1), " New ", datetime(2018, 2, 1)),
              (3, date(2019, 1, 9), "Gone", datetime(2018, 1, 1)), (4, date(2019, 1, 9), None, datetime(2018, 1, 2)), (5, date(2020, 1, 1), "Far", datetime(2018, 1, 1))]
    holidays = spark.createDataFrame(listed, "holiday_id long, fecha date, nombre string, listed_at timestamp_ntz")
    calendar = build_time_dimension(spark, date(2019, 1, 1), date(2019, 1, 16), AT)
    later = datetime(2019, 9, 1)
    once = mark_holidays(calendar, holidays, later)
    marked = once.where("es_feriado").groupBy("dia", "nombre_feriado").agg(F.count("*"), F.max("actualizacion_fecha")).orderBy("dia").collect()
    assert [tuple(r) for r in marked] == [(1, " New ", 1440, later), (9, None, 1440, later)]
    assert once.where(~F.col("es_feriado") & (F.col("actualizacion_fecha") != F.lit(AT).cast("timestamp_ntz"))).count() == 0
    twice = mark_holidays(once, holidays, datetime(2020, 1, 1))
    assert twice.exceptAll(once).count() == 0 and twice.count() == calendar.count()
    # Trips by day of January: three on Tuesday 1, two on 8, none on 15; Wednesday 9 has one, 2 four and 16 none.
    days = [1, 1, 1, 8, 8, 9, 2, 2, 2, 2]
    facts = spark.createDataFrame([((d - 1) * 1440 + 61,) for d in days], "tiempo_recogida_id long")
    found = holiday_demand(facts, once).orderBy("fecha").collect()
    assert [tuple(r) for r in found] == [(date(2019, 1, 1), " New ", 3, 1.0, 3.0), (date(2019, 1, 9), None, 1, 2.0, 0.5)]


def test_forecast_learns_from_earlier_trips_alone(spark):
    calendar = build_time_dimension(spark, date(2019, 1, 7), date(2019, 3, 10), AT)
    # Made-up trips: zone 1 has ten every Monday at 8 and none else; zone 2 only in the month ahead.
    mondays = [d * 1440 + 8 * 60 + 1 for d in range(0, 63, 7)]
    trips = [(1, k) for k in mondays for _ in range(10)] + [(2, 60 * 1440 + 1)]
    facts = spark.createDataFrame(trips, "pickup_location_id int, tiempo_recogida_id long")
    ahead = (date(2019, 3, 4), date(2019, 3, 10))
    rows = zone_hour_forecast(facts, calendar, *ahead).collect()
    assert len(rows) == 7 * 24 and {r["location_id"] for r in rows} == {1}
    busy = [r for r in rows if r["viajes"]]
    assert [(r["hora_inicio"], r["viajes"]) for r in busy] == [(datetime(2019, 3, 4, 8), 10)]
    assert busy[0]["pronostico"] > 8 and all(0 <= r["pronostico"] < 1 for r in rows if r not in busy)
    without = zone_hour_forecast(facts.where(f"tiempo_recogida_id <= {56 * 1440}"), calendar, *ahead)
    assert {(r["hora_inicio"], r["pronostico"]) for r in without.collect()} == {(r["hora_inicio"], r["pronostico"]) for r in rows}
