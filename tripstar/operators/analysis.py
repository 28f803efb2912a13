"""Analyses over the facts: a cube with every subtotal, trips under way, zones
as they were at pickup, and fares against what like trips cost before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.numeric import exact_sum
from tripstar.functions.text import is_airport_name
from tripstar.operators.common import maybe_broadcast, ntz
from tripstar.operators.loader import SMALLINT_DOMAIN, TINYINT_DOMAIN

_MONEY = T.DecimalType(18, 2)
# Cells in which trips count as alike, finest first: quarter miles and minutes a cell spans, and trips it needs.
FARE_CELLS = ((1, 2, 5), (2, 5, 3), (8, 15, 3))


def trip_cube(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and tips by month, pickup borough, vendor, payment and rate, with every subtotal.

    A dimension that is summed over is NULL. Some zones have no borough, so
    ``todos_distritos`` tells their group from the sum over all boroughs. The
    facts shrink to one row per combination before they are multiplied into the
    32 groupings.
    """
    month = F.substring(F.col("tpep_pickup_datetime").cast("string"), 1, 7)
    codes = [F.col(c).cast("int").alias(c) for c in ("vendor_id", "payment_type", "rate_code_id")]
    per_zone = facts.groupBy(month.alias("anio_mes"), F.col("pickup_location_id").alias("location_id"), *codes).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("monto_total_usd")).alias("total"), exact_sum(F.col("propina_usd")).alias("tips")
    )
    kept = ["anio_mes", "distrito", "vendor_id", "payment_type", "rate_code_id"]
    named = per_zone.join(maybe_broadcast(zones.select("location_id", "distrito"), SMALLINT_DOMAIN), "location_id", "left")
    cells = named.groupBy(kept).agg(*[F.sum(c).alias(c) for c in ("n", "total", "tips")])
    return cells.cube(kept).agg(
        (F.grouping("distrito") == 1).alias("todos_distritos"),
        F.sum("n").cast("long").alias("viajes"), F.sum("total").cast(_MONEY).alias("ingreso"), F.sum("tips").cast(_MONEY).alias("propinas"),
    ).select("anio_mes", "distrito", "todos_distritos", *kept[2:], "viajes", "ingreso", "propinas")


def trips_under_way(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips and passengers on the road in every minute of the calendar.

    A trip counts from the minute of its pickup up to, not including, that of its
    drop-off. It adds to the first and takes away from the second, so a long trip
    costs no more than a short one. The changes are summed up within each day; only
    the days' totals, one row per day, pass through one task.
    """
    moving = facts.where(F.col("tiempo_recogida_id") < F.col("tiempo_destino_id"))
    passengers = F.col("pasajeros_cantidad").cast("long")
    ends = F.array(
        F.struct(F.col("tiempo_recogida_id").alias("tiempo_id"), F.lit(1).alias("v"), passengers.alias("p")),
        F.struct(F.col("tiempo_destino_id").alias("tiempo_id"), F.lit(-1).alias("v"), (-passengers).alias("p")),
    )
    changes = moving.select(F.inline(ends)).groupBy("tiempo_id").agg(F.sum("v").alias("v"), F.sum("p").alias("p"))
    minutes = calendar.select("tiempo_id", "fecha_completa", F.to_date("fecha_completa").alias("dia")).join(changes, "tiempo_id", "left")
    so_far = Window.partitionBy("dia").orderBy("tiempo_id")
    within = minutes.select("dia", "fecha_completa", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("v", "p")])
    days = minutes.groupBy("dia").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("v", "p")])
    earlier = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("dia", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in ("v", "p")])
    return within.join(carried, "dia").select(
        "fecha_completa",
        (F.col("v") + F.col("v0")).cast("long").alias("viajes_en_curso"),
        (F.col("p") + F.col("p0")).cast("long").alias("pasajeros_en_curso"),
    )


def zone_versions(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every zone with the time it holds for.

    Version 1 of a zone in ``zones`` holds from the beginning. Each update starts a
    new version unless it changes nothing; of several for one zone and time the one
    with the highest ``update_id`` counts. Updates without a zone or a time are left
    out, as they have no place in the history.
    """
    names = ["zona", "distrito", "servicio_zona"]
    changes = updates.where(F.col("LocationID").isNotNull() & F.col("updated_at").isNotNull()).select(
        F.col("LocationID").cast("int").alias("location_id"), F.col("updated_at").alias("valido_desde"), "update_id",
        F.col("Zone").alias("zona"), F.col("Borough").alias("distrito"), F.col("service_zone").alias("servicio_zona"),
    )
    newest = Window.partitionBy("location_id", "valido_desde").orderBy(F.desc("update_id"))
    changes = changes.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "update_id")
    start = zones.select("location_id", F.lit(None).cast("timestamp_ntz").alias("valido_desde"), *names)
    in_time = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("valido_desde"))
    state = F.struct(*names)
    rows = start.unionByName(changes).withColumns({"_before": F.lag(state).over(in_time), "_nth": F.row_number().over(in_time)})
    versions = rows.where((F.col("_nth") == 1) | ~F.col("_before").eqNullSafe(state))
    return versions.select(
        "location_id", F.row_number().over(in_time).alias("version"), "valido_desde",
        F.lead("valido_desde").over(in_time).alias("valido_hasta"), *names, is_airport_name(F.col("zona")).alias("es_aeropuerto"),
    )


def trips_by_zone_version(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """``versions`` with the trips and revenue of the pickups that each one held for.

    A trip meets one row per zone, which lists when that zone's versions began, so
    the join stays on the zone alone and multiplies no trips.
    """
    begun = versions.groupBy("location_id").agg(
        F.sort_array(F.collect_list("valido_desde")).alias("desde"), F.count_if(F.col("valido_desde").isNull()).alias("siempre")
    )
    dated = facts.select(F.col("pickup_location_id").alias("location_id"), "tpep_pickup_datetime", "monto_total_usd").join(
        maybe_broadcast(begun, SMALLINT_DOMAIN), "location_id"
    )
    version = F.col("siempre") + F.size(F.filter("desde", lambda since: since <= F.col("tpep_pickup_datetime")))
    sums = dated.groupBy("location_id", version.cast("int").alias("version")).agg(
        F.count(F.lit(1)).alias("viajes"), exact_sum(F.col("monto_total_usd")).alias("ingreso")
    )
    return versions.join(sums, ["location_id", "version"], "left").withColumns({
        "viajes": F.coalesce("viajes", F.lit(0)).cast("long"), "ingreso": F.coalesce("ingreso", F.lit(0)).cast(_MONEY),
    })


def _cell(miles: int, minutes: int) -> list[Column]:
    return [F.floor(F.col("_quarter_miles") / miles).alias("_far"), F.floor(F.col("_minutes") / minutes).alias("_long")]


def expected_fares(facts: DataFrame, first: date) -> DataFrame:
    """Each fare from ``first`` on against the median fare of like trips before.

    Trips are alike if they have the same rate and fall into the same cell of
    distance and duration. Where the finest cell saw too few trips, a wider one
    decides, then the rate alone, then all trips; with no earlier trips at all the
    expected fare is 0. Amounts of the judged trips have no influence. A median
    keeps refunds and typing errors from moving the expectation.

    The earlier trips are counted once by rate, distance, duration and fare. All
    medians come from these counts.
    """
    trips = facts.select(
        "stage_id", "tarifa_base_usd", "rate_code_id", (F.col("tpep_pickup_datetime") < ntz(first)).alias("_past"),
        F.floor(F.col("distancia_millas") * 4).alias("_quarter_miles"), F.col("duracion_minutos").alias("_minutes"),
    )
    fares = trips.where("_past").groupBy("rate_code_id", "_quarter_miles", "_minutes", "tarifa_base_usd").agg(F.count(F.lit(1)).alias("_n"))
    median = F.percentile(F.col("tarifa_base_usd").cast("double"), F.lit(0.5), F.col("_n"))
    judged = trips.where("not _past")
    for k, (miles, minutes, enough) in enumerate(FARE_CELLS):
        known = fares.groupBy("rate_code_id", *_cell(miles, minutes)).agg(median.alias(f"_fare{k}"), F.sum("_n").alias("_trips"))
        known = known.where(F.col("_trips") >= enough).drop("_trips")
        judged = judged.select("*", *_cell(miles, minutes)).join(known, ["rate_code_id", "_far", "_long"], "left").drop("_far", "_long")
    by_rate = fares.groupBy("rate_code_id").agg(median.alias("_by_rate"))
    expected = F.coalesce(*[f"_fare{k}" for k in range(len(FARE_CELLS))], "_by_rate", fares.agg(median).scalar(), F.lit(0.0))
    return judged.join(maybe_broadcast(by_rate, TINYINT_DOMAIN), "rate_code_id", "left").select(
        "stage_id", "tarifa_base_usd", expected.alias("tarifa_esperada")
    ).withColumn("desviacion", F.col("tarifa_base_usd").cast("double") - F.col("tarifa_esperada"))
