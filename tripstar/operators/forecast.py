"""A seasonal forecast of trips per pickup zone and hour."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.common import ntz

# Trust, in days, in the mean for the hour where weekdays do not differ beyond chance.
NO_PATTERN = 1e6

def _trust(profile: DataFrame) -> float:
    """How many days' worth of trust the mean for the hour gets against the one for weekday and hour.

    Counts vary by chance alone. What the means of the weekdays vary beyond that is
    real, and the more it is, the less the mean for the hour counts.
    """
    gap = F.col("en_dia") / F.col("dias") - F.col("usual")
    by_chance = F.col("usual") * (1 / F.col("dias") - 1 / F.col("todos"))
    level, spread = profile.agg(F.sum("usual"), F.sum(gap * gap - by_chance)).first()
    return NO_PATTERN if not level or spread <= level / NO_PATTERN else level / spread


def zone_hour_forecast(facts: DataFrame, calendar: DataFrame, first: date, last: date) -> DataFrame:
    """Forecast every hour from ``first`` to ``last`` for each zone with earlier trips.

    ``facts`` has time keys at the start of hours. What is learned are sums of the
    trips before ``first`` per zone, weekday and hour. The forecast is the mean for
    the weekday and hour, drawn towards the zone's mean for the hour as far as the
    weekdays' differences may be chance. Trips from ``first`` on only fill ``viajes``.

    Returns location_id, hora_inicio, viajes and pronostico, hours without trips included.
    """
    start = ntz(first)
    hours = calendar.where(F.col("minuto") == 0).select(F.col("tiempo_id").alias("tiempo_recogida_id"), "fecha_completa", "dia_semana", "hora")
    per_hour = facts.groupBy("pickup_location_id", "tiempo_recogida_id").agg(F.count(F.lit(1)).alias("n")).join(hours, "tiempo_recogida_id")
    past = per_hour.where(F.col("fecha_completa") < start)
    # At most one row per zone, weekday and hour; both sums come from these.
    cells = past.groupBy("pickup_location_id", "hora", "dia_semana").agg(F.sum("n").alias("en_dia"))
    days = {r["dia_semana"]: r["n"] for r in calendar.where((F.col("hora") == 0) & (F.col("minuto") == 0) & (F.col("fecha_completa") < start)).groupBy("dia_semana").agg(F.count(F.lit(1)).alias("n")).collect()} or {1: 1}
    weekdays = F.array(*[F.struct(F.lit(d).alias("dia_semana"), F.lit(n).alias("dias")) for d, n in sorted(days.items())])
    per_zone_hour = cells.groupBy("pickup_location_id", "hora").agg((F.sum("en_dia") / sum(days.values())).alias("usual"))
    profile = (
        per_zone_hour.select("pickup_location_id", "hora", "usual", F.inline(weekdays))
        .join(cells, ["pickup_location_id", "hora", "dia_semana"], "left")
        .withColumns({"en_dia": F.coalesce("en_dia", F.lit(0)), "todos": F.lit(sum(days.values()))})
    )
    trust = _trust(profile)
    expected = profile.select("pickup_location_id", "hora", "dia_semana", ((F.col("en_dia") + trust * F.col("usual")) / (F.col("dias") + trust)).alias("pronostico"))
    ahead = F.explode(F.sequence(start, ntz(datetime(last.year, last.month, last.day, 23)), F.expr("INTERVAL 1 HOUR")))
    grid = past.select("pickup_location_id").distinct().select("pickup_location_id", ahead.alias("hora_inicio"))
    grid = grid.withColumns({"dia_semana": F.weekday("hora_inicio") + 1, "hora": F.hour("hora_inicio")})
    seen = per_hour.where(F.col("fecha_completa") >= start).select("pickup_location_id", F.col("fecha_completa").alias("hora_inicio"), "n")
    return grid.join(expected, ["pickup_location_id", "hora", "dia_semana"], "left").join(seen, ["pickup_location_id", "hora_inicio"], "left").select(
        F.col("pickup_location_id").cast("int").alias("location_id"),
        "hora_inicio",
        F.coalesce("n", F.lit(0)).cast("long").alias("viajes"),
        F.coalesce("pronostico", F.lit(0.0)).alias("pronostico"),
    )
