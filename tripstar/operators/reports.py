"""Trip reports over the fact table and its dimensions.

Each report aggregates the facts by a surrogate or natural key first and only
then joins the (small) dimension it needs, so the fact is scanned once and
partial aggregation runs on every executor before any shuffle. Skewed keys
(one pickup zone may hold a large share of all trips) collapse in that
map-side step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.numeric import exact_sum, rounded_mean
from tripstar.operators.common import maybe_broadcast
from tripstar.operators.loader import SMALLINT_DOMAIN, TINYINT_DOMAIN

MONEY_SUM = T.DecimalType(18, 2)


def vendor_summary(facts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips and mean total amount per vendor name, most trips first.

    ``tarifa_promedio`` averages the total amount (not the fare), rounded half
    away from zero to two places.
    """
    per_code = facts.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("monto_total_usd")).alias("s")
    )
    names = maybe_broadcast(vendors.select("vendor_id", "proveedor_nombre"), TINYINT_DOMAIN)
    per_name = (
        per_code.join(names, "vendor_id")
        .groupBy("proveedor_nombre")
        .agg(F.sum("n").alias("total_viajes"), F.sum("s").alias("s"))
    )
    return per_name.select(
        "proveedor_nombre",
        F.col("total_viajes").cast("long").alias("total_viajes"),
        rounded_mean("s", "total_viajes", 2, 12).alias("tarifa_promedio"),
    ).orderBy(F.desc("total_viajes"), "proveedor_nombre")


def _by_pickup_time(facts: DataFrame, calendar: DataFrame, aggs: dict) -> DataFrame:
    """Aggregate facts per pickup time key, then attach the calendar row.

    The facts collapse to at most one row per calendar key before the join,
    so the join is small whatever the fact size.
    """
    per_key = facts.groupBy("tiempo_recogida_id").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return per_key.join(
        calendar.withColumnRenamed("tiempo_id", "tiempo_recogida_id"), "tiempo_recogida_id"
    )


def demand_by_hour_weekday(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips and revenue per pickup weekday (1 = Monday) and hour."""
    keyed = _by_pickup_time(
        facts, calendar, {"n": F.count(F.lit(1)), "s": exact_sum(F.col("monto_total_usd"))}
    )
    return keyed.groupBy("dia_semana", "nombre_dia_semana", "hora").agg(
        F.sum("n").cast("long").alias("viajes"), F.sum("s").cast(MONEY_SUM).alias("ingreso")
    )


def vendor_comparison(facts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and mean duration per vendor."""
    per_code = facts.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("viajes"),
        exact_sum(F.col("monto_total_usd")).alias("ingreso"),
        exact_sum(F.col("distancia_millas")).alias("dist"),
        F.sum(F.col("duracion_minutos").cast("long")).alias("dur"),
    )
    names = maybe_broadcast(vendors.select("vendor_id", "proveedor_nombre"), TINYINT_DOMAIN)
    return per_code.join(names, "vendor_id", "left").select(
        F.col("vendor_id").cast("int").alias("vendor_id"),
        "proveedor_nombre",
        F.col("viajes").cast("long").alias("viajes"),
        F.col("ingreso").cast(MONEY_SUM).alias("ingreso_total"),
        rounded_mean("dist", "viajes", 2, 12).alias("distancia_promedio"),
        rounded_mean("dur", "viajes", 2, 14).alias("duracion_promedio"),
    )


def _ranked(rows: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rango`` 1..k (a top-k, then a
    window over at most k rows)."""
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rango", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes(facts: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup/drop-off zone pairs with the most revenue."""
    pairs = facts.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).cast("long").alias("viajes"),
        exact_sum(F.col("monto_total_usd")).cast(MONEY_SUM).alias("ingreso"),
    )
    order = [
        F.desc("ingreso"),
        F.desc("viajes"),
        F.asc("pickup_location_id"),
        F.asc("dropoff_location_id"),
    ]
    top = _ranked(pairs, order, k)
    names = maybe_broadcast(zones.select("location_id", "zona"), SMALLINT_DOMAIN)
    pu = names.select(F.col("location_id").alias("pickup_location_id"), F.col("zona").alias("zona_recogida"))
    do = names.select(F.col("location_id").alias("dropoff_location_id"), F.col("zona").alias("zona_destino"))
    return (
        top.join(pu, "pickup_location_id", "left")
        .join(do, "dropoff_location_id", "left")
        .select(
            "rango",
            F.col("pickup_location_id").cast("int").alias("pickup_location_id"),
            F.col("dropoff_location_id").cast("int").alias("dropoff_location_id"),
            "zona_recogida",
            "zona_destino",
            "viajes",
            "ingreso",
        )
    )


def top_zones(facts: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most trips, ties by smaller id."""
    per_zone = facts.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).cast("long").alias("viajes"),
        exact_sum(F.col("monto_total_usd")).cast(MONEY_SUM).alias("ingreso"),
    )
    top = _ranked(per_zone, [F.desc("viajes"), F.asc("location_id")], k)
    names = maybe_broadcast(zones.select("location_id", "zona", "distrito"), SMALLINT_DOMAIN)
    return top.join(names, "location_id", "left").select(
        "rango", F.col("location_id").cast("int").alias("location_id"), "zona", "distrito",
        "viajes", "ingreso",
    )


def _whole_cents(amount):
    """A money sum as a double count of cents: exact, so the ratio of two sums
    is the same correctly rounded double wherever it is computed."""
    return (amount * 100).cast("long").cast("double")


def payment_tips(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips, tips, mean tip and tip share of the base fare per payment method."""
    per_code = facts.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("viajes"),
        exact_sum(F.col("propina_usd")).alias("tips"),
        exact_sum(F.col("tarifa_base_usd")).alias("fares"),
    )
    names = maybe_broadcast(payments.select("payment_type", "metodo_pago_nombre"), SMALLINT_DOMAIN)
    return per_code.join(names, "payment_type", "left").select(
        F.col("payment_type").cast("int").alias("payment_type"),
        "metodo_pago_nombre",
        F.col("viajes").cast("long").alias("viajes"),
        F.col("tips").cast(MONEY_SUM).alias("propinas"),
        rounded_mean("tips", "viajes", 2, 12).alias("propina_promedio"),
        F.when(F.col("fares") != 0, _whole_cents(F.col("tips")) / _whole_cents(F.col("fares")))
        .alias("tasa_propina"),
    )


def rate_revenue(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Trips and revenue per rate code."""
    per_code = facts.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).cast("long").alias("viajes"),
        exact_sum(F.col("monto_total_usd")).cast(MONEY_SUM).alias("ingreso"),
    )
    names = maybe_broadcast(rates.select("rate_code_id", "tarifa_tipo"), TINYINT_DOMAIN)
    return per_code.join(names, "rate_code_id", "left").select(
        F.col("rate_code_id").cast("int").alias("rate_code_id"), "tarifa_tipo", "viajes", "ingreso"
    )


def trips_by_period(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month, day and hour, all three levels at once."""
    keyed = _by_pickup_time(
        facts, calendar, {"n": F.count(F.lit(1)), "s": exact_sum(F.col("monto_total_usd"))}
    )
    day = F.date_format(F.to_date("fecha_completa"), "yyyy-MM-dd")
    hour = F.concat(day, F.lit(" "), F.lpad(F.col("hora").cast("string"), 2, "0"))
    rolled = (
        keyed.select(F.col("anio_mes").alias("m"), day.alias("d"), hour.alias("h"), "n", "s")
        .rollup("m", "d", "h")
        .agg(F.sum("n").alias("viajes"), F.sum("s").alias("ingreso"), F.grouping_id().alias("g"))
    )
    grain = F.when(F.col("g") == 0, "hour").when(F.col("g") == 1, "day").when(F.col("g") == 3, "month")
    periodo = F.when(F.col("g") == 0, F.col("h")).when(F.col("g") == 1, F.col("d")).otherwise(F.col("m"))
    return rolled.where(F.col("g") != 7).select(
        grain.alias("grain"),
        periodo.alias("periodo"),
        F.col("viajes").cast("long").alias("viajes"),
        F.col("ingreso").cast(MONEY_SUM).alias("ingreso"),
    )


def airport_trips_by_day(facts: DataFrame, calendar: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date: all trips, trips touching an airport zone at either
    end (counted once) and their revenue."""
    flags = maybe_broadcast(zones.select("location_id", "es_aeropuerto"), SMALLINT_DOMAIN)
    pu = flags.select(F.col("location_id").alias("_pu"), F.col("es_aeropuerto").alias("_pu_air"))
    do = flags.select(F.col("location_id").alias("_do"), F.col("es_aeropuerto").alias("_do_air"))
    tagged = (
        facts.join(pu, F.col("pickup_location_id") == F.col("_pu"), "left")
        .join(do, F.col("dropoff_location_id") == F.col("_do"), "left")
        .withColumn(
            "_air", F.coalesce(F.col("_pu_air"), F.lit(False)) | F.coalesce(F.col("_do_air"), F.lit(False))
        )
    )
    keyed = _by_pickup_time(
        tagged,
        calendar,
        {
            "n": F.count(F.lit(1)),
            "na": F.count_if(F.col("_air")),
            "sa": exact_sum(F.when(F.col("_air"), F.col("monto_total_usd"))),
        },
    )
    return keyed.groupBy(F.to_date("fecha_completa").alias("fecha")).agg(
        F.sum("n").cast("long").alias("viajes"),
        F.sum("na").cast("long").alias("viajes_aeropuerto"),
        F.coalesce(F.sum("sa"), F.lit(0)).cast(MONEY_SUM).alias("ingreso_aeropuerto"),
    )


def weekend_demand_comparison(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekend against weekday: calendar days, trips, trips per day and mean total."""
    days = (
        calendar.where((F.col("hora") == 0) & (F.col("minuto") == 0))
        .groupBy("es_fin_semana")
        .agg(F.count(F.lit(1)).cast("int").alias("dias"))
    )
    keyed = _by_pickup_time(
        facts, calendar, {"n": F.count(F.lit(1)), "s": exact_sum(F.col("monto_total_usd"))}
    )
    trips = keyed.groupBy("es_fin_semana").agg(F.sum("n").alias("viajes"), F.sum("s").alias("s"))
    joined = days.join(trips, "es_fin_semana", "left").withColumn(
        "viajes", F.coalesce(F.col("viajes"), F.lit(0)).cast("long")
    )
    return joined.select(
        "es_fin_semana",
        "dias",
        "viajes",
        (F.col("viajes").cast("double") / F.col("dias").cast("double")).alias("viajes_por_dia"),
        rounded_mean("s", "viajes", 2, 12).alias("monto_promedio"),
    )


def fare_quantiles_by_rate(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile of the total per rate code.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant
    rate code is summarised on every executor before the shuffle. The rank
    error is at most ``1 / accuracy`` of the group size.
    """
    return facts.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).cast("long").alias("viajes"),
        F.percentile_approx(F.col("monto_total_usd"), [0.5, 0.9], accuracy).alias("q"),
    ).select(
        F.col("rate_code_id").cast("int").alias("rate_code_id"),
        "viajes",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def distinct_routes_per_day_approx(facts: DataFrame, calendar: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact trips and an estimate of distinct zone pairs per pickup date.

    Facts are first summarised per pickup time key into HyperLogLog sketches
    of the zone pair, then the sketches of each date are merged. With
    ``lg_k`` = 14 the relative standard error is below 1 %.
    """
    pair = F.col("pickup_location_id").cast("long") * 65_536 + F.col("dropoff_location_id").cast("long")
    keyed = _by_pickup_time(
        facts, calendar, {"n": F.count(F.lit(1)), "sk": F.hll_sketch_agg(pair, lg_k)}
    )
    return keyed.groupBy(F.to_date("fecha_completa").alias("fecha")).agg(
        F.sum("n").cast("long").alias("viajes"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("long").alias("rutas"),
    )


def borough_flows(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue from pickup borough to drop-off borough.

    Facts collapse to one row per zone pair first; only then are the
    (key-bounded) zone boroughs attached and the pairs summed per borough pair.
    """
    pairs = facts.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("monto_total_usd")).alias("s")
    )
    names = maybe_broadcast(zones.select("location_id", "distrito"), SMALLINT_DOMAIN)
    pu = names.select(F.col("location_id").alias("pickup_location_id"), F.col("distrito").alias("distrito_recogida"))
    do = names.select(F.col("location_id").alias("dropoff_location_id"), F.col("distrito").alias("distrito_destino"))
    return (
        pairs.join(pu, "pickup_location_id", "left")
        .join(do, "dropoff_location_id", "left")
        .groupBy("distrito_recogida", "distrito_destino")
        .agg(F.sum("n").cast("long").alias("viajes"), F.sum("s").cast(MONEY_SUM).alias("ingreso"))
    )


def holiday_demand(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips on each holiday against the mean of ordinary days of the same weekday.

    Days without trips count as 0; without an ordinary day to compare with, the
    mean and the ratio are NULL.
    """
    per_day = _by_pickup_time(facts, calendar, {"n": F.count(F.lit(1))}).groupBy(F.to_date("fecha_completa").alias("fecha")).agg(F.sum("n").alias("n"))
    days = calendar.where((F.col("hora") == 0) & (F.col("minuto") == 0)).select(
        F.to_date("fecha_completa").alias("fecha"), "dia_semana", "es_feriado", "nombre_feriado"
    )
    counted = days.join(per_day, "fecha", "left").withColumn("viajes", F.coalesce("n", F.lit(0)).cast("long"))
    usual = counted.where(~F.col("es_feriado")).groupBy("dia_semana").agg(F.avg("viajes").alias("viajes_habituales"))
    return counted.where("es_feriado").join(maybe_broadcast(usual, 7), "dia_semana", "left").select(
        "fecha", "nombre_feriado", "viajes", "viajes_habituales",
        F.when(F.col("viajes_habituales") > 0, F.col("viajes") / F.col("viajes_habituales")).alias("proporcion"),
    )
