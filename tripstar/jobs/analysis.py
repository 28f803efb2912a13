"""Analysis jobs over a load of the stage: cube, trips under way, zone history and fare check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.common import LENIENT_LOAD_CTES, STRICT_LOAD_CTES, ZONE_NAMES_CTE, new_warehouse, trip_star
from tripstar.jobs.dimensions import ZONE_DIMENSION_LOAD_SQL
from tripstar.operators import analysis
from tripstar.operators.calendar_dim import file_month_range
from tripstar.operators.loader import LENIENT, STRICT
from tripstar.sources import tables


def trip_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips, revenue and tips over month, borough, vendor, payment and rate, with every subtotal."""
    star = trip_star(spark, sf_dir, LENIENT)
    return analysis.trip_cube(star.timed_facts, star.zones)


def trips_under_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips and passengers on the road in every minute of the calendar."""
    star = trip_star(spark, sf_dir, STRICT)
    return analysis.trips_under_way(star.facts, star.calendar)


def zone_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every version of the zones, then count each trip under the version that held at its pickup."""
    star = trip_star(spark, sf_dir, LENIENT)
    wh = new_warehouse(spark, "zone-history")
    versions = wh.publish("zone_versions", analysis.zone_versions(star.zones, tables.zone_updates(spark, sf_dir)))
    return analysis.trips_by_zone_version(star.timed_facts, versions)


def expected_fare_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fares of the last loaded month against what like trips cost in the months before."""
    star = trip_star(spark, sf_dir, LENIENT)
    return analysis.expected_fares(star.timed_facts, file_month_range(star.stage)[1].replace(day=1))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRIP_CUBE_SQL = f"""WITH {LENIENT_LOAD_CTES}, {ZONE_NAMES_CTE},
named AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS anio_mes, distrito, vendor_id, payment_type, rate_code_id, monto_total_usd, propina_usd
  FROM facts JOIN zone_names ON location_id = pickup_location_id)
SELECT anio_mes, distrito, grouping(distrito) = 1 AS todos_distritos, vendor_id, payment_type, rate_code_id,
  CAST(count(*) AS BIGINT) AS viajes, CAST(sum(monto_total_usd) AS DECIMAL(18,2)) AS ingreso,
  CAST(sum(propina_usd) AS DECIMAL(18,2)) AS propinas
FROM named GROUP BY CUBE (anio_mes, distrito, vendor_id, payment_type, rate_code_id)"""

TRIPS_UNDER_WAY_SQL = f"""WITH {STRICT_LOAD_CTES},
busy AS (
  SELECT unnest(range(tiempo_recogida_id, tiempo_destino_id)) AS tiempo_id, pasajeros_cantidad FROM facts
  WHERE tiempo_recogida_id < tiempo_destino_id),
per_minute AS (SELECT tiempo_id, count(*) AS n, sum(pasajeros_cantidad) AS p FROM busy GROUP BY 1)
SELECT TIMESTAMP '2019-01-01 00:00:00' + to_minutes(i - 1) AS fecha_completa,
  CAST(COALESCE(n, 0) AS BIGINT) AS viajes_en_curso, CAST(COALESCE(p, 0) AS BIGINT) AS pasajeros_en_curso
FROM range(1, 260641) t(i) LEFT JOIN per_minute ON tiempo_id = i"""

ZONE_HISTORY_LOAD_SQL = f"""WITH {LENIENT_LOAD_CTES}, zones AS ({ZONE_DIMENSION_LOAD_SQL}),
given AS (
  SELECT location_id, CAST(NULL AS TIMESTAMP) AS since, zona, distrito, servicio_zona FROM zones
  UNION ALL
  SELECT CAST(LocationID AS INTEGER), updated_at, arg_max(struct_pack(v := Zone), update_id).v,
    arg_max(struct_pack(v := Borough), update_id).v, arg_max(struct_pack(v := service_zone), update_id).v
  FROM zone_updates WHERE LocationID IS NOT NULL AND updated_at IS NOT NULL GROUP BY LocationID, updated_at),
compared AS (
  SELECT *, row_number() OVER w AS nth, zona IS NOT DISTINCT FROM lag(zona) OVER w
    AND distrito IS NOT DISTINCT FROM lag(distrito) OVER w AND servicio_zona IS NOT DISTINCT FROM lag(servicio_zona) OVER w AS same
  FROM given WINDOW w AS (PARTITION BY location_id ORDER BY since NULLS FIRST)),
versions AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(since) OVER w AS until
  FROM compared WHERE nth = 1 OR NOT same WINDOW w AS (PARTITION BY location_id ORDER BY since NULLS FIRST))
SELECT location_id, version, since AS valido_desde, until AS valido_hasta, v.zona, v.distrito, v.servicio_zona,
  COALESCE(strip_accents(lower(v.zona)) LIKE '%airport%', false) AS es_aeropuerto,
  CAST(count(f.stage_id) AS BIGINT) AS viajes, CAST(COALESCE(sum(monto_total_usd), 0) AS DECIMAL(18,2)) AS ingreso
FROM versions v LEFT JOIN facts f ON pickup_location_id = location_id
  AND (since IS NULL OR pickup_ts >= since) AND (until IS NULL OR pickup_ts < until)
GROUP BY ALL"""
