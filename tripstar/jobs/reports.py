"""Report jobs over the facts of a lenient load of the stage.

Reports read the facts and dimensions of one lenient load; they do not need
the load to be stored, so each runs as one plan from the stage to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.calendar import HOLIDAYS_CTE
from tripstar.jobs.common import (
    CODE_NAMES_CTE,
    FACT_VIEW_SELECT,
    LENIENT_LOAD_CTES,
    LENIENT_VENDOR_NAMES_CTE,
    STRICT_LOAD_CTES,
    ZONE_NAMES_CTE,
    rounded_mean_sql,
    trip_star,
)
from tripstar.operators import quality, reports
from tripstar.operators.calendar_dim import file_month_range, mark_holidays
from tripstar.operators.forecast import zone_hour_forecast
from tripstar.operators.loader import LENIENT, STRICT, eligibility
from tripstar.session import DEFAULT_LOAD_TIME
from tripstar.sources import tables


def vendor_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.vendor_summary(star.facts, star.vendors)


def demand_by_hour_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.demand_by_hour_weekday(star.facts, star.calendar)


def vendor_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.vendor_comparison(star.facts, star.vendors)


def top_routes(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.top_routes(star.facts, star.zones, k)


def top_zones(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.top_zones(star.facts, star.zones, k)


def payment_tips(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.payment_tips(star.facts, star.payments)


def rate_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.rate_revenue(star.facts, star.rates)


def trips_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.trips_by_period(star.facts, star.calendar)


def airport_trips_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.airport_trips_by_day(star.facts, star.calendar, star.zones)


def weekend_demand_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.weekend_demand_comparison(star.facts, star.calendar)


def fare_quantiles_by_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.fare_quantiles_by_rate(star.facts)


def distinct_routes_per_day_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.distinct_routes_per_day_approx(star.facts, star.calendar)


def borough_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs."""
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.borough_flows(star.facts, star.zones)


def reject_reasons_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each loader rejects, per source file and reason."""
    parts = [quality.reject_reasons_by_file(trip_star(spark, sf_dir, rules).outcomes, rules.name)
             for rules in (STRICT, LENIENT)]
    return parts[0].unionByName(parts[1])


def holiday_demand_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips of each holiday against ordinary days of the same weekday."""
    star = trip_star(spark, sf_dir, LENIENT)
    return reports.holiday_demand(star.facts, mark_holidays(star.calendar, tables.holidays(spark, sf_dir), DEFAULT_LOAD_TIME))


def zone_hour_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly trips per pickup zone in the last loaded month, forecast from the months before."""
    star = trip_star(spark, sf_dir, LENIENT)
    last = file_month_range(star.stage)[1]
    return zone_hour_forecast(star.facts, star.calendar, last.replace(day=1), last)


def fact_total_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the totals of loaded trips are from the sums of their parts, per loader and source file."""
    parts = [quality.total_reconciliation(trip_star(spark, sf_dir, rules).outcomes, rules.name) for rules in (STRICT, LENIENT)]
    return parts[0].unionByName(parts[1])


def late_pickups_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per source file that a load would reject for their times."""
    stage = tables.trip_stage(spark, sf_dir)
    return quality.late_pickups_by_file(stage, eligibility(STRICT), *file_month_range(stage))


def fact_preview(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lenient facts by stage_id."""
    star = trip_star(spark, sf_dir, LENIENT)
    return star.facts.orderBy("stage_id").limit(n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

VENDOR_SUMMARY_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {LENIENT_VENDOR_NAMES_CTE},
per AS (
  SELECT v.proveedor_nombre, count(*) AS n, sum(f.monto_total_usd) AS s
  FROM facts f JOIN vendor_names v USING (vendor_id) GROUP BY 1)
SELECT proveedor_nombre, CAST(n AS BIGINT) AS total_viajes,
  {rounded_mean_sql('s', 'n', 2, 12)} AS tarifa_promedio
FROM per ORDER BY total_viajes DESC, proveedor_nombre
"""

DEMAND_BY_HOUR_WEEKDAY_SQL = f"""
WITH {LENIENT_LOAD_CTES}
SELECT CAST(isodow(pickup_ts) AS INTEGER) AS dia_semana, dayname(pickup_ts) AS nombre_dia_semana,
  CAST(hour(pickup_ts) AS INTEGER) AS hora, CAST(count(*) AS BIGINT) AS viajes,
  CAST(sum(monto_total_usd) AS DECIMAL(18,2)) AS ingreso
FROM facts GROUP BY 1, 2, 3
"""

VENDOR_COMPARISON_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {LENIENT_VENDOR_NAMES_CTE},
per AS (
  SELECT vendor_id, count(*) AS n, sum(monto_total_usd) AS s, sum(distancia_millas) AS dist,
    sum(CAST(duracion_minutos AS BIGINT)) AS dur
  FROM facts GROUP BY 1)
SELECT p.vendor_id, v.proveedor_nombre, CAST(n AS BIGINT) AS viajes,
  CAST(s AS DECIMAL(18,2)) AS ingreso_total,
  {rounded_mean_sql('dist', 'n', 2, 12)} AS distancia_promedio,
  {rounded_mean_sql('dur', 'n', 2, 14)} AS duracion_promedio
FROM per p LEFT JOIN vendor_names v USING (vendor_id)
"""

TOP_ROUTES_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {ZONE_NAMES_CTE},
pairs AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS viajes, sum(monto_total_usd) AS ingreso
  FROM facts GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY ingreso DESC, viajes DESC, pickup_location_id, dropoff_location_id) AS rango
  FROM pairs)
SELECT CAST(rango AS INTEGER) AS rango, r.pickup_location_id, r.dropoff_location_id,
  zp.zona AS zona_recogida, zd.zona AS zona_destino, CAST(viajes AS BIGINT) AS viajes,
  CAST(ingreso AS DECIMAL(18,2)) AS ingreso
FROM ranked r
LEFT JOIN zone_names zp ON zp.location_id = r.pickup_location_id
LEFT JOIN zone_names zd ON zd.location_id = r.dropoff_location_id
WHERE rango <= 10
"""

TOP_ZONES_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {ZONE_NAMES_CTE},
per AS (SELECT pickup_location_id AS location_id, count(*) AS viajes, sum(monto_total_usd) AS ingreso
        FROM facts GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY viajes DESC, location_id) AS rango FROM per)
SELECT CAST(rango AS INTEGER) AS rango, r.location_id, z.zona, z.distrito, CAST(viajes AS BIGINT) AS viajes,
  CAST(ingreso AS DECIMAL(18,2)) AS ingreso
FROM ranked r LEFT JOIN zone_names z USING (location_id)
WHERE rango <= 10
"""

PAYMENT_TIPS_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {CODE_NAMES_CTE},
per AS (SELECT payment_type, count(*) AS n, sum(propina_usd) AS tips, sum(tarifa_base_usd) AS fares
        FROM facts GROUP BY 1)
SELECT p.payment_type, l.name AS metodo_pago_nombre, CAST(n AS BIGINT) AS viajes,
  CAST(tips AS DECIMAL(18,2)) AS propinas, {rounded_mean_sql('tips', 'n', 2, 12)} AS propina_promedio,
  CASE WHEN fares <> 0 THEN CAST(CAST(tips * 100 AS BIGINT) AS DOUBLE) / CAST(CAST(fares * 100 AS BIGINT) AS DOUBLE) END AS tasa_propina
FROM per p LEFT JOIN latest_names l ON l.dimension = 'payment' AND l.code = p.payment_type
"""

RATE_REVENUE_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {CODE_NAMES_CTE}
SELECT f.rate_code_id, l.name AS tarifa_tipo, CAST(count(*) AS BIGINT) AS viajes,
  CAST(sum(monto_total_usd) AS DECIMAL(18,2)) AS ingreso
FROM facts f LEFT JOIN latest_names l ON l.dimension = 'rate' AND l.code = f.rate_code_id
GROUP BY 1, 2
"""

TRIPS_BY_PERIOD_SQL = f"""
WITH {LENIENT_LOAD_CTES}
SELECT 'month' AS grain, strftime(pickup_ts, '%Y-%m') AS periodo, CAST(count(*) AS BIGINT) AS viajes,
  CAST(sum(monto_total_usd) AS DECIMAL(18,2)) AS ingreso FROM facts GROUP BY 1, 2
UNION ALL
SELECT 'day', strftime(pickup_ts, '%Y-%m-%d'), CAST(count(*) AS BIGINT),
  CAST(sum(monto_total_usd) AS DECIMAL(18,2)) FROM facts GROUP BY 1, 2
UNION ALL
SELECT 'hour', strftime(pickup_ts, '%Y-%m-%d %H'), CAST(count(*) AS BIGINT),
  CAST(sum(monto_total_usd) AS DECIMAL(18,2)) FROM facts GROUP BY 1, 2
"""

AIRPORT_TRIPS_BY_DAY_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {ZONE_NAMES_CTE},
tagged AS (
  SELECT CAST(pickup_ts AS DATE) AS fecha, monto_total_usd,
    COALESCE(zp.es_aeropuerto, false) OR COALESCE(zd.es_aeropuerto, false) AS air
  FROM facts f
  LEFT JOIN zone_names zp ON zp.location_id = f.pickup_location_id
  LEFT JOIN zone_names zd ON zd.location_id = f.dropoff_location_id)
SELECT fecha, CAST(count(*) AS BIGINT) AS viajes, CAST(count(*) FILTER (WHERE air) AS BIGINT) AS viajes_aeropuerto,
  CAST(COALESCE(sum(monto_total_usd) FILTER (WHERE air), 0) AS DECIMAL(18,2)) AS ingreso_aeropuerto
FROM tagged GROUP BY 1
"""

WEEKEND_DEMAND_COMPARISON_SQL = f"""
WITH {LENIENT_LOAD_CTES},
days AS (
  SELECT isodow(d) >= 6 AS es_fin_semana, CAST(count(*) AS INTEGER) AS dias
  FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2019-06-30', INTERVAL 1 DAY)) AS d)
  GROUP BY 1),
trips AS (
  SELECT isodow(pickup_ts) >= 6 AS es_fin_semana, count(*) AS n, sum(monto_total_usd) AS s
  FROM facts GROUP BY 1)
SELECT d.es_fin_semana, d.dias, CAST(COALESCE(t.n, 0) AS BIGINT) AS viajes,
  CAST(COALESCE(t.n, 0) AS DOUBLE) / CAST(d.dias AS DOUBLE) AS viajes_por_dia,
  {rounded_mean_sql('t.s', 'COALESCE(t.n, 0)', 2, 12)} AS monto_promedio
FROM days d LEFT JOIN trips t USING (es_fin_semana)
"""

FACT_PREVIEW_SQL = f"""
WITH {LENIENT_LOAD_CTES}
{FACT_VIEW_SELECT} ORDER BY stage_id LIMIT 5
"""

BOROUGH_FLOWS_SQL = f"""
WITH {LENIENT_LOAD_CTES}, {ZONE_NAMES_CTE}
SELECT zp.distrito AS distrito_recogida, zd.distrito AS distrito_destino, CAST(count(*) AS BIGINT) AS viajes,
  CAST(sum(monto_total_usd) AS DECIMAL(18,2)) AS ingreso
FROM facts f
LEFT JOIN zone_names zp ON zp.location_id = f.pickup_location_id
LEFT JOIN zone_names zd ON zd.location_id = f.dropoff_location_id
GROUP BY 1, 2
"""

REJECT_REASONS_BY_FILE_SQL = f"""
(WITH {STRICT_LOAD_CTES}
 SELECT 'strict' AS loader, archivo_origen, reason, CAST(count(*) AS BIGINT) AS rows
 FROM outcomes WHERE reason IS NOT NULL GROUP BY 2, 3)
UNION ALL
(WITH {LENIENT_LOAD_CTES}
 SELECT 'lenient', archivo_origen, reason, CAST(count(*) AS BIGINT)
 FROM outcomes WHERE reason IS NOT NULL GROUP BY 2, 3)
"""


HOLIDAY_DEMAND_COMPARISON_SQL = f"""WITH {LENIENT_LOAD_CTES}, {HOLIDAYS_CTE},
days AS (SELECT CAST(d AS DATE) AS fecha FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2019-07-01', INTERVAL 1 DAY) t(d)),
counted AS (
  SELECT days.fecha, listed.fecha IS NOT NULL AS es_feriado, nombre, isodow(days.fecha) AS dia, COALESCE(n, 0) AS n
  FROM days LEFT JOIN listed ON days.fecha = listed.fecha
  LEFT JOIN (SELECT CAST(pickup_ts AS DATE) AS fecha, count(*) AS n FROM facts GROUP BY 1) f ON days.fecha = f.fecha),
usual AS (SELECT dia, avg(n) AS habituales FROM counted WHERE NOT es_feriado GROUP BY 1)
SELECT fecha, nombre AS nombre_feriado, CAST(n AS BIGINT) AS viajes, habituales AS viajes_habituales,
  CASE WHEN habituales > 0 THEN n / habituales END AS proporcion
FROM counted LEFT JOIN usual USING (dia) WHERE es_feriado"""

LATE_PICKUPS_BY_FILE_SQL = """WITH named AS (
  SELECT *, TRY_CAST(regexp_extract(archivo_origen, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS mes,
    abs(year(tpep_pickup_datetime) - year(mes)) >= 2 AS lejano,
    procesado = false AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND NOT (tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2019-07-01'
        AND tpep_dropoff_datetime >= TIMESTAMP '2019-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2019-07-01') AS tarde
  FROM trip_records)
SELECT archivo_origen, count(*) AS filas,
  CASE WHEN any_value(mes) IS NOT NULL THEN count(*) FILTER (NOT lejano AND tpep_pickup_datetime < mes) END AS antes_del_mes,
  CASE WHEN any_value(mes) IS NOT NULL THEN count(*) FILTER (lejano) END AS anio_lejano,
  count(*) FILTER (tarde) AS rechazos_tiempo
FROM named GROUP BY archivo_origen"""


def _reconciliation_sql(rules: str, ctes: str) -> str:
    return f"""(WITH {ctes},
gaps AS (
  SELECT archivo_origen, monto_total_usd - (tarifa_base_usd + recargo_usd + impuesto_mta_usd + propina_usd + peaje_usd + mejora_recargo_usd) AS gap
  FROM facts JOIN trip_records USING (stage_id))
SELECT '{rules}' AS loader, archivo_origen, count(*) AS viajes, count(*) FILTER (gap <> 0) AS descuadrados,
  CAST(sum(gap) AS DECIMAL(18,2)) AS diferencia_neta, CAST(sum(abs(gap)) AS DECIMAL(18,2)) AS diferencia_absoluta
FROM gaps GROUP BY archivo_origen)"""


FACT_TOTAL_RECONCILIATION_SQL = _reconciliation_sql("strict", STRICT_LOAD_CTES) + " UNION ALL " + _reconciliation_sql("lenient", LENIENT_LOAD_CTES)
