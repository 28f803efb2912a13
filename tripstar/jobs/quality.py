"""Post-load validation jobs over a stored warehouse loaded with the strict rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.common import STRICT_LOAD_CTES, loaded_warehouse, rounded_mean_sql, stored_dimensions
from tripstar.operators import quality
from tripstar.operators.loader import STRICT, eligibility
from tripstar.plans.warehouse import Warehouse
from tripstar.session import DEFAULT_LOAD_TIME

VALUE = quality.REPORT_VALUE


def _strict_warehouse(spark: SparkSession, sf_dir: str, at: datetime) -> Warehouse:
    return loaded_warehouse(spark, sf_dir, STRICT, "validation", at)


def _backlog(wh: Warehouse) -> DataFrame:
    facts = wh.fact_table().select(F.lit(0).alias("k"))
    unprocessed = wh.unprocessed(STRICT.name, eligibility(STRICT))
    backlog = quality.backlog_rows(unprocessed).select(F.lit(1).alias("k"))
    return facts.unionByName(backlog).agg(
        F.count_if(F.col("k") == 0).cast("long").alias("total_hechos"),
        F.count_if(F.col("k") == 1).cast("long").alias("backlog"),
    )


def backlog_count(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Fact rows and the backlog of unprocessed rows with both times, after a strict load."""
    return _backlog(_strict_warehouse(spark, sf_dir, at))


def orphan_report(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Facts whose pickup time or pickup zone key has no dimension row."""
    wh = _strict_warehouse(spark, sf_dir, at)
    return quality.orphan_report(wh.fact_table(), wh.table("dim_tiempo"), wh.table("dim_ubicacion"))


def metric_report(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Mean distance, duration and total of the loaded trips."""
    return quality.metric_report(_strict_warehouse(spark, sf_dir, at).fact_table())


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {**stored_dimensions(wh), "fact_taxi_trips": wh.fact_table()}


def row_count_report(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Row counts of the five dimensions and the fact."""
    return quality.row_count_report(_tables(_strict_warehouse(spark, sf_dir, at)))


def unique_key_check(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Repeated or NULL primary and natural keys of the stage, dimensions and fact."""
    wh = _strict_warehouse(spark, sf_dir, at)
    t = _tables(wh)
    return quality.unique_key_check(
        [
            ("stage_yellow_taxi_data", wh.stage(), "stage_id"),
            ("dim_tiempo", t["dim_tiempo"], "tiempo_id"),
            ("dim_tiempo", t["dim_tiempo"], "fecha_completa"),
            ("dim_ubicacion", t["dim_ubicacion"], "ubicacion_id"),
            ("dim_ubicacion", t["dim_ubicacion"], "location_id"),
            ("dim_pago", t["dim_pago"], "pago_id"),
            ("dim_pago", t["dim_pago"], "payment_type"),
            ("dim_proveedor", t["dim_proveedor"], "proveedor_id"),
            ("dim_proveedor", t["dim_proveedor"], "vendor_id"),
            ("dim_tarifa", t["dim_tarifa"], "tarifa_id"),
            ("dim_tarifa", t["dim_tarifa"], "rate_code_id"),
            ("fact_taxi_trips", t["fact_taxi_trips"], "viaje_id"),
        ]
    )


def domain_check(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Violations of the fact's and stage's declared column rules."""
    wh = _strict_warehouse(spark, sf_dir, at)
    return quality.domain_check(wh.fact_table(), wh.stage())


def foreign_key_check(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Unresolved values of each of the fact's seven foreign keys."""
    wh = _strict_warehouse(spark, sf_dir, at)
    return quality.foreign_key_check(wh.fact_table(), stored_dimensions(wh))


def validation_report(wh: Warehouse) -> DataFrame:
    """Fact count, backlog, orphans, mean metrics and row counts as (section, label, value)."""
    facts = wh.fact_table()
    carga = _backlog(wh).select(
        F.inline(F.array(
            F.struct(F.lit("carga").alias("seccion"), F.lit("total_hechos").alias("etiqueta"),
                     F.col("total_hechos").cast(VALUE).alias("valor")),
            F.struct(F.lit("carga").alias("seccion"), F.lit("backlog").alias("etiqueta"),
                     F.col("backlog").cast(VALUE).alias("valor")),
        ))
    )
    orphans = quality.orphan_report(facts, wh.table("dim_tiempo"), wh.table("dim_ubicacion")).select(
        F.lit("integridad").alias("seccion"), F.col("mensaje").alias("etiqueta"), F.col("cantidad").cast(VALUE).alias("valor"))
    metrics = quality.metric_report(facts).select(
        F.lit("metricas").alias("seccion"), F.col("metrica").alias("etiqueta"), F.col("valor").cast(VALUE).alias("valor"))
    counts = quality.row_count_report(_tables(wh)).select(
        F.lit("registros").alias("seccion"), F.col("dimension").alias("etiqueta"), F.col("registros").cast(VALUE).alias("valor"))
    return carga.unionByName(orphans).unionByName(metrics).unionByName(counts)


def load_validation_report(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """All post-load checks of a strict load in one report."""
    return validation_report(_strict_warehouse(spark, sf_dir, at))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LABELS = {
    "time": "Viajes sin tiempo de recogida válido:",
    "zone": "Viajes sin ubicación de recogida válida:",
    "distance": "Distancia promedio (millas):",
    "duration": "Duración promedio (minutos):",
    "total": "Monto total promedio ($):",
}

_BACKLOG_BODY = """SELECT CAST((SELECT count(*) FROM facts) AS BIGINT) AS total_hechos,
  CAST((SELECT count(*) FROM trip_records WHERE procesado = false AND tpep_pickup_datetime IS NOT NULL
          AND tpep_dropoff_datetime IS NOT NULL AND stage_id NOT IN (SELECT stage_id FROM eligible)) AS BIGINT) AS backlog"""
BACKLOG_COUNT_SQL = f"WITH {STRICT_LOAD_CTES}\n{_BACKLOG_BODY}"

_ORPHANS_BODY = f"""SELECT '{_LABELS['time']}' AS mensaje,
  CAST(count(*) FILTER (WHERE tiempo_recogida_id IS NULL OR tiempo_recogida_id NOT BETWEEN 1 AND 260640) AS BIGINT) AS cantidad
FROM facts
UNION ALL
SELECT '{_LABELS['zone']}', CAST(count(*) FILTER (WHERE pickup_location_id NOT IN (SELECT id FROM zone_ids)) AS BIGINT)
FROM facts"""
ORPHAN_REPORT_SQL = f"WITH {STRICT_LOAD_CTES}\n{_ORPHANS_BODY}"

_METRICS_BODY = f"""SELECT '{_LABELS['distance']}' AS metrica, CAST({rounded_mean_sql('d', 'n', 6, 16)} AS DECIMAL(16,6)) AS valor FROM m
UNION ALL SELECT '{_LABELS['duration']}', CAST({rounded_mean_sql('dur', 'n', 4, 16)} AS DECIMAL(16,6)) FROM m
UNION ALL SELECT '{_LABELS['total']}', CAST({rounded_mean_sql('t', 'n', 6, 16)} AS DECIMAL(16,6)) FROM m"""
_METRICS_CTE = """m AS (SELECT count(*) AS n, sum(distancia_millas) AS d, sum(CAST(duracion_minutos AS BIGINT)) AS dur,
  sum(monto_total_usd) AS t FROM facts)"""
METRIC_REPORT_SQL = f"WITH {STRICT_LOAD_CTES}, {_METRICS_CTE}\n{_METRICS_BODY}"

_ROW_COUNTS_BODY = """SELECT 'Dimensión tiempo:' AS dimension, CAST(181 * 1440 AS BIGINT) AS registros
UNION ALL SELECT 'Dimensión ubicación:', CAST((SELECT count(*) FROM zone_ids) AS BIGINT)
UNION ALL SELECT 'Dimensión pago:', CAST((SELECT count(*) FROM payment_ids) AS BIGINT)
UNION ALL SELECT 'Dimensión proveedor:', CAST((SELECT count(*) FROM vendor_ids) AS BIGINT)
UNION ALL SELECT 'Dimensión tarifa:', CAST((SELECT count(*) FROM rate_ids) AS BIGINT)
UNION ALL SELECT 'Tabla de hechos:', CAST((SELECT count(*) FROM facts) AS BIGINT)"""
ROW_COUNT_REPORT_SQL = f"WITH {STRICT_LOAD_CTES}\n{_ROW_COUNTS_BODY}"

UNIQUE_KEY_CHECK_SQL = f"""WITH {STRICT_LOAD_CTES}
SELECT 'stage_yellow_taxi_data' AS table_name, 'stage_id' AS key_column, CAST(stage_id AS VARCHAR) AS key_value,
  CAST(count(*) AS BIGINT) AS occurrences
FROM trip_records GROUP BY stage_id HAVING count(*) > 1 OR stage_id IS NULL
UNION ALL
SELECT 'fact_taxi_trips', 'viaje_id', CAST(stage_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM facts GROUP BY stage_id HAVING count(*) > 1 OR stage_id IS NULL"""

DOMAIN_CHECK_SQL = f"""WITH {STRICT_LOAD_CTES}
SELECT 'fact_taxi_trips' AS table_name, 'keys_not_null' AS rule, CAST(count(*) FILTER (WHERE
  tiempo_recogida_id IS NULL OR tiempo_destino_id IS NULL OR pickup_location_id IS NULL OR dropoff_location_id IS NULL
  OR vendor_id IS NULL OR payment_type IS NULL OR rate_code_id IS NULL) AS BIGINT) AS violations FROM facts
UNION ALL SELECT 'fact_taxi_trips', 'duracion_unsigned', CAST(count(*) FILTER (WHERE duracion_minutos < 0) AS BIGINT) FROM facts
UNION ALL SELECT 'fact_taxi_trips', 'pasajeros_range', CAST(count(*) FILTER (WHERE pasajeros_cantidad NOT BETWEEN 0 AND 255) AS BIGINT) FROM facts
UNION ALL SELECT 'fact_taxi_trips', 'flag_length', CAST(count(*) FILTER (WHERE length(store_and_fwd_flag) > 1) AS BIGINT) FROM facts
UNION ALL SELECT 'stage_yellow_taxi_data', 'flag_length', CAST(count(*) FILTER (WHERE length(store_and_fwd_flag) > 1) AS BIGINT) FROM trip_records
UNION ALL SELECT 'stage_yellow_taxi_data', 'passenger_range', CAST(count(*) FILTER (WHERE passenger_count NOT BETWEEN 0 AND 255) AS BIGINT) FROM trip_records"""

FOREIGN_KEY_CHECK_SQL = f"""WITH {STRICT_LOAD_CTES}
SELECT 'tiempo_recogida_id' AS fk_column, CAST(count(*) FILTER (WHERE tiempo_recogida_id IS NULL OR tiempo_recogida_id NOT BETWEEN 1 AND 260640) AS BIGINT) AS violations FROM facts
UNION ALL SELECT 'tiempo_destino_id', CAST(count(*) FILTER (WHERE tiempo_destino_id IS NULL OR tiempo_destino_id NOT BETWEEN 1 AND 260640) AS BIGINT) FROM facts
UNION ALL SELECT 'ubicacion_recogida_id', CAST(count(*) FILTER (WHERE pickup_location_id NOT IN (SELECT id FROM zone_ids)) AS BIGINT) FROM facts
UNION ALL SELECT 'ubicacion_destino_id', CAST(count(*) FILTER (WHERE dropoff_location_id NOT IN (SELECT id FROM zone_ids)) AS BIGINT) FROM facts
UNION ALL SELECT 'proveedor_id', CAST(count(*) FILTER (WHERE vendor_id NOT IN (SELECT id FROM vendor_ids)) AS BIGINT) FROM facts
UNION ALL SELECT 'pago_id', CAST(count(*) FILTER (WHERE payment_type NOT IN (SELECT id FROM payment_ids)) AS BIGINT) FROM facts
UNION ALL SELECT 'tarifa_id', CAST(count(*) FILTER (WHERE rate_code_id NOT IN (SELECT id FROM rate_ids)) AS BIGINT) FROM facts"""

LOAD_VALIDATION_REPORT_SQL = f"""WITH {STRICT_LOAD_CTES}, {_METRICS_CTE},
backlog AS ({_BACKLOG_BODY}),
orphans AS ({_ORPHANS_BODY}),
metrics AS ({_METRICS_BODY}),
counts AS ({_ROW_COUNTS_BODY})
SELECT 'carga' AS seccion, 'total_hechos' AS etiqueta, CAST(total_hechos AS DECIMAL(20,6)) AS valor FROM backlog
UNION ALL SELECT 'carga', 'backlog', CAST(backlog AS DECIMAL(20,6)) FROM backlog
UNION ALL SELECT 'integridad', mensaje, CAST(cantidad AS DECIMAL(20,6)) FROM orphans
UNION ALL SELECT 'metricas', metrica, CAST(valor AS DECIMAL(20,6)) FROM metrics
UNION ALL SELECT 'registros', dimension, CAST(registros AS DECIMAL(20,6)) FROM counts"""
