"""The warehouse under its table names in the SQL catalog."""

from __future__ import annotations

import uuid

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.operators.common import typed_select
from tripstar.plans.warehouse import Warehouse
from tripstar.schemas import STAGE_SCHEMA, WAREHOUSE_TABLES


def create_tables(spark: SparkSession, database: str, stage_schema: T.StructType = STAGE_SCHEMA, replace: bool = True) -> None:
    """Create the database and its seven empty typed tables.

    With ``replace`` existing tables are dropped and made anew; otherwise an
    existing table keeps its rows and schema.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, fields in WAREHOUSE_TABLES.items():
        schema = stage_schema if table == "stage_yellow_taxi_data" else T.StructType([T.StructField(n, t, True) for n, t in fields])
        qualified = f"`{database}`.`{table}`"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if not spark.catalog.tableExists(qualified):
            _create_empty(spark, database, table, schema)


def _create_empty(spark: SparkSession, database: str, table: str, schema: T.StructType) -> None:
    """Create one table. Files that an earlier catalog left in its usual folder stay there unread: the table gets a new folder beside it."""
    name = f"{database}.{table}"
    try:
        spark.catalog.createTable(name, source="parquet", schema=schema)
    except SparkRuntimeException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        spark.catalog.createTable(name, path=f"{folder}/{table}-{uuid.uuid4().hex[:12]}", source="parquet", schema=schema)


def fill_tables(wh: Warehouse, database: str) -> None:
    """Write the warehouse's current state into the named tables.

    Each table is overwritten as a whole, so a repeated call leaves the same rows.
    The dimensions come before the facts that refer to them, and the stage, whose
    rows then show as processed, last.
    """
    frames: dict[str, DataFrame] = {t: wh.table(t) for t in WAREHOUSE_TABLES if t.startswith("dim_")}
    frames |= {"fact_taxi_trips": wh.fact_table(), "stage_yellow_taxi_data": wh.stage_view()}
    for table, rows in frames.items():
        typed_select(rows, WAREHOUSE_TABLES[table]).write.insertInto(f"`{database}`.`{table}`", overwrite=True)


# Every fact with what its keys stand for, as an analyst would ask for it.
NAMED_TRIPS_QUERY = """SELECT r.fecha_completa AS hora_recogida, d.fecha_completa AS hora_destino,
  zr.zona AS zona_recogida, zr.distrito AS distrito_recogida, zd.zona AS zona_destino, zd.distrito AS distrito_destino,
  v.proveedor_nombre, p.metodo_pago_nombre, t.tarifa_tipo, f.monto_total_usd
FROM {database}.fact_taxi_trips f
JOIN {database}.dim_tiempo r ON f.tiempo_recogida_id = r.tiempo_id
JOIN {database}.dim_tiempo d ON f.tiempo_destino_id = d.tiempo_id
JOIN {database}.dim_ubicacion zr ON f.ubicacion_recogida_id = zr.ubicacion_id
JOIN {database}.dim_ubicacion zd ON f.ubicacion_destino_id = zd.ubicacion_id
JOIN {database}.dim_proveedor v ON f.proveedor_id = v.proveedor_id
JOIN {database}.dim_pago p ON f.pago_id = p.pago_id
JOIN {database}.dim_tarifa t ON f.tarifa_id = t.tarifa_id"""
