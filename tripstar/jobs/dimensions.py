"""Dimension jobs: zones, code lists, surrogate keys and audit stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.common import new_warehouse
from tripstar.operators import dimensions as dims
from tripstar.plans import loading
from tripstar.session import DEFAULT_LOAD_TIME
from tripstar.sources import tables

# Load times of the three runs in dimension_audit_stamps.
AUDIT_RUN_TIMES = (datetime(2019, 7, 1), datetime(2019, 7, 2), datetime(2019, 7, 3))
# Load time of the zone change feed in zone_dimension_upsert.
ZONE_UPDATE_TIME = datetime(2019, 7, 2, 0, 0, 0)


def zone_dimension_seed(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The zone lookup as a zone dimension (no placeholders)."""
    seeded = dims.new_dimension(dims.zone_members(tables.zone_lookup(spark, sf_dir)), dims.ZONES, at)
    return seeded.select(*[n for n, _ in dims.ZONES.fields[:6]])


def zone_inferred_members(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Placeholder members for trip zones the lookup lacks, keyed above the seeded zones."""
    seeded = dims.new_dimension(dims.zone_members(tables.zone_lookup(spark, sf_dir)), dims.ZONES, at)
    new = dims.inferred_zone_members(seeded, tables.trip_stage(spark, sf_dir), at)
    return new.select(*[n for n, _ in dims.ZONES.fields[:6]])


def zone_dimension_load(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Write dim_ubicacion: the lookup plus placeholders for every staged zone."""
    wh = new_warehouse(spark, "zones")
    zones = loading.build_zones(wh, tables.zone_lookup(spark, sf_dir), tables.trip_stage(spark, sf_dir), at)
    return zones.select(*[n for n, _ in dims.ZONES.fields[:6]])


def zone_dimension_upsert(
    spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME, update_at: datetime = ZONE_UPDATE_TIME
) -> DataFrame:
    """Load the zones, then apply the zone change feed as a new version."""
    wh = new_warehouse(spark, "zones")
    zones = loading.build_zones(wh, tables.zone_lookup(spark, sf_dir), tables.trip_stage(spark, sf_dir), at)
    changed = wh.publish("dim_ubicacion", dims.apply_zone_changes(zones, tables.zone_updates(spark, sf_dir), update_at))
    return changed.select(*[n for n, _ in dims.ZONES.fields[:6]])


def _code_dimension(spark: SparkSession, sf_dir: str, spec: dims.DimensionSpec, members_of, at: datetime) -> DataFrame:
    rows = members_of(tables.code_members(spark, sf_dir))
    dim = dims.new_dimension(rows, spec, at, unique=True)
    return dim.select(*[n for n, _ in spec.fields if n not in ("creacion_fecha", "actualizacion_fecha")])


def payment_dimension(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The payment-method dimension from the payment code list."""
    return _code_dimension(spark, sf_dir, dims.PAYMENTS, dims.payment_members, at)


def vendor_dimension(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The vendor dimension from the vendor code list."""
    return _code_dimension(spark, sf_dir, dims.VENDORS, dims.vendor_members, at)


def rate_dimension(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The rate-code dimension from the rate code list."""
    return _code_dimension(spark, sf_dir, dims.RATES, dims.rate_members, at)


def code_dimensions_load(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Write the payment, vendor and rate dimensions; list their members in one table."""
    wh = new_warehouse(spark, "code-dimensions")
    built = loading.build_code_dimensions(wh, tables.code_members(spark, sf_dir), at)
    nul_s, nul_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    pay = built["dim_pago"].select(
        F.lit("payment").alias("dimension"), F.col("payment_type").alias("code"),
        F.col("metodo_pago_nombre").alias("name"), nul_s.alias("description"),
        F.col("es_electronico").alias("electronic"), F.col("pago_id").alias("surrogate_id"))
    ven = built["dim_proveedor"].select(
        F.lit("vendor").alias("dimension"), F.col("vendor_id").alias("code"),
        F.col("proveedor_nombre").alias("name"), nul_s.alias("description"), nul_b.alias("electronic"),
        F.col("proveedor_id").alias("surrogate_id"))
    rat = built["dim_tarifa"].select(
        F.lit("rate").alias("dimension"), F.col("rate_code_id").alias("code"),
        F.col("tarifa_tipo").alias("name"), F.col("tarifa_descripcion").alias("description"),
        nul_b.alias("electronic"), F.col("tarifa_id").alias("surrogate_id"))
    return pay.unionByName(ven).unionByName(rat)


def insert_missing_vendors(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Write the vendor dimension with the unknown (0) and other (4) vendors added."""
    wh = new_warehouse(spark, "vendors")
    loading.build_code_dimensions(wh, tables.code_members(spark, sf_dir), at)
    vendors = wh.publish("dim_proveedor", dims.add_lenient_vendors(wh.table("dim_proveedor"), at))
    return vendors.select("proveedor_id", "vendor_id", "proveedor_nombre")


def surrogate_key_assignment(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Zone keys after a load of January's trips and after a second load of all trips."""
    wh = new_warehouse(spark, "zone-keys")
    lookup = tables.zone_lookup(spark, sf_dir)
    stage = tables.trip_stage(spark, sf_dir)
    first = loading.build_zones(wh, lookup, stage.where(F.month("tpep_pickup_datetime") == 1), at)
    first_keys = first.select("location_id", F.col("ubicacion_id").alias("first_key"))
    final = loading.build_zones(wh, lookup, stage, at)
    return final.select("location_id", F.col("ubicacion_id").alias("final_key")).join(
        first_keys, "location_id", "left"
    ).select("location_id", "first_key", "final_key")


def dimension_audit_stamps(
    spark: SparkSession, sf_dir: str, times: tuple[datetime, datetime, datetime] = AUDIT_RUN_TIMES
) -> DataFrame:
    """Creation and update times after a zone load at t1 and the change feed at t2 and t3."""
    t1, t2, t3 = times
    wh = new_warehouse(spark, "zone-audit")
    loading.build_zones(wh, tables.zone_lookup(spark, sf_dir), tables.trip_stage(spark, sf_dir), t1)
    feed = tables.zone_updates(spark, sf_dir)
    for t in (t2, t3):
        wh.publish("dim_ubicacion", dims.apply_zone_changes(wh.table("dim_ubicacion"), feed, t))
    return wh.table("dim_ubicacion").select("location_id", "creacion_fecha", "actualizacion_fecha")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_AIRPORT = "COALESCE(strip_accents(lower({z})) LIKE '%airport%', false)"

ZONE_DIMENSION_SEED_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY LocationID) AS BIGINT) AS ubicacion_id,
  CAST(LocationID AS INTEGER) AS location_id, Zone AS zona, Borough AS distrito, service_zone AS servicio_zona,
  {_AIRPORT.format(z='Zone')} AS es_aeropuerto
FROM zone_lookup"""


def _placeholders_sql(trip_filter: str, key_base: str, exclude: str) -> str:
    return f"""SELECT CAST({key_base} + row_number() OVER (ORDER BY id) AS BIGINT) AS ubicacion_id, id AS location_id,
  'Zona ' || CAST(id AS VARCHAR) AS zona, 'Desconocido' AS distrito, CAST(NULL AS VARCHAR) AS servicio_zona,
  false AS es_aeropuerto
FROM (SELECT DISTINCT id FROM (
        SELECT CAST(PULocationID AS INTEGER) AS id FROM trip_records WHERE {trip_filter}
        UNION ALL SELECT CAST(DOLocationID AS INTEGER) FROM trip_records WHERE {trip_filter})
      WHERE id IS NOT NULL AND id NOT IN ({exclude}))"""


ZONE_INFERRED_MEMBERS_SQL = _placeholders_sql(
    "true", "(SELECT count(*) FROM zone_lookup)", "SELECT LocationID FROM zone_lookup"
)
ZONE_DIMENSION_LOAD_SQL = f"{ZONE_DIMENSION_SEED_SQL}\nUNION ALL\n{ZONE_INFERRED_MEMBERS_SQL}"

LATEST_ZONE_CHANGES_CTE = """changes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY updated_at DESC, update_id DESC) AS rn
                 FROM zone_updates) WHERE rn = 1)"""

ZONE_DIMENSION_UPSERT_SQL = f"""WITH loaded AS ({ZONE_DIMENSION_LOAD_SQL}), {LATEST_ZONE_CHANGES_CTE}
SELECT l.ubicacion_id, l.location_id,
  CASE WHEN c.LocationID IS NOT NULL THEN c.Zone ELSE l.zona END AS zona,
  CASE WHEN c.LocationID IS NOT NULL THEN c.Borough ELSE l.distrito END AS distrito,
  l.servicio_zona, l.es_aeropuerto
FROM loaded l LEFT JOIN changes c ON c.LocationID = l.location_id
UNION ALL
SELECT CAST((SELECT max(ubicacion_id) FROM loaded) + row_number() OVER (ORDER BY LocationID) AS BIGINT),
  CAST(LocationID AS INTEGER), Zone, Borough, service_zone, {_AIRPORT.format(z='Zone')}
FROM changes WHERE LocationID NOT IN (SELECT location_id FROM loaded)"""


def _code_versions_sql(dimension: str) -> str:
    return f"""(SELECT f.code, l.name, f.description, f.electronic FROM
  (SELECT *, row_number() OVER (PARTITION BY code ORDER BY listed_at, member_id) AS rn
   FROM code_members WHERE dimension = '{dimension}') f
  JOIN (SELECT *, row_number() OVER (PARTITION BY code ORDER BY listed_at DESC, member_id DESC) AS rn
        FROM code_members WHERE dimension = '{dimension}') l ON l.code = f.code AND l.rn = 1
  WHERE f.rn = 1)"""


PAYMENT_DIMENSION_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS pago_id,
  CAST(code AS INTEGER) AS payment_type, name AS metodo_pago_nombre, COALESCE(electronic, false) AS es_electronico
FROM {_code_versions_sql('payment')}"""

VENDOR_DIMENSION_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS proveedor_id,
  CAST(code AS INTEGER) AS vendor_id, name AS proveedor_nombre
FROM {_code_versions_sql('vendor')}"""

RATE_DIMENSION_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS tarifa_id,
  CAST(code AS INTEGER) AS rate_code_id, name AS tarifa_tipo, description AS tarifa_descripcion
FROM {_code_versions_sql('rate')}"""

CODE_DIMENSIONS_LOAD_SQL = f"""SELECT 'payment' AS dimension, payment_type AS code, metodo_pago_nombre AS name,
  CAST(NULL AS VARCHAR) AS description, es_electronico AS electronic, pago_id AS surrogate_id FROM ({PAYMENT_DIMENSION_SQL})
UNION ALL SELECT 'vendor', vendor_id, proveedor_nombre, NULL, NULL, proveedor_id FROM ({VENDOR_DIMENSION_SQL})
UNION ALL SELECT 'rate', rate_code_id, tarifa_tipo, tarifa_descripcion, NULL, tarifa_id FROM ({RATE_DIMENSION_SQL})"""

INSERT_MISSING_VENDORS_SQL = f"""WITH v AS ({VENDOR_DIMENSION_SQL}),
extra AS (SELECT * FROM (VALUES (0, 'Proveedor Desconocido'), (4, 'Otro Proveedor')) AS t(vendor_id, proveedor_nombre)
          WHERE vendor_id NOT IN (SELECT vendor_id FROM v))
SELECT * FROM v
UNION ALL
SELECT CAST((SELECT COALESCE(max(proveedor_id), 0) FROM v) + row_number() OVER (ORDER BY vendor_id) AS BIGINT),
  CAST(vendor_id AS INTEGER), proveedor_nombre FROM extra"""

SURROGATE_KEY_ASSIGNMENT_SQL = f"""WITH seed AS ({ZONE_DIMENSION_SEED_SQL}),
first_run AS (
  SELECT location_id, ubicacion_id FROM seed
  UNION ALL
  SELECT location_id, ubicacion_id FROM ({_placeholders_sql(
      "month(tpep_pickup_datetime) = 1", "(SELECT count(*) FROM zone_lookup)", "SELECT LocationID FROM zone_lookup")})),
final_run AS (
  SELECT location_id, ubicacion_id FROM first_run
  UNION ALL
  SELECT location_id, ubicacion_id FROM ({_placeholders_sql(
      "true", "(SELECT max(ubicacion_id) FROM first_run)", "SELECT location_id FROM first_run")}))
SELECT f.location_id, CAST(fr.ubicacion_id AS BIGINT) AS first_key, CAST(f.ubicacion_id AS BIGINT) AS final_key
FROM final_run f LEFT JOIN first_run fr USING (location_id)"""

DIMENSION_AUDIT_STAMPS_SQL = f"""WITH loaded AS ({ZONE_DIMENSION_LOAD_SQL}), {LATEST_ZONE_CHANGES_CTE}
SELECT l.location_id, TIMESTAMP '2019-07-01 00:00:00' AS creacion_fecha,
  CASE WHEN c.LocationID IS NOT NULL AND (l.zona IS DISTINCT FROM c.Zone OR l.distrito IS DISTINCT FROM c.Borough)
       THEN TIMESTAMP '2019-07-02 00:00:00' ELSE TIMESTAMP '2019-07-01 00:00:00' END AS actualizacion_fecha
FROM loaded l LEFT JOIN changes c ON c.LocationID = l.location_id
UNION ALL
SELECT CAST(LocationID AS INTEGER), TIMESTAMP '2019-07-02 00:00:00', TIMESTAMP '2019-07-02 00:00:00'
FROM changes WHERE LocationID NOT IN (SELECT location_id FROM loaded)"""
