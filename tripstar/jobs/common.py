"""Shared set-up of the jobs: the in-memory star and the stored warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import dimensions as dims
from tripstar.operators.calendar_dim import DayKeys, build_time_dimension, day_count, file_month_range
from tripstar.operators.loader import LENIENT, LoadDimensions, LoadRules, classify, eligible_rows, loaded
from tripstar.plans import loading
from tripstar.plans.warehouse import Warehouse
from tripstar.schemas import FACT_VIEW_COLUMNS
from tripstar.session import DEFAULT_LOAD_TIME, new_run_dir
from tripstar.sources import tables


@dataclass
class Star:
    """The star schema as DataFrames: stage, five dimensions and classified outcomes."""

    stage: DataFrame
    calendar: DataFrame
    zones: DataFrame
    payments: DataFrame
    vendors: DataFrame
    rates: DataFrame
    timed_outcomes: DataFrame
    rules: LoadRules

    @property
    def outcomes(self) -> DataFrame:
        return self.timed_outcomes.drop("tpep_pickup_datetime")

    @property
    def facts(self) -> DataFrame:
        return loaded(self.outcomes)

    @property
    def timed_facts(self) -> DataFrame:
        """The facts with their exact pickup time."""
        return self.timed_outcomes.where(F.col("reason").isNull()).select(*FACT_VIEW_COLUMNS, "tpep_pickup_datetime")

    def dimension(self, table: str) -> DataFrame:
        return {
            "dim_tiempo": self.calendar,
            "dim_ubicacion": self.zones,
            "dim_pago": self.payments,
            "dim_proveedor": self.vendors,
            "dim_tarifa": self.rates,
        }[table]


def star_dimensions(
    spark: SparkSession,
    stage: DataFrame,
    lookup: DataFrame,
    members: DataFrame,
    rules: LoadRules,
    at: datetime,
    calendar: tuple[date, date] | None = None,
    origin: datetime | None = None,
) -> dict[str, DataFrame]:
    """The five dimensions a load over ``stage`` uses, built without writing."""
    start, end = calendar or file_month_range(stage)
    zones = dims.load_zone_dimension(None, lookup, stage, at)
    codes = dims.load_code_dimensions({}, members, at)
    if rules is LENIENT:
        codes["dim_proveedor"] = dims.add_lenient_vendors(codes["dim_proveedor"], at)
        codes["dim_tarifa"] = dims.add_unknown_rate(codes["dim_tarifa"], at)
    # The zones carry a scan of the trips (their placeholder ids) and are
    # looked up twice, by pickup and by drop-off. The small result (at most
    # one row per SMALLINT zone id) is cached once, so that scan does not run
    # once per lookup; a lost cache block is simply recomputed.
    zones = zones.persist()
    zones.count()
    return {
        "dim_tiempo": build_time_dimension(spark, start, end, at, origin=origin),
        "dim_ubicacion": zones,
        **codes,
    }


def build_star(
    spark: SparkSession,
    stage: DataFrame,
    lookup: DataFrame,
    members: DataFrame,
    rules: LoadRules,
    at: datetime = DEFAULT_LOAD_TIME,
    calendar: tuple[date, date] | None = None,
    origin: datetime | None = None,
) -> Star:
    """Dimensions and classified outcomes of one load over ``stage``, all lazy."""
    calendar = calendar or file_month_range(stage)
    d = star_dimensions(spark, stage, lookup, members, rules, at, calendar, origin)
    start, end = calendar or file_month_range(stage)
    load_dims = LoadDimensions(
        days=DayKeys.of(d["dim_tiempo"], day_count(start, end)),
        zones=d["dim_ubicacion"],
        vendors=d["dim_proveedor"],
        payments=d["dim_pago"],
        rates=d["dim_tarifa"],
    )
    outcomes = classify(eligible_rows(stage, rules), load_dims, rules, at, keep_pickup=True)
    return Star(stage, d["dim_tiempo"], d["dim_ubicacion"], d["dim_pago"], d["dim_proveedor"],
                d["dim_tarifa"], outcomes, rules)


def trip_star(spark: SparkSession, sf_dir: str, rules: LoadRules, at: datetime = DEFAULT_LOAD_TIME) -> Star:
    """The star over ``trip_records`` with its zone lookup and code list."""
    return build_star(
        spark,
        tables.trip_stage(spark, sf_dir),
        tables.zone_lookup(spark, sf_dir),
        tables.code_members(spark, sf_dir),
        rules,
        at,
    )


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, purpose))


def loaded_warehouse(
    spark: SparkSession, sf_dir: str, rules: LoadRules, purpose: str, at: datetime = DEFAULT_LOAD_TIME
) -> Warehouse:
    """A fresh stored warehouse over ``trip_records``: calendar of the files'
    months, zones, code dimensions, then one load with ``rules``."""
    wh = new_warehouse(spark, purpose)
    wh.attach("stage", f"{sf_dir.rstrip('/')}/trip_records.parquet")
    loading.build_star(wh, tables.zone_lookup(spark, sf_dir), tables.code_members(spark, sf_dir), at)
    if rules is LENIENT:
        loading.seed_lenient_members(wh, at)
    loading.load_pending(wh, rules, at)
    return wh


def stored_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.table(t) for t in ("dim_tiempo", "dim_ubicacion", "dim_pago", "dim_proveedor", "dim_tarifa")}


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL over the input tables (registered as views by their names) that
# states what the load jobs return. Tests compare the jobs with it. Load time
# is DEFAULT_LOAD_TIME and the calendar covers 2019-01-01 to 2019-06-30.


def rounded_mean_sql(total: str, count: str, scale: int, precision: int) -> str:
    """total / count rounded half away from zero to ``scale`` places, exactly (DuckDB)."""
    return (
        f"CAST(CASE WHEN {count} > 0 THEN sign({total}) * "
        f"((abs(CAST({total} * {10**scale} AS HUGEINT)) * 2 + {count}) // (2 * {count})) "
        f"* CAST({1 / 10**scale:.{scale}f} AS DECIMAL({scale + 1},{scale})) END AS DECIMAL({precision},{scale}))"
    )


def outcomes_sql(
    rules: str,
    stage: str = "trip_records",
    start: str = "2019-01-01 00:00:00",
    end: str = "TIMESTAMP '2019-07-01 00:00:00'",
    zone_ids: str = "SELECT CAST(LocationID AS INTEGER) AS id FROM zone_lookup",
    codes: str = "code_members",
    extra_filter: str = "",
) -> str:
    """CTEs ``outcomes`` and ``facts`` of one load (DuckDB).

    ``end`` is an SQL expression for the first minute after the calendar (it
    may refer to stage columns), ``zone_ids`` lists the zone lookup's ids and
    ``codes`` names a relation shaped like code_members.
    """
    lenient = rules == "lenient"
    grain = "hour" if lenient else "minute"
    vendor_extra = " UNION SELECT 0 UNION SELECT 4" if lenient else ""
    rate_extra = " UNION SELECT 99" if lenient else ""
    vendor_cond = " AND VendorID IS NOT NULL" if lenient else ""
    pay = "COALESCE(CAST(payment_type AS INTEGER), 5)" if lenient else "CAST(payment_type AS INTEGER)"
    rate = "COALESCE(CAST(RatecodeID AS INTEGER), 99)" if lenient else "CAST(RatecodeID AS INTEGER)"
    surcharge = "COALESCE(extra, 0)" if lenient else "COALESCE(extra, 0) + COALESCE(congestion_surcharge, 0)"
    flag = "COALESCE(store_and_fwd_flag, 'N')" if lenient else "store_and_fwd_flag"

    def key(ts: str) -> str:
        return (
            f"CASE WHEN {ts} >= TIMESTAMP '{start}' AND {ts} < {end} "
            f"THEN CAST(date_diff('minute', TIMESTAMP '{start}', date_trunc('{grain}', {ts})) + 1 AS BIGINT) END"
        )

    money = ["d", "fare", "recargo", "mta", "tip", "tolls", "impr", "total"]
    out_of_range = " OR ".join(f"abs({m}) >= 1000000" for m in money)
    return f"""
zone_ids AS (
  {zone_ids}
  UNION SELECT CAST(PULocationID AS INTEGER) FROM {stage} WHERE PULocationID IS NOT NULL
  UNION SELECT CAST(DOLocationID AS INTEGER) FROM {stage} WHERE DOLocationID IS NOT NULL),
vendor_ids AS (SELECT DISTINCT code AS id FROM {codes} WHERE dimension = 'vendor'{vendor_extra}),
payment_ids AS (SELECT DISTINCT code AS id FROM {codes} WHERE dimension = 'payment'),
rate_ids AS (SELECT DISTINCT code AS id FROM {codes} WHERE dimension = 'rate'{rate_extra}),
eligible AS (
  SELECT * FROM {stage}
  WHERE procesado = false AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL{vendor_cond}{extra_filter}),
measured AS (
  SELECT stage_id, archivo_origen, tpep_pickup_datetime,
    {key('tpep_pickup_datetime')} AS tiempo_recogida_id,
    {key('tpep_dropoff_datetime')} AS tiempo_destino_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    CAST(VendorID AS INTEGER) AS vendor_id,
    {pay} AS payment_type,
    {rate} AS rate_code_id,
    CAST(trunc(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0) AS BIGINT) AS dur,
    COALESCE(trip_distance, 0) AS d, COALESCE(fare_amount, 0) AS fare, {surcharge} AS recargo,
    COALESCE(mta_tax, 0) AS mta, COALESCE(tip_amount, 0) AS tip, COALESCE(tolls_amount, 0) AS tolls,
    COALESCE(improvement_surcharge, 0) AS impr, COALESCE(total_amount, 0) AS total,
    COALESCE(passenger_count, 1) AS pax, {flag} AS flag
  FROM eligible),
outcomes AS (
  SELECT *, CASE
    WHEN tiempo_recogida_id IS NULL OR tiempo_destino_id IS NULL THEN 'time'
    WHEN pickup_location_id NOT IN (SELECT id FROM zone_ids) OR dropoff_location_id NOT IN (SELECT id FROM zone_ids) THEN 'zone'
    WHEN vendor_id IS NULL OR vendor_id NOT IN (SELECT id FROM vendor_ids) THEN 'vendor'
    WHEN payment_type IS NULL OR payment_type NOT IN (SELECT id FROM payment_ids) THEN 'payment'
    WHEN rate_code_id IS NULL OR rate_code_id NOT IN (SELECT id FROM rate_ids) THEN 'rate'
    WHEN {out_of_range} OR pax NOT BETWEEN 0 AND 255 OR dur NOT BETWEEN -2147483648 AND 2147483647 THEN 'range'
  END AS reason
  FROM measured),
facts AS (
  SELECT stage_id, tiempo_recogida_id, tiempo_destino_id, pickup_location_id, dropoff_location_id,
    vendor_id, payment_type, rate_code_id, CAST(dur AS INTEGER) AS duracion_minutos,
    CAST(d AS DECIMAL(8,2)) AS distancia_millas, CAST(fare AS DECIMAL(8,2)) AS tarifa_base_usd,
    CAST(recargo AS DECIMAL(8,2)) AS recargo_usd, CAST(mta AS DECIMAL(8,2)) AS impuesto_mta_usd,
    CAST(tip AS DECIMAL(8,2)) AS propina_usd, CAST(tolls AS DECIMAL(8,2)) AS peaje_usd,
    CAST(impr AS DECIMAL(8,2)) AS mejora_recargo_usd, CAST(total AS DECIMAL(8,2)) AS monto_total_usd,
    CAST(pax AS INTEGER) AS pasajeros_cantidad, flag AS store_and_fwd_flag,
    tpep_pickup_datetime AS pickup_ts
  FROM outcomes WHERE reason IS NULL)"""


# CTEs ``outcomes`` (every eligible row with its reason, NULL when loaded)
# and ``facts`` (loaded rows with natural codes, plus ``pickup_ts``) of one
# load over trip_records with the strict or the lenient rules.
STRICT_LOAD_CTES = outcomes_sql("strict")
LENIENT_LOAD_CTES = outcomes_sql("lenient")

FACT_VIEW_SELECT = """SELECT stage_id, tiempo_recogida_id, tiempo_destino_id, pickup_location_id,
  dropoff_location_id, vendor_id, payment_type, rate_code_id, duracion_minutos, distancia_millas,
  tarifa_base_usd, recargo_usd, impuesto_mta_usd, propina_usd, peaje_usd, mejora_recargo_usd,
  monto_total_usd, pasajeros_cantidad, store_and_fwd_flag FROM facts"""

# Vendor names of the lenient load: latest listed name per vendor code, plus
# the two vendors the lenient rules add.
LENIENT_VENDOR_NAMES_CTE = """vendor_names AS (
  SELECT vendor_id, proveedor_nombre FROM (
    SELECT CAST(code AS INTEGER) AS vendor_id, name AS proveedor_nombre,
      row_number() OVER (PARTITION BY code ORDER BY listed_at DESC, member_id DESC) AS rn
    FROM code_members WHERE dimension = 'vendor') WHERE rn = 1
  UNION ALL SELECT 0, 'Proveedor Desconocido' WHERE 0 NOT IN (SELECT code FROM code_members WHERE dimension = 'vendor')
  UNION ALL SELECT 4, 'Otro Proveedor' WHERE 4 NOT IN (SELECT code FROM code_members WHERE dimension = 'vendor'))"""

# Zone names and borough of the lenient load's zone dimension: the lookup plus
# placeholders for the staged zones it lacks; ``es_aeropuerto`` by name.
ZONE_NAMES_CTE = """zone_names AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Zone AS zona, Borough AS distrito,
    COALESCE(strip_accents(lower(Zone)) LIKE '%airport%', false) AS es_aeropuerto
  FROM zone_lookup
  UNION ALL
  SELECT id, 'Zona ' || CAST(id AS VARCHAR), 'Desconocido', false FROM (
    SELECT CAST(PULocationID AS INTEGER) AS id FROM trip_records WHERE PULocationID IS NOT NULL
    UNION SELECT CAST(DOLocationID AS INTEGER) FROM trip_records WHERE DOLocationID IS NOT NULL)
  WHERE id NOT IN (SELECT LocationID FROM zone_lookup))"""

# Latest listed name of every payment and rate code (rate 99 added, as the
# lenient load does).
CODE_NAMES_CTE = """latest_names AS (
  SELECT dimension, CAST(code AS INTEGER) AS code, name FROM (
    SELECT dimension, code, name,
      row_number() OVER (PARTITION BY dimension, code ORDER BY listed_at DESC, member_id DESC) AS rn
    FROM code_members) WHERE rn = 1
  UNION ALL SELECT 'rate', 99, 'Desconocido'
  WHERE 99 NOT IN (SELECT code FROM code_members WHERE dimension = 'rate'))"""
