"""Fact-loading jobs: both rule sets, their rejects, batches, restarts,
month-by-month loads and file reloads."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.common import (
    FACT_VIEW_SELECT,
    LENIENT_LOAD_CTES,
    STRICT_LOAD_CTES,
    loaded_warehouse,
    new_warehouse,
    outcomes_sql,
    trip_star,
)
from tripstar.jobs.ingest import RELOAD_TIME, default_reload_file
from tripstar.operators.calendar_dim import DayKeys, build_time_dimension, file_month_range
from tripstar.operators.loader import (
    LENIENT,
    STRICT,
    code_columns,
    eligibility,
    eligible_rows,
    measures,
    nonconforming_values,
    pickup_window,
    take_first,
)
from tripstar.plans import loading
from tripstar.plans.warehouse import LoadInterrupted
from tripstar.schemas import FACT_VIEW_COLUMNS
from tripstar.session import DEFAULT_LOAD_TIME
from tripstar.sources import tables

# The reference run of one lenient batch: one pickup day, twenty rows.
DAILY_WINDOW = (datetime(2019, 1, 1), datetime(2019, 1, 2))
DAILY_BATCH_ROWS = 20
STRICT_BATCH_ROWS = 10_000
RESTART_BATCH_ROWS = 100_000
CALENDAR_ORIGIN = datetime(2019, 1, 1)


def _stored(spark: SparkSession, sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/trip_records.parquet"


def fact_load_strict(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the stage with the strict rules and return the fact rows (natural codes)."""
    return loaded_warehouse(spark, sf_dir, STRICT, "strict-load", at).facts()


def fact_rejects_strict(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Stage rows the strict load selects but cannot load, with the first reason."""
    return loaded_warehouse(spark, sf_dir, STRICT, "strict-load", at).rejects()


def fact_load_lenient(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the stage with the lenient rules and return the fact rows (natural codes)."""
    return loaded_warehouse(spark, sf_dir, LENIENT, "lenient-load", at).facts()


def fact_rejects_lenient(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Stage rows the lenient load selects but cannot load, with the first reason."""
    return loaded_warehouse(spark, sf_dir, LENIENT, "lenient-load", at).rejects()


def strict_eligible_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return eligible_rows(tables.trip_stage(spark, sf_dir), STRICT).select("stage_id")


def lenient_eligible_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return eligible_rows(tables.trip_stage(spark, sf_dir), LENIENT).select("stage_id")


def pickup_window_batch(
    spark: SparkSession, sf_dir: str, lo: datetime = DAILY_WINDOW[0], hi: datetime = DAILY_WINDOW[1],
    n: int = DAILY_BATCH_ROWS,
) -> DataFrame:
    """The first ``n`` lenient-eligible rows by stage_id with pickup in [lo, hi)."""
    rows = pickup_window(eligible_rows(tables.trip_stage(spark, sf_dir), LENIENT), lo, hi)
    return take_first(rows, n).select("stage_id")


def measures_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    return measures(eligible_rows(tables.trip_stage(spark, sf_dir), STRICT), STRICT)


def measures_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    return measures(eligible_rows(tables.trip_stage(spark, sf_dir), LENIENT), LENIENT)


def default_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payment and rate codes after the lenient defaults (NULL to 5 and 99)."""
    codes = code_columns(LENIENT)
    return eligible_rows(tables.trip_stage(spark, sf_dir), LENIENT).select(
        "stage_id", codes["payment_type"].alias("payment_type"), codes["rate_code_id"].alias("rate_code_id")
    )


def conform_to_fact_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(stage_id, fact column) of strict-eligible values that overflow their fact type."""
    return nonconforming_values(eligible_rows(tables.trip_stage(spark, sf_dir), STRICT), STRICT)


def strict_batch_drain(
    spark: SparkSession, sf_dir: str, batch_size: int = STRICT_BATCH_ROWS, at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load the stage strictly in committed batches of ``batch_size``; facts with their batch."""
    wh = new_warehouse(spark, "strict-drain")
    wh.attach("stage", _stored(spark, sf_dir))
    loading.build_star(wh, tables.zone_lookup(spark, sf_dir), tables.code_members(spark, sf_dir), at)
    loading.drain(wh, STRICT, batch_size, at)
    return wh.results().where(F.col("reason").isNull()).select(*FACT_VIEW_COLUMNS, "batch_id")


def fact_load_restart(
    spark: SparkSession, sf_dir: str, batch_size: int = RESTART_BATCH_ROWS, stop_at_batch: int = 1,
    at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """A strict drain stopped after writing batch ``stop_at_batch`` but before
    committing it, then run again to the end; returns the facts."""
    wh = new_warehouse(spark, "strict-restart")
    wh.attach("stage", _stored(spark, sf_dir))
    loading.build_star(wh, tables.zone_lookup(spark, sf_dir), tables.code_members(spark, sf_dir), at)
    try:
        loading.drain(wh, STRICT, batch_size, at, stop_before_commit_of=stop_at_batch)
    except LoadInterrupted:
        pass
    loading.drain(wh, STRICT, batch_size, at)
    return wh.facts()


def lenient_daily_batch(
    spark: SparkSession, sf_dir: str, lo: datetime = DAILY_WINDOW[0], hi: datetime = DAILY_WINDOW[1],
    n: int = DAILY_BATCH_ROWS, at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """One lenient batch of ``n`` rows from one pickup day; returns its facts."""
    wh = new_warehouse(spark, "lenient-batch")
    wh.attach("stage", _stored(spark, sf_dir))
    stage = wh.stage()
    start, end = file_month_range(stage)
    loading.build_calendar(wh, start, end, at)
    wh.publish("dim_ubicacion", loading.dims.load_zone_dimension(None, tables.zone_lookup(spark, sf_dir), None, at))
    loading.build_code_dimensions(wh, tables.code_members(spark, sf_dir), at)
    batch_id = loading.lenient_window_batch(wh, lo, hi, n, at)
    return wh.results().where((F.col("batch_id") == batch_id) & F.col("reason").isNull()).select(FACT_VIEW_COLUMNS)


def mark_processed_ledger(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The processing ledger after one strict load: one row per processed stage row."""
    return loaded_warehouse(spark, sf_dir, STRICT, "strict-ledger", at).processed()


def load_outcome_reconciliation(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rows per outcome of each loader over the whole stage; counts sum to the stage size."""
    parts = []
    for rules in (STRICT, LENIENT):
        star = trip_star(spark, sf_dir, rules, at)
        classified = star.outcomes.select(
            F.when(F.col("reason").isNull(), "loaded").otherwise(F.concat(F.lit("rejected:"), F.col("reason")))
            .alias("outcome")
        )
        skipped = star.stage.where(~F.coalesce(eligibility(rules), F.lit(False))).select(
            F.when(F.coalesce(F.col("procesado"), F.lit(True)), "processed_before").otherwise("pending").alias("outcome")
        )
        parts.append(
            classified.unionByName(skipped).groupBy("outcome").agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(rules.name).alias("loader"), "outcome", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def incremental_month_load(spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Stage and strictly load the source files month by month; returns the facts."""
    wh = new_warehouse(spark, "monthly-load")
    loading.incremental_month_load(
        wh, tables.trip_stage(spark, sf_dir), tables.zone_lookup(spark, sf_dir),
        tables.code_members(spark, sf_dir), STRICT, CALENDAR_ORIGIN, at,
    )
    return wh.facts()


def file_reload_retire_facts(
    spark: SparkSession, sf_dir: str, file_name: str | None = None, at: datetime = DEFAULT_LOAD_TIME,
    reload_at: datetime = RELOAD_TIME,
) -> DataFrame:
    """Strict load, reload of one file from its CSV lines, strict load again; returns the facts."""
    wh = loaded_warehouse(spark, sf_dir, STRICT, "reload", at)
    target = file_name or default_reload_file(spark, sf_dir)
    loading.reload_file(wh, tables.csv_lines(spark, sf_dir), target, reload_at)
    loading.add_zones_for(wh, wh.stage(), reload_at)
    loading.load_pending(wh, STRICT, reload_at)
    return wh.facts()


# ---------------------------------------------------------------- reference SQL (DuckDB)

FACT_LOAD_STRICT_SQL = f"WITH {STRICT_LOAD_CTES}\n{FACT_VIEW_SELECT}"
FACT_LOAD_LENIENT_SQL = f"WITH {LENIENT_LOAD_CTES}\n{FACT_VIEW_SELECT}"
FACT_REJECTS_STRICT_SQL = f"WITH {STRICT_LOAD_CTES}\nSELECT stage_id, reason FROM outcomes WHERE reason IS NOT NULL"
FACT_REJECTS_LENIENT_SQL = f"WITH {LENIENT_LOAD_CTES}\nSELECT stage_id, reason FROM outcomes WHERE reason IS NOT NULL"
FACT_LOAD_RESTART_SQL = FACT_LOAD_STRICT_SQL

STRICT_ELIGIBLE_ROWS_SQL = f"WITH {STRICT_LOAD_CTES}\nSELECT stage_id FROM eligible"
LENIENT_ELIGIBLE_ROWS_SQL = f"WITH {LENIENT_LOAD_CTES}\nSELECT stage_id FROM eligible"

PICKUP_WINDOW_BATCH_SQL = f"""WITH {LENIENT_LOAD_CTES}
SELECT stage_id FROM eligible
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-01-02 00:00:00'
ORDER BY stage_id LIMIT 20"""


def _measures_sql(ctes: str) -> str:
    money = ["d", "fare", "recargo", "mta", "tip", "tolls", "impr", "total"]
    names = ["distancia_millas", "tarifa_base_usd", "recargo_usd", "impuesto_mta_usd", "propina_usd",
             "peaje_usd", "mejora_recargo_usd", "monto_total_usd"]
    cols = ", ".join(f"TRY_CAST({m} AS DECIMAL(10,2)) AS {n}" for m, n in zip(money, names))
    return (f"WITH {ctes}\nSELECT stage_id, CAST(dur AS INTEGER) AS duracion_minutos, {cols}, "
            f"CAST(pax AS INTEGER) AS pasajeros_cantidad, flag AS store_and_fwd_flag FROM measured")


MEASURES_STRICT_SQL = _measures_sql(STRICT_LOAD_CTES)
MEASURES_LENIENT_SQL = _measures_sql(LENIENT_LOAD_CTES)

DEFAULT_CODES_SQL = f"WITH {LENIENT_LOAD_CTES}\nSELECT stage_id, payment_type, rate_code_id FROM measured"

CONFORM_TO_FACT_TYPES_SQL = f"""WITH {STRICT_LOAD_CTES}
SELECT stage_id, fact_column FROM (
  SELECT stage_id, 'duracion_minutos' AS fact_column FROM measured WHERE dur NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT stage_id, 'distancia_millas' FROM measured WHERE abs(d) >= 1000000
  UNION ALL SELECT stage_id, 'tarifa_base_usd' FROM measured WHERE abs(fare) >= 1000000
  UNION ALL SELECT stage_id, 'recargo_usd' FROM measured WHERE abs(recargo) >= 1000000
  UNION ALL SELECT stage_id, 'impuesto_mta_usd' FROM measured WHERE abs(mta) >= 1000000
  UNION ALL SELECT stage_id, 'propina_usd' FROM measured WHERE abs(tip) >= 1000000
  UNION ALL SELECT stage_id, 'peaje_usd' FROM measured WHERE abs(tolls) >= 1000000
  UNION ALL SELECT stage_id, 'mejora_recargo_usd' FROM measured WHERE abs(impr) >= 1000000
  UNION ALL SELECT stage_id, 'monto_total_usd' FROM measured WHERE abs(total) >= 1000000
  UNION ALL SELECT stage_id, 'pasajeros_cantidad' FROM measured WHERE pax NOT BETWEEN 0 AND 255)"""

STRICT_BATCH_DRAIN_SQL = f"""WITH {STRICT_LOAD_CTES},
batches AS (SELECT stage_id, CAST(1 + (row_number() OVER (ORDER BY stage_id) - 1) // 10000 AS INTEGER) AS batch_id
            FROM eligible)
{FACT_VIEW_SELECT.replace("FROM facts", ", batch_id FROM facts JOIN batches USING (stage_id)")}"""

MARK_PROCESSED_LEDGER_SQL = f"""WITH {STRICT_LOAD_CTES}
SELECT stage_id, CAST(1 AS INTEGER) AS batch_id,
  CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome,
  TIMESTAMP '2019-07-01 00:00:00' AS fecha_procesamiento
FROM outcomes"""


def _reconciliation_sql(rules: str, ctes: str) -> str:
    return f"""(WITH {ctes}
SELECT '{rules}' AS loader, outcome, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected:' || reason END AS outcome FROM outcomes
  UNION ALL
  SELECT CASE WHEN procesado IS NULL OR procesado THEN 'processed_before' ELSE 'pending' END
  FROM trip_records WHERE stage_id NOT IN (SELECT stage_id FROM eligible))
GROUP BY 1, 2)"""


LOAD_OUTCOME_RECONCILIATION_SQL = (
    _reconciliation_sql("strict", STRICT_LOAD_CTES) + "\nUNION ALL\n" + _reconciliation_sql("lenient", LENIENT_LOAD_CTES)
)

LENIENT_DAILY_BATCH_SQL = f"""WITH {LENIENT_LOAD_CTES},
batch AS (
  SELECT stage_id FROM eligible
  WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-01-02 00:00:00'
  ORDER BY stage_id LIMIT 20)
{FACT_VIEW_SELECT} WHERE stage_id IN (SELECT stage_id FROM batch)"""

# Month by month: a row of file k resolves times against a calendar that
# ends with the month named by its file.
INCREMENTAL_MONTH_LOAD_SQL = "WITH " + outcomes_sql(
    "strict",
    end="(strptime(regexp_extract(archivo_origen, '(\\d{4}-\\d{2})', 1) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH)",
    extra_filter=" AND regexp_extract(archivo_origen, '(\\d{4}-\\d{2})', 1) <> ''",
) + "\n" + FACT_VIEW_SELECT
