"""Data-quality and integrity checks of the stage and the star.

Parquet enforces no key or constraint, so the warehouse states its rules as
checks that count violations. Every check is one aggregate pass; checks
against a dimension first collapse the fact to one row per key value, so
the join that finds unmatched keys is small at any fact size.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.numeric import exact_sum, rounded_mean
from tripstar.operators.common import maybe_broadcast
from tripstar.schemas import DECIMAL_MEASURES
from tripstar.seeds import METRIC_LABELS, ORPHAN_LABELS, ROW_COUNT_LABELS

METRIC_TYPE = T.DecimalType(16, 6)
REPORT_VALUE = T.DecimalType(20, 6)


def _flag_count(cond: Column) -> Column:
    """SUM(CASE WHEN cond THEN 1 ELSE 0 END): NULL on an empty table."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def stage_profile(stage: DataFrame) -> DataFrame:
    """Null vendor, pickup time and pickup zone; distance and total NULL or negative."""
    return stage.agg(
        _flag_count(F.col("VendorID").isNull()).alias("null_vendor"),
        _flag_count(F.col("tpep_pickup_datetime").isNull()).alias("null_pickup_time"),
        _flag_count(F.col("PULocationID").isNull()).alias("null_pickup_location"),
        _flag_count(F.col("trip_distance").isNull() | (F.col("trip_distance") < 0)).alias("invalid_distance"),
        _flag_count(F.col("total_amount").isNull() | (F.col("total_amount") < 0)).alias("invalid_amount"),
    )


def stage_row_count(stage: DataFrame) -> DataFrame:
    return stage.agg(F.count(F.lit(1)).cast("long").alias("total_registros"))


def backlog_rows(stage: DataFrame) -> DataFrame:
    """Stage rows still unprocessed (procesado false) that have both times.

    ``stage`` must carry the effective ``procesado`` flag (input flag or
    ledger); NULL counts as processed.
    """
    return stage.where(
        (F.col("procesado") == F.lit(False))
        & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
    )


def unresolved_keys(facts: DataFrame, checks: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Count fact rows whose foreign key is NULL or matches no dimension row.

    ``checks`` lists (label, fact column, dimension, dimension key). The fact
    is scanned once: every key value is tagged with its label and collapsed
    to one row per (label, value) before it meets the dimension keys.
    Returns (label, violations) for every check, zeros included.
    """
    tagged = F.explode(
        F.array(*[F.struct(F.lit(lbl).alias("label"), F.col(col).cast("long").alias("k"))
                  for lbl, col, _, _ in checks])
    )
    per_value = facts.select(tagged.alias("t")).groupBy("t.label", "t.k").agg(
        F.count(F.lit(1)).alias("n")
    )
    keys = reduce(
        DataFrame.unionByName,
        [
            dim.select(F.lit(lbl).alias("label"), F.col(key).cast("long").alias("k")).distinct()
            for lbl, _, dim, key in checks
        ],
    ).withColumn("_hit", F.lit(True))
    missing = (
        per_value.join(keys, ["label", "k"], "left")
        .where(F.col("_hit").isNull())
        .groupBy("label")
        .agg(F.sum("n").alias("violations"))
    )
    spark = facts.sparkSession
    labels = spark.createDataFrame([(lbl, i) for i, (lbl, _, _, _) in enumerate(checks)], "label string, pos int")
    return (
        labels.join(missing, "label", "left")
        .select("label", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"), "pos")
        .orderBy("pos")
        .drop("pos")
    )


def orphan_report(facts: DataFrame, calendar: DataFrame, zones: DataFrame) -> DataFrame:
    """Facts with no calendar row for the pickup time and no zone row for the pickup zone."""
    counts = unresolved_keys(
        facts,
        [
            (ORPHAN_LABELS["pickup_time"], "tiempo_recogida_id", calendar, "tiempo_id"),
            (ORPHAN_LABELS["pickup_zone"], "ubicacion_recogida_id", zones, "ubicacion_id"),
        ],
    )
    return counts.select(F.col("label").alias("mensaje"), F.col("violations").alias("cantidad"))


def foreign_key_check(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """All seven foreign keys of the fact against their dimensions."""
    counts = unresolved_keys(
        facts,
        [
            ("tiempo_recogida_id", "tiempo_recogida_id", dims["dim_tiempo"], "tiempo_id"),
            ("tiempo_destino_id", "tiempo_destino_id", dims["dim_tiempo"], "tiempo_id"),
            ("ubicacion_recogida_id", "ubicacion_recogida_id", dims["dim_ubicacion"], "ubicacion_id"),
            ("ubicacion_destino_id", "ubicacion_destino_id", dims["dim_ubicacion"], "ubicacion_id"),
            ("proveedor_id", "proveedor_id", dims["dim_proveedor"], "proveedor_id"),
            ("pago_id", "pago_id", dims["dim_pago"], "pago_id"),
            ("tarifa_id", "tarifa_id", dims["dim_tarifa"], "tarifa_id"),
        ],
    )
    return counts.select(F.col("label").alias("fk_column"), "violations")


def metric_report(facts: DataFrame) -> DataFrame:
    """Mean distance, duration and total of the facts as three labelled rows."""
    agg = facts.agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("distancia_millas")).alias("d"),
        F.sum(F.col("duracion_minutos").cast("long")).alias("m"),
        exact_sum(F.col("monto_total_usd")).alias("t"),
    ).select(
        rounded_mean("d", "n", 6, 16).alias("d"),
        rounded_mean("m", "n", 4, 16).cast(METRIC_TYPE).alias("m"),
        rounded_mean("t", "n", 6, 16).alias("t"),
    )
    rows = F.array(
        F.struct(F.lit(METRIC_LABELS["distance"]).alias("metrica"), F.col("d").alias("valor")),
        F.struct(F.lit(METRIC_LABELS["duration"]).alias("metrica"), F.col("m").alias("valor")),
        F.struct(F.lit(METRIC_LABELS["total"]).alias("metrica"), F.col("t").alias("valor")),
    )
    return agg.select(F.inline(rows))


def row_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the five dimensions and the fact, as labelled rows."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).cast("long").alias("registros")).select(
            F.lit(label).alias("dimension"), "registros"
        )
        for name, label in ROW_COUNT_LABELS
    ]
    return reduce(DataFrame.unionByName, parts)


def unique_key_check(keys: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every key value that occurs more than once (and every NULL key), per
    (table, key column)."""
    parts = [
        df.groupBy(F.col(col).alias("k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | F.col("k").isNull())
        .select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("key_column"),
            F.col("k").cast("string").alias("key_value"),
            F.col("occurrences").cast("long").alias("occurrences"),
        )
        for table, df, col in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def _rule_rows(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    counted = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in rules.items()])
    return counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                             F.col(name).alias("violations"))
                    for name in rules
                ]
            )
        )
    )


def domain_check(facts: DataFrame, stage: DataFrame) -> DataFrame:
    """Violations of the declared column rules of the fact and the stage."""
    keys = ["tiempo_recogida_id", "tiempo_destino_id", "ubicacion_recogida_id",
            "ubicacion_destino_id", "proveedor_id", "pago_id", "tarifa_id"]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    fact_rules = {
        "keys_not_null": any_null,
        "duracion_unsigned": F.col("duracion_minutos") < 0,
        "pasajeros_range": ~F.col("pasajeros_cantidad").between(0, 255),
        "flag_length": F.char_length("store_and_fwd_flag") > 1,
    }
    stage_rules = {
        "flag_length": F.char_length("store_and_fwd_flag") > 1,
        "passenger_range": ~F.col("passenger_count").between(0, 255),
    }
    return _rule_rows(facts, "fact_taxi_trips", fact_rules).unionByName(
        _rule_rows(stage, "stage_yellow_taxi_data", stage_rules)
    )


def duplicate_stage_rows(stage: DataFrame, csv_columns: list[str]) -> DataFrame:
    """Groups of stage rows equal in source file and all CSV fields (NULL equals
    NULL): first stage_id, copies and file, for groups of two or more.

    Most trips are unlike any other. A count per hash of the fields, which takes a
    fraction of the memory, leaves them out before the fields themselves are grouped.
    """
    fields = ["archivo_origen", *csv_columns]
    hashed = stage.withColumn("_hash", F.xxhash64(*fields))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash").persist()
    return (
        hashed.join(maybe_broadcast(repeated, repeated.count()), "_hash", "left_semi")
        .groupBy(*fields)
        .agg(F.min("stage_id").alias("first_stage_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_stage_id", F.col("copies").cast("long").alias("copies"), "archivo_origen")
    )


def rows_per_source_file(stage: DataFrame) -> DataFrame:
    """Rows, processed rows, stage_id span and latest load time per source file."""
    return stage.groupBy("archivo_origen").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("procesado")).cast("long").alias("processed"),
        F.min("stage_id").alias("first_stage_id"),
        F.max("stage_id").alias("last_stage_id"),
        F.max("fecha_carga").alias("last_loaded"),
    )


def reject_reasons_by_file(outcomes: DataFrame, loader: str) -> DataFrame:
    """Rejected rows per source file and reason of one load's classified outcomes."""
    return (
        outcomes.where(F.col("reason").isNotNull())
        .groupBy("archivo_origen", "reason")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(loader).alias("loader"), "archivo_origen", "reason", "rows")
    )


def late_pickups_by_file(stage: DataFrame, strict_rows: Column, first: date, last: date) -> DataFrame:
    """Per source file: rows, pickups before the file's month, pickups in a far year, and rows a strict load rejects for time.

    A pickup two or more years away from the file's year counts as far and not as
    before the month. Both are NULL if the file name has no month. ``strict_rows``
    tells which rows the strict load takes; it rejects those with a pickup or
    drop-off outside the calendar, ``first`` to ``last``.
    """
    pickup = F.col("tpep_pickup_datetime")
    month = F.concat(F.regexp_extract("archivo_origen", r"(\d{4}-\d{2})", 1), F.lit("-01")).try_cast("timestamp_ntz")
    far = F.abs(F.year(pickup) - F.year("_month")) >= 2
    outside = lambda ts: ~F.to_date(ts).between(F.lit(first), F.lit(last))
    late = strict_rows & (outside("tpep_pickup_datetime") | outside("tpep_dropoff_datetime"))
    counts = stage.withColumn("_month", month).groupBy("archivo_origen").agg(
        F.count(F.lit(1)).cast("long").alias("filas"),
        F.count_if(~far & (pickup < F.col("_month"))).alias("_before"),
        F.count_if(far).alias("_far"),
        F.count_if(late).cast("long").alias("rechazos_tiempo"),
        F.max("_month").alias("_month"),
    )
    known = lambda name: F.when(F.col("_month").isNotNull(), F.col(name)).cast("long")
    return counts.select("archivo_origen", "filas", known("_before").alias("antes_del_mes"), known("_far").alias("anio_lejano"), "rechazos_tiempo")


def total_reconciliation(outcomes: DataFrame, loader: str) -> DataFrame:
    """Per source file: loaded trips whose total differs from the sum of its parts, and by how much."""
    parts = reduce(lambda a, b: a + b, [F.col(c) for c in DECIMAL_MEASURES if c not in ("distancia_millas", "monto_total_usd")])
    money = T.DecimalType(18, 2)
    gap = (F.col("monto_total_usd") - parts).cast(money)
    return outcomes.where(F.col("reason").isNull()).select("archivo_origen", gap.alias("_gap")).groupBy("archivo_origen").agg(
        F.count(F.lit(1)).cast("long").alias("viajes"),
        F.count_if(F.col("_gap") != 0).cast("long").alias("descuadrados"),
        F.sum("_gap").cast(money).alias("diferencia_neta"),
        F.sum(F.abs("_gap")).cast(money).alias("diferencia_absoluta"),
    ).select(F.lit(loader).alias("loader"), "archivo_origen", "viajes", "descuadrados", "diferencia_neta", "diferencia_absoluta")
