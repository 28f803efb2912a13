"""The minute-grain calendar dimension (dim_tiempo).

Keys are arithmetic: ``tiempo_id`` is the number of minutes since a fixed
origin plus 1, so building, extending and looking up keys never needs a global
numbering and every range maps to the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.calendar import calendar_columns
from tripstar.operators.common import maybe_broadcast, ntz
from tripstar.schemas import DIM_TIEMPO_FIELDS

MINUTES_PER_DAY = 1440


def file_month_range(stage: DataFrame) -> tuple[date, date] | None:
    """First day of the earliest and last day of the latest month (``yyyy-MM``)
    named in the stage's ``archivo_origen``; names without a month are ignored."""
    month = F.regexp_extract(F.col("archivo_origen"), r"(\d{4}-\d{2})", 1)
    row = (
        stage.select(month.alias("m"))
        .where(F.col("m") != "")
        .agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    lo_y, lo_m = (int(p) for p in row["lo"].split("-"))
    hi_y, hi_m = (int(p) for p in row["hi"].split("-"))
    start = date(lo_y, lo_m, 1)
    next_month = date(hi_y + (hi_m // 12), hi_m % 12 + 1, 1)
    return start, next_month - timedelta(days=1)


def day_count(start: date, end: date) -> int:
    return max((end - start).days + 1, 0)


def minute_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per wall-clock minute from ``start`` 00:00 to ``end`` 23:59."""
    n = day_count(start, end) * MINUTES_PER_DAY
    return spark.range(n).select(
        F.timestamp_add("MINUTE", F.col("id"), ntz(start)).alias("fecha_completa")
    )


def build_time_dimension(
    spark: SparkSession,
    start: date,
    end: date,
    at: datetime,
    origin: datetime | None = None,
) -> DataFrame:
    """dim_tiempo rows for every minute of ``start`` to ``end`` (both inclusive).

    ``origin`` fixes key 1; it defaults to ``start`` 00:00. Empty when start is
    after end.
    """
    origin = origin or datetime(start.year, start.month, start.day)
    offset = int((datetime(start.year, start.month, start.day) - origin).total_seconds() // 60)
    n = day_count(start, end) * MINUTES_PER_DAY
    minute = F.timestamp_add("MINUTE", F.col("id"), ntz(start))
    spine = spark.range(n).select(
        (F.col("id") + F.lit(offset + 1)).cast("long").alias("tiempo_id"),
        minute.alias("fecha_completa"),
    )
    attrs = calendar_columns(F.col("fecha_completa"))
    stamp = ntz(at)
    return spine.select(
        "tiempo_id",
        "fecha_completa",
        *[attrs[name].alias(name) for name, _ in DIM_TIEMPO_FIELDS[2:14]],
        F.lit(False).alias("es_feriado"),
        F.lit(None).cast("string").alias("nombre_feriado"),
        stamp.alias("creacion_fecha"),
        stamp.alias("actualizacion_fecha"),
    )


def calendar_origin(dim: DataFrame) -> datetime | None:
    """The minute that key 1 stands for, read back from an existing calendar."""
    row = dim.agg(
        F.min("tiempo_id").alias("k"), F.min_by("fecha_completa", "tiempo_id").alias("t")
    ).first()
    if row is None or row["k"] is None:
        return None
    return row["t"] - timedelta(minutes=int(row["k"]) - 1)


def extend_time_dimension(
    spark: SparkSession, dim: DataFrame, start: date, end: date, at: datetime
) -> DataFrame:
    """The calendar plus every minute of ``start`` to ``end`` it lacks.

    Existing rows, their keys and audit columns are kept; new minutes get keys
    from the calendar's own origin. A reversed or already covered range adds
    nothing.
    """
    origin = calendar_origin(dim) or datetime(start.year, start.month, start.day)
    new = build_time_dimension(spark, start, end, at, origin=origin)
    missing = new.join(dim.select("tiempo_id"), "tiempo_id", "left_anti")
    return dim.unionByName(missing)


@dataclass
class DayKeys:
    """One row per calendar day with the key of its first minute.

    Time keys resolve arithmetically from it: a minute's key is the day's first
    key plus hour * 60 + minute, and the start of its hour is the first key
    plus hour * 60. A day absent from the table resolves to NULL.
    """

    frame: DataFrame
    days: int

    @classmethod
    def of(cls, dim: DataFrame, days: int | None = None) -> "DayKeys":
        """Day table of a calendar. ``days`` is the number of days it covers
        when the caller knows it; otherwise it is counted."""
        frame = dim.groupBy(F.to_date("fecha_completa").alias("fecha")).agg(
            F.min("tiempo_id").alias("primer_tiempo_id")
        )
        return cls(frame=frame, days=frame.count() if days is None else days)

    def resolve(self, rows: DataFrame, ts_col: str, key_col: str, grain: str) -> DataFrame:
        """Add ``key_col``: the calendar key of ``ts_col`` at ``minute`` or ``hour`` grain."""
        tag = key_col
        table = maybe_broadcast(
            self.frame.select(
                F.col("fecha").alias(f"_fecha_{tag}"),
                F.col("primer_tiempo_id").alias(f"_base_{tag}"),
            ),
            self.days,
        )
        ts = F.col(ts_col)
        joined = rows.join(table, F.to_date(ts) == F.col(f"_fecha_{tag}"), "left")
        offset: Column = F.hour(ts) * 60
        if grain == "minute":
            offset = offset + F.minute(ts)
        elif grain != "hour":
            raise ValueError(f"unknown time grain {grain!r}")
        return joined.withColumn(key_col, (F.col(f"_base_{tag}") + offset).cast("long")).drop(
            f"_fecha_{tag}", f"_base_{tag}"
        )


def mark_holidays(dim: DataFrame, holidays: DataFrame, at: datetime) -> DataFrame:
    """The calendar with the minutes of every listed date marked as holiday, and no others.

    ``holidays`` has fecha, nombre, listed_at and holiday_id; of several rows for a
    date the one listed last counts, then the one with the highest id. A NULL name
    leaves a holiday without a name. Listed dates outside the calendar are ignored.
    ``actualizacion_fecha`` moves to ``at`` only where a value really changes.
    """
    latest = holidays.where(F.col("fecha").isNotNull()).groupBy(F.col("fecha").alias("_fecha")).agg(
        F.max(F.struct("listed_at", "holiday_id", "nombre"))["nombre"].alias("_nombre")
    )
    joined = dim.join(maybe_broadcast(latest, latest.count()), F.to_date("fecha_completa") == F.col("_fecha"), "left")
    listed = F.col("_fecha").isNotNull()
    same = listed.eqNullSafe(F.col("es_feriado")) & F.col("_nombre").eqNullSafe(F.col("nombre_feriado"))
    new = {
        "es_feriado": listed,
        "nombre_feriado": F.col("_nombre"),
        "actualizacion_fecha": F.when(same, F.col("actualizacion_fecha")).otherwise(ntz(at)),
    }
    return joined.select([new.get(c, F.col(c)).alias(c) for c in dim.columns])
