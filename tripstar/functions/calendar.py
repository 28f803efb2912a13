"""Calendar column expressions on wall-clock (TIMESTAMP_NTZ) times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_floor(ts: Column) -> Column:
    """The time with its seconds dropped, rebuilt from its parts so no zone applies."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def weekday_number(d: Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return F.weekday(d) + 1


def week_of_year_mode1(d: Column) -> Column:
    """Week number 0 to 53: weeks start on Monday and week 1 is the first with
    four or more days in the year. Days before week 1 are week 0; late
    December days in a week that belongs to the next year are week 53."""
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    year = F.year(d)
    return (
        F.when(iso_year < year, F.lit(0))
        .when(iso_year > year, F.lit(53))
        .otherwise(F.weekofyear(d))
        .cast("int")
    )


def year_month(d: Column) -> Column:
    """``yyyy-MM`` of a date, built from its parts."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The calendar attributes of a minute timestamp, as the time dimension stores them."""
    d = F.to_date(ts)
    dow = weekday_number(d)
    return {
        "anio": F.year(ts).cast("int"),
        "mes": F.month(ts).cast("int"),
        "dia": F.dayofmonth(ts).cast("int"),
        "hora": F.hour(ts).cast("int"),
        "minuto": F.minute(ts).cast("int"),
        "dia_semana": dow.cast("int"),
        "nombre_dia_semana": F.date_format(d, "EEEE"),
        "es_fin_semana": dow >= 6,
        "trimestre": F.quarter(d).cast("int"),
        "nombre_mes": F.date_format(d, "MMMM"),
        "anio_mes": year_month(d),
        "semana_anio": week_of_year_mode1(d),
    }


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Wall-clock seconds from start to end, from whole days and seconds of
    the day; no time zone (and so no daylight-saving gap) is involved."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 86400 + (seconds_of_day(end) - seconds_of_day(start)).cast("long")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero; negative when end is earlier.

    Returned as BIGINT so a caller can check that it fits the fact's INT column.
    """
    return (elapsed_seconds(start, end) / 60).cast("long")
