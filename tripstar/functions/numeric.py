"""Exact decimal arithmetic for means and range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when a non-null value fits DECIMAL(precision, scale) without overflow."""
    return value.try_cast(T.DecimalType(precision, scale)).isNotNull()


def exact_sum(value: Column) -> Column:
    """SUM of a scale-2 decimal with room for any row count."""
    return F.sum(value.cast(T.DecimalType(38, 2)))


def rounded_mean(total: str, count: str, scale: int, precision: int = 38) -> Column:
    """total / count rounded half away from zero to ``scale`` places, exactly.

    ``total`` names a decimal (scale at most ``scale``) or integer column that
    holds a sum, ``count`` a row count; both are columns of an aggregate's
    output. The quotient is taken with integer division on the value scaled to
    whole units, so no intermediate rounding can move the result. NULL when
    ``count`` is 0.
    """
    factor = 10**scale
    units = f"CAST(CAST(`{total}` AS DECIMAL(38, 6)) * {factor} AS DECIMAL(38, 0))"
    quotient = f"(abs({units}) * 2 + `{count}`) div (`{count}` * 2)"
    signed = f"CASE WHEN {units} < 0 THEN -({quotient}) ELSE {quotient} END"
    expr = (
        f"CASE WHEN `{count}` > 0 THEN "
        f"CAST(CAST({signed} AS DECIMAL(38, 0)) / {factor} AS DECIMAL({precision}, {scale})) END"
    )
    return F.expr(expr)
