"""Small helpers shared by the operators."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table the operators hint for broadcast. Dimension tables are bounded
# by the domain of their natural key (zones are SMALLINT, vendors and rates
# TINYINT), the calendar's day table by the days it covers.
BROADCAST_MAX_ROWS = 2_000_000


def ntz(value: datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast(T.TimestampNTZType())


def empty_frame(spark: SparkSession, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """An empty DataFrame with the given typed columns."""
    schema = T.StructType([T.StructField(n, t, True) for n, t in fields])
    return spark.createDataFrame([], schema)


def typed_select(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select and cast columns to a fixed schema, in its order."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in fields])


def maybe_broadcast(df: DataFrame, rows_bound: int | None) -> DataFrame:
    """Hint a broadcast when the table's row count is known to be small.

    ``rows_bound`` is an upper bound the caller has proven (from a key's type
    domain or a count); without one the planner decides from statistics.
    """
    if rows_bound is not None and rows_bound <= BROADCAST_MAX_ROWS:
        return F.broadcast(df)
    return df
