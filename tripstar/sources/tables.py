"""Typed readers of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.common import typed_select
from tripstar.schemas import STAGE_FIELDS
from tripstar.session import read_table


def trip_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged trips, typed as the stage table."""
    return typed_select(read_table(spark, data_dir, "trip_records"), STAGE_FIELDS)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def zone_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_updates")


def code_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_members")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holidays")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines")
