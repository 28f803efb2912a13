"""The whole warehouse from raw CSV lines to the vendor report."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.common import new_warehouse
from tripstar.jobs.quality import validation_report
from tripstar.operators import reports
from tripstar.operators.loader import LENIENT
from tripstar.plans import loading
from tripstar.session import DEFAULT_LOAD_TIME
from tripstar.sources import tables
from tripstar.sources.csv_lines import corrupt_lines, latest_deliveries, parse_lines, stage_rows

log = logging.getLogger(__name__)

CALENDAR = (date(2019, 1, 1), date(2019, 6, 30))


def warehouse_end_to_end(
    spark: SparkSession, sf_dir: str, at: datetime = DEFAULT_LOAD_TIME,
    calendar: tuple[date, date] = CALENDAR,
) -> DataFrame:
    """Ingest the CSV lines into a new stage, build the calendar and the
    dimensions, load the facts with the lenient rules, run the post-load
    validation and return the vendor report."""
    wh = new_warehouse(spark, "end-to-end")
    parsed = loading.freeze(wh, parse_lines(latest_deliveries(tables.csv_lines(spark, sf_dir))), "parsed-lines")
    wh.write_stage(stage_rows(parsed, at))
    wh.publish("quarantine", corrupt_lines(parsed))
    loading.build_star(wh, tables.zone_lookup(spark, sf_dir), tables.code_members(spark, sf_dir), at, calendar)
    loading.seed_lenient_members(wh, at)
    loading.load_pending(wh, LENIENT, at)
    for row in validation_report(wh).collect():
        log.info("%s %s %s", row["seccion"], row["etiqueta"], row["valor"])
    return reports.vendor_summary(wh.facts(), wh.table("dim_proveedor"))
