"""Load plans: how the stored warehouse is built and how staged trips reach the fact.

Every plan writes through :class:`~tripstar.plans.warehouse.Warehouse`: the
results of a batch first, then its commit in the ledger, so a rerun after any
failure skips what is committed and redoes the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators import dimensions as dims
from tripstar.operators.calendar_dim import (
    DayKeys,
    build_time_dimension,
    day_count,
    extend_time_dimension,
    file_month_range,
)
from tripstar.operators.loader import (
    LENIENT,
    REASONS,
    LoadDimensions,
    LoadRules,
    classify,
    eligibility,
    pickup_window,
)
from tripstar.operators.common import maybe_broadcast, typed_select
from tripstar.plans.warehouse import STORED_RESULT_FIELDS, LoadInterrupted, Warehouse
from tripstar.sources.csv_lines import latest_deliveries, parse_lines, stage_rows

# Batches up to this size are chosen with a top-k; larger ones with a
# distributed ranking, so no single task ever holds a whole batch.
TOP_K_LIMIT = 100_000
# monotonically_increasing_id keeps a row's position within its partition in this many low bits.
PLACE_BITS = 33


# ---------------------------------------------------------------- dimensions


def current(wh: Warehouse, table: str) -> DataFrame | None:
    """The current version of a dimension, None before its first load."""
    return wh.table(table) if wh.has(table) else None


def current_or_empty(wh: Warehouse, table: str, spec: dims.DimensionSpec) -> DataFrame:
    return wh.table(table) if wh.has(table) else dims.empty_dimension(wh.spark, spec)


def build_calendar(wh: Warehouse, start: date, end: date, at: datetime,
                   origin: datetime | None = None) -> DataFrame:
    """Write dim_tiempo for ``start`` to ``end``, or extend the current one.

    The number of days covered (an upper bound once extended) is recorded
    with the version, so loads can broadcast the day table without counting it.
    """
    days = day_count(start, end)
    if wh.has("dim_tiempo"):
        dim = extend_time_dimension(wh.spark, wh.table("dim_tiempo"), start, end, at)
        previous = wh.size_bound("dim_tiempo")
        days = None if previous is None else previous + days
    else:
        dim = build_time_dimension(wh.spark, start, end, at, origin=origin)
    return wh.publish("dim_tiempo", dim, size_bound=days)


def build_zones(wh: Warehouse, lookup: DataFrame, trips: DataFrame | None, at: datetime) -> DataFrame:
    """Write dim_ubicacion: upsert the lookup, then placeholders for the trips' zones."""
    zones = dims.load_zone_dimension(current(wh, "dim_ubicacion"), lookup, trips, at)
    return wh.publish("dim_ubicacion", zones)


def add_zones_for(wh: Warehouse, trips: DataFrame, at: datetime) -> DataFrame:
    """Write dim_ubicacion with placeholders for the zones ``trips`` use that it lacks."""
    zones = dims.add_placeholder_zones(current_or_empty(wh, "dim_ubicacion", dims.ZONES), trips, at)
    return wh.publish("dim_ubicacion", zones)


def build_code_dimensions(wh: Warehouse, members: DataFrame, at: datetime) -> dict[str, DataFrame]:
    """Write dim_pago, dim_proveedor and dim_tarifa from a code list."""
    existing = {t: wh.table(t) for t in ("dim_pago", "dim_proveedor", "dim_tarifa") if wh.has(t)}
    loaded = dims.load_code_dimensions(existing, members, at)
    return {name: wh.publish(name, df) for name, df in loaded.items()}


def seed_lenient_members(wh: Warehouse, at: datetime) -> None:
    """Add vendors 0 and 4 and rate 99 when missing, as the lenient rules need."""
    wh.publish("dim_proveedor", dims.add_lenient_vendors(wh.table("dim_proveedor"), at))
    wh.publish("dim_tarifa", dims.add_unknown_rate(wh.table("dim_tarifa"), at))


def build_star(
    wh: Warehouse,
    lookup: DataFrame,
    members: DataFrame,
    at: datetime,
    calendar: tuple[date, date] | None = None,
    origin: datetime | None = None,
) -> None:
    """Calendar (by default the months named by the stage's files), zones with
    placeholders for the whole stage, and the three code dimensions."""
    stage = wh.stage()
    start, end = calendar or file_month_range(stage)
    build_calendar(wh, start, end, at, origin=origin)
    build_zones(wh, lookup, stage, at)
    build_code_dimensions(wh, members, at)


def load_dimensions(wh: Warehouse) -> LoadDimensions:
    return LoadDimensions(
        days=DayKeys.of(wh.table("dim_tiempo"), wh.size_bound("dim_tiempo")),
        zones=wh.table("dim_ubicacion"),
        vendors=wh.table("dim_proveedor"),
        payments=wh.table("dim_pago"),
        rates=wh.table("dim_tarifa"),
    )


# ---------------------------------------------------------------- batches


def load_batch(
    wh: Warehouse,
    rows: DataFrame,
    rules: LoadRules,
    batch_id: int,
    at: datetime,
) -> None:
    """Classify ``rows``, write them as batch ``batch_id``, then commit it."""
    outcomes = classify(rows, load_dimensions(wh), rules, at)
    wh.write_results(outcomes, batch_id)
    wh.commit(batch_id, rules.name, at)


# Loaders whose complete loads also cover another loader's rows: every row
# the lenient rules may take, the strict rules may take too.
COVERING_LOADERS = {"strict": ("strict",), "lenient": ("strict", "lenient")}


def pending_rows(wh: Warehouse, rules: LoadRules) -> DataFrame:
    return wh.pending(eligibility(rules), COVERING_LOADERS[rules.name])


def record_coverage(wh: Warehouse, rules: LoadRules, first_batch: int, at: datetime) -> None:
    """After a load took every pending row: log the highest stage_id it processed."""
    results = wh.results().where(F.col("batch_id") >= first_batch)
    high_water = results.agg(F.max("stage_id")).first()[0]
    if high_water is not None:
        wh.cover(rules.name, int(high_water), at)


def load_pending(wh: Warehouse, rules: LoadRules, at: datetime) -> int:
    """Load every pending eligible row as one batch; returns its id."""
    batch_id = wh.next_batch_id()
    load_batch(wh, pending_rows(wh, rules), rules, batch_id, at)
    record_coverage(wh, rules, batch_id, at)
    return batch_id


def retry_rejected(wh: Warehouse, rules: LoadRules, at: datetime, reasons: tuple[str, ...] = REASONS) -> int | None:
    """Judge the rows rejected for ``reasons`` again with the current dimensions.

    Their new outcomes become visible and the old ones disappear in one commit.
    Loaded trips are neither read nor written. Returns the batch id, or None if
    there is nothing to retry.
    """
    rejected = wh.rejects().where(F.col("reason").isin(*reasons)).select("stage_id")
    number = rejected.count()
    if not number:
        return None
    rows = wh.stage().join(maybe_broadcast(rejected, number), "stage_id", "left_semi")
    batch_id = wh.next_batch_id()
    wh.write_results(classify(rows, load_dimensions(wh), rules, at), batch_id)
    wh.commit(batch_id, rules.name, at, retried=reasons)
    return batch_id


def keep_current(wh: Warehouse, files: list[str], rules: LoadRules, origin: datetime, at: datetime) -> None:
    """Bring the facts up to date after ``files`` were staged.

    The calendar grows to the end of the latest month that the file names have,
    the files' own zones are added and the pending rows are loaded. If the calendar
    grew, rows that were rejected for their times get another try. So the facts
    don't depend on the order in which files arrive. A repeated call changes nothing.
    """
    new = wh.stage().where(F.col("archivo_origen").isin(*files))
    months = sorted(m[1] for f in files if (m := re.search(r"(\d{4}-\d{2})", f or "")))
    last = month_end(*map(int, months[-1].split("-"))) if months else None
    covered = wh.size_bound("dim_tiempo") or 0
    if last and day_count(origin.date(), last) > covered:
        wh.calendar_grows(at)
        build_calendar(wh, origin.date() + timedelta(days=covered), last, at, origin=origin)
    add_zones_for(wh, new, at)
    load_pending(wh, rules, at)
    if wh.awaits_retry():
        retry_rejected(wh, rules, at, ("time",))


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``_rank`` (0-based position in stage_id order) without a global sort in one task.

    Rows are range-partitioned and sorted by stage_id, checkpointed to the
    shared checkpoint folder (so partitions and order are fixed), counted per
    partition, and numbered as partition offset plus position in partition.
    """
    ordered = rows.repartitionByRange("stage_id").sortWithinPartitions("stage_id").checkpoint(eager=True)
    tagged = ordered.withColumn("_m", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_m"), 33)
    counts = sorted(
        (r["p"], r["n"]) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p, n in counts:
        offsets += [F.lit(p), F.lit(running)]
        running += n
    if not offsets:
        return tagged.withColumn("_rank", F.lit(0).cast("long")).drop("_m")
    offset = F.element_at(F.create_map(*offsets), part)
    within = F.col("_m") - F.shiftleft(part, 33)
    return tagged.withColumn("_rank", (offset + within).cast("long")).drop("_m")


def number_batches(wh: Warehouse, rows: DataFrame, batch_size: int, first: int) -> tuple[DataFrame, int, str]:
    """Freeze ``rows`` in stage_id order under the warehouse root and give each its ``batch_id``.

    Every ``batch_size`` rows are a batch, numbered from ``first`` on. Returns the
    frozen rows, the number of batches and the folder.
    """
    path = wh.scratch("batch-plan")
    ordered = rows.repartitionByRange("stage_id").sortWithinPartitions("stage_id")
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    frozen = wh.spark.read.schema(placed.schema).parquet(path)
    part = F.shiftright("_place", PLACE_BITS)
    sizes = dict(tuple(r) for r in frozen.groupBy(part).agg(F.count(F.lit(1))).collect())
    before = [0, *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1))]
    rank = F.lit(before).cast("array<bigint>")[part] + F.col("_place") - F.shiftleft(part, PLACE_BITS)
    batch = (F.floor(rank / batch_size) + first).cast("int")
    return frozen.withColumn("batch_id", batch).drop("_place"), -(-before[-1] // batch_size), path


def drain(
    wh: Warehouse,
    rules: LoadRules,
    batch_size: int,
    at: datetime,
    stop_before_commit_of: int | None = None,
) -> list[int]:
    """Load batch after batch of the ``batch_size`` pending eligible rows with
    the smallest stage_id until none remains; each batch is committed before
    the next. A rerun after a stop continues with the unfinished batch id.

    The dimensions stay the same throughout, so the facts and rejects of all
    batches are written together by all tasks, each batch into its own folder.
    They stay invisible until their batch is committed, and a rerun overwrites them.
    """
    first = wh.next_batch_id()
    outcomes = typed_select(classify(pending_rows(wh, rules), load_dimensions(wh), rules, at), STORED_RESULT_FIELDS)
    rows, number, path = number_batches(wh, outcomes, batch_size, first)
    try:
        if number:
            wh.write_batches(rows)
    finally:
        wh.release(path, rows.schema)
    done = []
    for batch_id in range(first, first + number):
        if batch_id == stop_before_commit_of:
            raise LoadInterrupted(batch_id)
        wh.commit(batch_id, rules.name, at)
        done.append(batch_id)
    if done:
        record_coverage(wh, rules, first, at)
    return done


def freeze(wh: Warehouse, rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` under the warehouse root so later steps see the same rows."""
    path = wh.scratch(purpose)
    rows.write.parquet(path)
    return wh.spark.read.parquet(path)


def take_first(wh: Warehouse, rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest stage_id."""
    if n <= TOP_K_LIMIT:
        return rows.orderBy("stage_id").limit(n)
    return number_rows(rows).where(F.col("_rank") < n).drop("_rank")


def lenient_window_batch(wh: Warehouse, lo: datetime, hi: datetime, n: int, at: datetime) -> int:
    """One lenient batch: the first ``n`` eligible rows (by stage_id) with pickup
    in [lo, hi). Vendors 0 and 4 and rate 99 are seeded first and the batch's
    own missing zones are added before the load. Returns the batch id."""
    seed_lenient_members(wh, at)
    chosen = freeze(wh, take_first(wh, pickup_window(pending_rows(wh, LENIENT), lo, hi), n), "window-batch")
    add_zones_for(wh, chosen, at)
    batch_id = wh.next_batch_id()
    load_batch(wh, chosen, LENIENT, batch_id, at)
    return batch_id


# ---------------------------------------------------------------- month by month and reloads


def month_end(year: int, month: int) -> date:
    nxt = date(year + month // 12, month % 12 + 1, 1)
    return date.fromordinal(nxt.toordinal() - 1)


def incremental_month_load(
    wh: Warehouse,
    arriving: DataFrame,
    lookup: DataFrame,
    members: DataFrame,
    rules: LoadRules,
    origin: datetime,
    at: datetime,
    then: Callable[[], object] | None = None,
) -> list[str]:
    """Stage and load the source files of ``arriving`` one month at a time.

    For each file, in the order of the month in its name: its rows are staged,
    the calendar is extended to the end of that month, zones the file uses are
    added, and the pending rows are loaded as one committed batch. ``then`` is
    called after each file.
    """
    month = F.regexp_extract(F.col("archivo_origen"), r"(\d{4}-\d{2})", 1)
    files = sorted(
        (r["m"], r["archivo_origen"])
        for r in arriving.select("archivo_origen", month.alias("m")).where(F.col("m") != "").distinct().collect()
    )
    build_code_dimensions(wh, members, at)
    wh.publish("dim_ubicacion", dims.load_zone_dimension(None, lookup, None, at))
    calendar_end = origin.date() - timedelta(days=1)
    for ym, name in files:
        file_rows = arriving.where(F.col("archivo_origen") == name)
        wh.replace_stage_files(file_rows)
        first_id = file_rows.agg(F.min("stage_id")).first()[0]
        if first_id is not None and first_id <= wh.covered_high_water():
            # Otherwise the load finds the file's rows by their ids alone and skips all earlier ones.
            wh.restaged([name], at)
        year, mon = (int(p) for p in ym.split("-"))
        last_day = month_end(year, mon)
        if last_day > calendar_end:
            # Only the days after the calendar's current end are generated, so
            # the calendar stays contiguous from the origin at constant cost a month.
            build_calendar(wh, calendar_end + timedelta(days=1), last_day, at, origin=origin)
            calendar_end = last_day
        add_zones_for(wh, wh.stage().where(F.col("archivo_origen") == name), at)
        load_pending(wh, rules, at)
        if then:
            then()
    return [name for _, name in files]


def reload_file(wh: Warehouse, lines: DataFrame, file_name: str, at: datetime) -> None:
    """Replace one source file's stage rows with its latest CSV delivery and
    retire that file's earlier facts and rejects. New rows get stage_ids above
    every existing one and are pending."""
    high_water = wh.stage_high_water()
    parsed = parse_lines(latest_deliveries(lines.where(F.col("file_name") == file_name)))
    # Lines read from files have ids but no numbers.
    numbered = parsed.withColumn("_number", F.coalesce("line_no", "line_id"))
    wh.replace_stage_files(stage_rows(numbered, at, id_base=high_water, id_column="_number"), files=[file_name])
    wh.reset(file_name, at)


def reset_processed(wh: Warehouse, at: datetime) -> None:
    """Mark every stage row pending again and retire all facts and rejects."""
    wh.reset(None, at)
