"""A warehouse stored as Parquet under one root folder.

Layout under the root:

* ``<table>/v=<n>/``: immutable versions of the calendar and the four code
  and zone dimensions; ``_catalog/`` logs which version is current, so a
  dimension is rewritten by writing a new version and then switching to it.
* ``stage/``: the staging table, partitioned by source file, so reloading one
  file overwrites only its partition.
* ``load_results/batch_id=<n>/``: every classified stage row of a load batch,
  loaded or rejected with a reason. A retried batch overwrites its partition.
* ``_events/``: an append-only log of batch commits and resets, the ledger. A batch's
  results count only once its commit is logged, and a reset retires the
  results of a file (or of all files) and clears their input flags. A load
  that took every pending row also logs its coverage: every eligible row with
  a stage_id up to a high-water mark has a result, so later loads prune those
  rows instead of joining them against all results.

The fact table, the reject table and the processed marks are views over the
results filtered by the ledger. Only one writer may change a warehouse at a
time. Writes go through Spark's commit protocol, so a lost executor only
retries tasks, and a job stopped between writing results and committing
them is completed by running it again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators.common import empty_frame, maybe_broadcast, ntz, typed_select
from tripstar.schemas import (
    DECIMAL_MEASURES,
    FACT_FIELDS,
    FACT_MONEY,
    FACT_VIEW_COLUMNS,
    STAGE_FIELDS,
    STAGE_SCHEMA,
    TS,
)
from tripstar.session import write_file

RESULT_FIELDS: list[tuple[str, T.DataType]] = [
    ("stage_id", T.LongType()),
    ("archivo_origen", T.StringType()),
    ("tiempo_recogida_id", T.LongType()),
    ("tiempo_destino_id", T.LongType()),
    ("ubicacion_recogida_id", T.LongType()),
    ("ubicacion_destino_id", T.LongType()),
    ("proveedor_id", T.LongType()),
    ("pago_id", T.LongType()),
    ("tarifa_id", T.LongType()),
    ("pickup_location_id", T.IntegerType()),
    ("dropoff_location_id", T.IntegerType()),
    ("vendor_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("rate_code_id", T.IntegerType()),
    ("duracion_minutos", T.IntegerType()),
    *[(m, FACT_MONEY) for m in DECIMAL_MEASURES],
    ("pasajeros_cantidad", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("reason", T.StringType()),
    ("creacion_fecha", TS),
    ("actualizacion_fecha", TS),
    ("batch_id", T.IntegerType()),
]
# The batch number is in the folder's name.
STORED_RESULT_FIELDS = RESULT_FIELDS[:-1]
RESULT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RESULT_FIELDS])

LEDGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("seq", T.LongType()),
    ("event", T.StringType()),
    ("batch_id", T.IntegerType()),
    ("loader", T.StringType()),
    ("archivo_origen", T.StringType()),
    ("all_files", T.BooleanType()),
    ("at", TS),
    ("high_water", T.LongType()),
    ("retried", T.StringType()),
]
LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_FIELDS])
# Files that a task of a partitioned write keeps open at once.
OPEN_FILES = 16
CATALOG_SCHEMA = "table_name string, version int, path string, external boolean, size_bound long"


@dataclass(frozen=True)
class LedgerEvent:
    seq: int
    event: str
    batch_id: int | None
    loader: str | None
    archivo_origen: str | None
    all_files: bool | None
    at: datetime | None
    high_water: int | None = None
    retried: str | None = None


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose between its writes and its commit."""

    def __init__(self, batch_id: int):
        super().__init__(f"load stopped after writing batch {batch_id}, before its commit")
        self.batch_id = batch_id


class Warehouse:
    """Read and change the warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = self._read_catalog()
        self._events = self._read_ledger()

    # ------------------------------------------------------------ paths

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def scratch(self, purpose: str) -> str:
        """A fresh folder under the root for one step's intermediate data."""
        return self.path("_scratch", f"{purpose}-{uuid.uuid4().hex[:12]}")

    def release(self, path: str, schema: T.StructType) -> None:
        """Free a scratch folder this warehouse wrote: overwrite it with no rows."""
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    @contextmanager
    def unsorted_partitions(self) -> Iterator[None]:
        """Within this block, partitioned writes keep a file open per partition
        instead of sorting the rows first. A task that meets more partitions than
        ``OPEN_FILES`` sorts the rest."""
        key = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, OPEN_FILES)
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def _read_or_none(self, path: str, schema, file_format: str = "parquet") -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).format(file_format).load(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read_log(self, name: str, schema) -> DataFrame:
        """A table that a job appends to under the root; empty if nothing was written yet."""
        rows = self._read_or_none(self.path(name), schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    # ------------------------------------------------------------ versions

    def _read_catalog(self) -> dict[str, tuple[int, str]]:
        df = self._read_or_none(self.path("_catalog"), CATALOG_SCHEMA)
        versions: dict[str, tuple[int, str]] = {}
        self._bounds: dict[str, int | None] = {}
        for row in df.collect() if df is not None else []:
            current = versions.get(row["table_name"])
            if current is None or row["version"] > current[0]:
                versions[row["table_name"]] = (row["version"], row["path"])
                self._bounds[row["table_name"]] = row["size_bound"]
        return versions

    def _log_version(self, table: str, path: str, external: bool, size_bound: int | None = None) -> None:
        version = self._versions.get(table, (0, ""))[0] + 1
        row = self.spark.createDataFrame([(table, version, path, external, size_bound)], CATALOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path("_catalog"))
        self._versions[table] = (version, path)
        self._bounds[table] = size_bound

    def size_bound(self, table: str) -> int | None:
        """An upper bound the writer recorded for the current version (the
        calendar records the days it covers), or None."""
        return self._bounds.get(table)

    def has(self, table: str) -> bool:
        return table in self._versions

    def publish(
        self, table: str, df: DataFrame, partition_by: list[str] | None = None, size_bound: int | None = None
    ) -> DataFrame:
        """Write ``df`` as the next version of ``table``, switch to it and return it."""
        version = self._versions.get(table, (0, ""))[0] + 1
        path = self.path(table, f"v={version:06d}")
        # A version folder is invisible until it is logged, so a rerun after a
        # crash between the write and the log may overwrite it.
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with self.unsorted_partitions():
            writer.parquet(path)
        self._log_version(table, path, external=False, size_bound=size_bound)
        return self.table(table)

    def attach(self, table: str, path: str) -> None:
        """Make an existing Parquet dataset the current version of ``table`` (read only)."""
        self._log_version(table, path, external=True)

    def table(self, table: str) -> DataFrame:
        if table not in self._versions:
            raise KeyError(f"warehouse table {table} does not exist")
        path = self._versions[table][1]
        if table == "stage":
            rows = typed_select(self.spark.read.schema(STAGE_SCHEMA).parquet(path), STAGE_FIELDS)
            # A row without an id only marks a file whose latest delivery had no data lines.
            return rows.where(F.col("stage_id").isNotNull()) if self._stage_is_owned() else rows
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ stage

    def stage(self) -> DataFrame:
        return self.table("stage")

    def _stage_is_owned(self) -> bool:
        return self.has("stage") and "/stage/v=" in self._versions["stage"][1]

    def write_stage(self, rows: DataFrame, same_rows: bool = False) -> DataFrame:
        """Replace the whole stage with ``rows``, partitioned by source file.

        Any coverage logged for the previous stage no longer applies, unless
        ``same_rows`` says the rows are the current stage copied unchanged.
        """
        stage = self.publish("stage", typed_select(rows, STAGE_FIELDS), partition_by=["archivo_origen"])
        if not same_rows and any(e.event == "covered" for e in self._events):
            self._append_event(event="restage", batch_id=self.last_committed_batch(), loader=None,
                               archivo_origen=None, all_files=True, at=None)
        return stage

    def replace_stage_files(self, rows: DataFrame, files: list[str] | None = None) -> None:
        """Overwrite the stage partitions of the source files present in ``rows``
        or named in ``files``; other files keep their rows. A named file without
        rows ends up empty. ``rows`` must not read the stage itself."""
        if files:
            marks = self.spark.createDataFrame([(f,) for f in files], "archivo_origen string")
            missing = [F.lit(None).cast(dtype).alias(n) for n, dtype in STAGE_FIELDS if n != "archivo_origen"]
            rows = rows.unionByName(marks.select("archivo_origen", *missing))
        if not self._stage_is_owned():
            current = self.stage() if self.has("stage") else empty_frame(self.spark, STAGE_FIELDS)
            self.write_stage(current, same_rows=True)
        writer = typed_select(rows, STAGE_FIELDS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with self.unsorted_partitions():
            writer.partitionBy("archivo_origen").parquet(self._versions["stage"][1])

    def append_stage_rows(self, rows: DataFrame) -> None:
        """Add rows to files that the stage already holds, leaving out ids it has for them."""
        held = self.stage().select("stage_id", "archivo_origen")
        new = rows.join(held, ["stage_id", "archivo_origen"], "left_anti")
        typed_select(new, STAGE_FIELDS).write.mode("append").partitionBy("archivo_origen").parquet(self._versions["stage"][1])

    def stage_high_water(self) -> int:
        """The largest stage_id in use, 0 for an empty stage."""
        if not self.has("stage"):
            return 0
        return int(self.stage().agg(F.max("stage_id")).first()[0] or 0)

    # ------------------------------------------------------------ ledger

    def _read_ledger(self) -> list[LedgerEvent]:
        # Warehouses of earlier releases began their log as Parquet.
        parts = [self._read_or_none(self.path("_ledger"), LEDGER_SCHEMA), self._read_or_none(self.path("_events"), LEDGER_SCHEMA, "json")]
        rows = [row for df in parts if df is not None for row in df.collect()]
        return sorted((LedgerEvent(**row.asDict()) for row in rows), key=lambda e: e.seq)

    def _append_event(self, **fields) -> None:
        event = LedgerEvent(seq=len(self._events) + 1, **fields)
        values = asdict(event) | {"at": None if event.at is None else event.at.isoformat()}
        # A file of one line needs no Spark job, which counts in a load of thousands of batches.
        write_file(self.spark, self.path("_events"), f"{event.seq:09d}-{uuid.uuid4().hex[:12]}.json", json.dumps(values))
        self._events.append(event)

    def last_committed_batch(self) -> int:
        commits = [e.batch_id for e in self._events if e.event == "commit"]
        return max(commits, default=0)

    def committed_batches(self) -> list[int]:
        return [e.batch_id for e in self._events if e.event == "commit"]

    def next_batch_id(self) -> int:
        return self.last_committed_batch() + 1

    def commit(self, batch_id: int, loader: str, at: datetime, retried: tuple[str, ...] = ()) -> None:
        """Publish a written batch: its facts, rejects and processed marks become visible.

        ``retried`` names the reasons whose rejects the batch has judged anew. All
        earlier rejects of these reasons give way to its results in the same step.
        """
        self._append_event(event="commit", batch_id=batch_id, loader=loader,
                           archivo_origen=None, all_files=None, at=at, retried=",".join(retried) or None)

    def calendar_grows(self, at: datetime) -> None:
        """Record, before the calendar is extended, that rows rejected for their times deserve another try."""
        self._append_event(event="calendar", batch_id=self.last_committed_batch(), loader=None,
                           archivo_origen=None, all_files=None, at=at)

    def awaits_retry(self) -> bool:
        """Whether the calendar has grown since rows rejected for their times were last judged."""
        grown = max((e.seq for e in self._events if e.event == "calendar" and e.batch_id), default=0)
        return grown > max((e.seq for e in self._events if "time" in (e.retried or "").split(",")), default=0)

    def cover(self, loader: str, high_water: int, at: datetime) -> None:
        """Record that every row ``loader`` may take with stage_id up to
        ``high_water`` has a committed result."""
        self._append_event(event="covered", batch_id=self.last_committed_batch(), loader=loader,
                           archivo_origen=None, all_files=None, at=at, high_water=high_water)

    def restaged(self, files: list[str | None], at: datetime) -> None:
        """Record that these source files were staged again, so no coverage applies to them."""
        for name in files:
            self._append_event(event="restage", batch_id=self.last_committed_batch(), loader=None,
                               archivo_origen=name, all_files=False, at=at)

    def covered_high_water(self) -> int:
        """The largest stage_id that any load has covered."""
        return max((int(e.high_water or 0) for e in self._events if e.event == "covered"), default=0)

    def _coverage(self, loaders: tuple[str, ...]) -> tuple[int, list[LedgerEvent]]:
        """High-water mark of the latest applicable coverage and the resets or
        restagings logged after it (whose files it no longer covers)."""
        covers = [e for e in self._events if e.event == "covered" and e.loader in loaders]
        if not covers:
            return 0, []
        last = covers[-1]
        later = [e for e in self._events if e.seq > last.seq and e.event in ("reset", "restage")]
        if any(e.all_files for e in later):
            return 0, []
        return int(last.high_water or 0), later

    def reset(self, archivo_origen: str | None, at: datetime) -> None:
        """Retire the results of one source file (all files when None) and clear
        the input processed flags of the rows it has now, so a later load
        reconsiders those rows."""
        self._append_event(event="reset", batch_id=self.last_committed_batch(), loader=None,
                           archivo_origen=archivo_origen, all_files=archivo_origen is None, at=at,
                           high_water=self.stage_high_water())

    def _resets(self) -> list[LedgerEvent]:
        return [e for e in self._events if e.event == "reset"]

    @staticmethod
    def _in_scope(event: LedgerEvent, file_col: Column) -> Column:
        if event.all_files:
            return F.lit(True)
        return file_col.eqNullSafe(F.lit(event.archivo_origen))

    def _latest_resets(self) -> tuple[LedgerEvent | None, list[LedgerEvent]]:
        """The latest reset of all files, and the latest one of each single file after it."""
        every = max((e for e in self._resets() if e.all_files), key=lambda e: e.seq, default=None)
        single = {e.archivo_origen: e for e in self._resets() if not e.all_files and (every is None or e.seq > every.seq)}
        return every, list(single.values())

    def _with_reset(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the batch (``_reset_batch``) and stage_id (``_reset_id``) up to which a reset covers them, or NULL.

        Resets of single files are joined as a small table of one row per file, so
        plans stay short however many there were.
        """
        every, single = self._latest_resets()
        top = 2**62
        ids = lambda e: top if e.high_water is None else int(e.high_water)
        batch, high = (F.lit(None if every is None else v).cast("long") for v in (every and every.batch_id, every and ids(every)))
        if not single:
            return rows.withColumns({"_reset_batch": batch, "_reset_id": high})
        table = self.spark.createDataFrame([(e.archivo_origen, int(e.batch_id), ids(e)) for e in single], "_file string, _batch long, _id long")
        joined = rows.join(maybe_broadcast(table, len(single)), F.col("archivo_origen").eqNullSafe(F.col("_file")), "left")
        return joined.withColumns(
            {"_reset_batch": F.coalesce("_batch", batch), "_reset_id": F.greatest(F.col("_id"), high)}
        ).drop("_file", "_batch", "_id")

    def _input_flags(self, stage: DataFrame) -> DataFrame:
        """The stage with its own processed flags, cleared where a reset covers the row; rows that came later keep theirs."""
        if not self._resets():
            return stage
        cleared = F.coalesce(F.col("stage_id") <= F.col("_reset_id"), F.lit(False))
        return self._with_reset(stage).withColumns(
            {
                "procesado": F.when(cleared, F.lit(False)).otherwise(F.col("procesado")),
                "fecha_procesamiento": F.when(~cleared, F.col("fecha_procesamiento")),
            }
        ).drop("_reset_batch", "_reset_id")

    def visible(self, results: DataFrame) -> DataFrame:
        """Rows of committed batches, without those that a reset or a retry has retired.

        ``results`` has ``batch_id`` and ``archivo_origen``; rejects also have a ``reason``.
        """
        rows = results.where(F.col("batch_id") <= F.lit(self.last_committed_batch()))
        retried = {r: e.batch_id for e in self._events if e.event == "commit" for r in (e.retried or "").split(",") if r}
        if "reason" in results.columns:
            for reason, batch in retried.items():
                rows = rows.where(~((F.coalesce("reason", F.lit("")) == reason) & (F.col("batch_id") < batch)))
        if self._resets():
            rows = self._with_reset(rows).where("_reset_batch is null or batch_id > _reset_batch").drop("_reset_batch", "_reset_id")
        return rows

    # ------------------------------------------------------------ results

    def write_results(self, outcomes: DataFrame, batch_id: int) -> None:
        """Write one batch's classified rows, replacing any earlier attempt of
        that batch, also where this one has no rows."""
        rows = typed_select(outcomes, STORED_RESULT_FIELDS)
        rows.write.mode("overwrite").parquet(self.path("load_results", f"batch_id={batch_id}"))

    def write_batches(self, rows: DataFrame) -> None:
        """Write the classified rows of many batches at once, each by its ``batch_id``, replacing earlier attempts of these batches."""
        writer = typed_select(rows, RESULT_FIELDS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.path("load_results"))

    def results(self) -> DataFrame:
        """Classified rows of committed batches that no reset has retired."""
        df = self._read_or_none(self.path("load_results"), RESULT_SCHEMA)
        if df is None or self.last_committed_batch() == 0:
            return empty_frame(self.spark, RESULT_FIELDS)
        return self.visible(df)

    def batch_results(self, batch_id: int) -> DataFrame:
        """What one batch wrote, read from its own folder alone."""
        schema = T.StructType([f for f in RESULT_SCHEMA if f.name != "batch_id"])
        return self.spark.read.schema(schema).parquet(self.path("load_results", f"batch_id={batch_id}"))

    def facts(self) -> DataFrame:
        """Loaded trips with their natural codes (the fact as reports read it)."""
        return self.results().where(F.col("reason").isNull()).select(FACT_VIEW_COLUMNS)

    def fact_table(self) -> DataFrame:
        """fact_taxi_trips as stored: surrogate keys and measures; viaje_id is the stage_id."""
        rows = self.results().where(F.col("reason").isNull()).withColumn("viaje_id", F.col("stage_id"))
        return typed_select(rows, FACT_FIELDS)

    def rejects(self) -> DataFrame:
        return self.results().where(F.col("reason").isNotNull()).select("stage_id", "reason")

    def _commit_times(self) -> DataFrame:
        commits = [(e.batch_id, e.at) for e in self._events if e.event == "commit"]
        table = self.spark.createDataFrame(commits, "batch_id int, fecha_procesamiento timestamp_ntz")
        return maybe_broadcast(table, len(commits))

    def processed(self) -> DataFrame:
        """The ledger per stage row: stage_id, batch, outcome and processing time."""
        results = self.results()
        if self.last_committed_batch() == 0:
            return self.spark.createDataFrame(
                [], "stage_id bigint, batch_id int, outcome string, fecha_procesamiento timestamp_ntz"
            )
        outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
        return results.select("stage_id", "batch_id", outcome.alias("outcome")).join(
            self._commit_times(), "batch_id"
        ).select("stage_id", "batch_id", "outcome", "fecha_procesamiento")

    # ------------------------------------------------------------ stage as seen through the ledger

    def stage_view(self) -> DataFrame:
        """The stage with ``procesado`` and ``fecha_procesamiento`` as the ledger
        defines them: cleared by resets, set for every committed result."""
        stage = self._input_flags(self.stage())
        if self.last_committed_batch() == 0:
            return stage
        marks = self.processed().select("stage_id", F.col("fecha_procesamiento").alias("_marked_at"))
        joined = stage.join(marks, "stage_id", "left")
        marked = F.col("_marked_at").isNotNull()
        return joined.withColumns(
            {
                "procesado": F.when(marked, F.lit(True)).otherwise(F.col("procesado")),
                "fecha_procesamiento": F.when(marked, F.col("_marked_at")).otherwise(
                    F.col("fecha_procesamiento")
                ),
            }
        ).select([n for n, _ in STAGE_FIELDS])

    def unprocessed(self, broadest: str, broadest_eligibility: Column) -> DataFrame:
        """Stage rows with no committed result whose input flag is (or was reset to) false.

        ``broadest`` names the loader whose eligibility contains every other
        loader's (given as ``broadest_eligibility``). Below its coverage mark a
        row has a result exactly when that loader may take it, so those rows
        need no join; only the rows above the mark, or in files reset or staged
        again since, are anti-joined with the results.
        """
        stage = self._input_flags(self.stage())
        unflagged = stage.where(F.col("procesado") == F.lit(False))
        if self.last_committed_batch() == 0:
            return unflagged
        high_water, later = self._coverage((broadest,))
        done = self.results().select("stage_id", "archivo_origen")
        if not high_water:
            return unflagged.join(done.select("stage_id"), "stage_id", "left_anti")
        open_rows = reduce(
            lambda acc, e: acc | self._in_scope(e, F.col("archivo_origen")),
            later,
            F.col("stage_id") > F.lit(high_water),
        )
        settled = unflagged.where(~open_rows & ~F.coalesce(broadest_eligibility, F.lit(False)))
        rest = unflagged.where(open_rows).join(done.where(open_rows).select("stage_id"), "stage_id", "left_anti")
        return settled.unionByName(rest)

    def pending(self, eligibility: Column, covered_by: tuple[str, ...] = ()) -> DataFrame:
        """Stage rows that satisfy ``eligibility`` and have no committed result.

        ``covered_by`` names the loaders whose recorded coverage implies this
        eligibility. Rows below their high-water mark (outside files staged
        again or reset since) are pruned by a stage_id range, which Parquet
        statistics turn into skipped row groups; only the rest is anti-joined
        with the (equally pruned) results.
        """
        stage = self._input_flags(self.stage())
        candidates = stage.where(eligibility)
        if self.last_committed_batch() == 0:
            return candidates
        high_water, later = self._coverage(covered_by)
        done = self.results().select("stage_id", "archivo_origen")
        if high_water:
            open_rows = reduce(
                lambda acc, e: acc | self._in_scope(e, F.col("archivo_origen")),
                later,
                F.col("stage_id") > F.lit(high_water),
            )
            candidates = candidates.where(open_rows)
            done = done.where(open_rows)
        return self._without_results(candidates, done)

    @staticmethod
    def _without_results(rows: DataFrame, done: DataFrame) -> DataFrame:
        """``rows`` whose stage_id is not among ``done``.

        A file that arrives has no results yet, so its rows are mostly taken as
        they are, without a join that would shuffle them.
        """
        number = done.count()
        if not number:
            return rows
        return rows.join(maybe_broadcast(done.select("stage_id"), number), "stage_id", "left_anti")


def at_or_now(at: datetime | None) -> datetime:
    return at or datetime.now().replace(microsecond=0)


__all__ = ["Warehouse", "LoadInterrupted", "RESULT_FIELDS", "at_or_now", "ntz"]
