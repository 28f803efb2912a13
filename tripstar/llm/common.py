"""Shared pieces of the text operators: stored intermediate results and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.bloom import marked_likely
from tripstar.session import new_run_dir

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 20
# Texts that go to a Python worker at once.
BATCH_BYTES = 2 << 20
_powers: dict[int, np.ndarray] = {}

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this block, Python workers get about BATCH_BYTES at once, unless the session has a limit of its own.

    Spark and the worker each hold several copies of a batch, in every task. With
    Spark's usual limit of 64 MB they take a large part of an executor's memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(key)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later stages then start from files that every executor can read, so a lost
    executor repeats its own tasks and not the work before them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in [0, n), kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def _slice_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gap = np.empty(len(data) + 2, np.int8)
    gap[0] = gap[-1] = 1
    gap[1:-1] = _SEPARATOR[data]
    step = np.diff(gap)
    starts, ends = np.flatnonzero(step == -1), np.flatnonzero(step == 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]), starts, ends


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a UTF-8 text, in order: a 64-bit hash, its first byte, and the byte after it.

    Words are runs of anything but ASCII white space. The text is taken in
    slices that end at white space, so a very long text needs little memory
    beyond its own bytes and its words.
    """
    found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while at < len(data):
        size = _SLICE_BYTES
        while at + size < len(data):
            cut = np.flatnonzero(_SEPARATOR[data[at : at + size]])
            if len(cut):
                size = int(cut[-1]) + 1
                break
            size *= 2
        hashes, starts, ends = _slice_words(data[at : at + size])
        found.append((hashes, starts + at, ends + at))
        at += size
    return tuple(map(np.concatenate, zip(*found)))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """The hashes alone."""
    return words_of(data)[0]


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words ``starts[i]:ends[i]``."""
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table(_BASE_INVERSE, len(words) + 1)[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def text_bytes(scalar) -> np.ndarray:
    """The UTF-8 bytes of an Arrow string value without a copy; null is empty."""
    return np.frombuffer(scalar.as_buffer(), np.uint8) if scalar.is_valid else np.zeros(0, np.uint8)


def touched_and_rest(docs: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``: rows joined with ``touched`` by ``doc_id`` and ``text_hash`` (xxhash64 of the text), and all others.

    The first part has the other columns of ``touched``, null where a row only
    seemed to match. The rest, most rows as a rule, never moves between executors,
    so whole texts are not shuffled for the sake of a few.
    """
    code = lambda doc_id, text_hash: F.xxhash64(F.coalesce(doc_id.cast("long"), F.lit(-1)), text_hash)
    keys = touched.select(code(F.col("doc_id"), F.col("text_hash")).alias("key"))
    coded = docs.withColumn("_text_hash", F.xxhash64("text")).withColumn("_code", code(F.col("doc_id"), F.col("_text_hash")))
    marked = marked_likely(coded, "_code", keys, touched.count(), "_touched")
    named = touched.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    likely = marked.where("_touched")
    found = likely.join(named, likely["doc_id"].eqNullSafe(named["_id"]) & (likely["_text_hash"] == named["_hash"]), "left")
    return found.drop("_id", "_hash", "_code", "_touched"), marked.where("not _touched").select(docs.columns)


def kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``verdicts`` (``doc_id``, ``text_hash``, ``kept``, one for each row) drops.

    Of rows that share both id and text, as many stay as have a verdict to stay.
    """
    counts = verdicts.groupBy("doc_id", "text_hash").agg(F.count_if("kept").alias("_stay"), F.count("*").alias("_rows"))
    dropped = saved(counts.where("_stay < _rows").drop("_rows"), "dropped-rows")
    touched, rest = touched_and_rest(docs, dropped)
    same = Window.partitionBy("doc_id", "_text_hash").orderBy("_text_hash")
    left = touched.where("_stay is null or _stay > 0").withColumn("_nth", F.row_number().over(same)).where("_stay is null or _nth <= _stay")
    return rest.union(left.select(docs.columns))
