"""Passages that repeat across documents, found by hashing small units of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripstar.llm.bloom import likely_in
from tripstar.llm.common import run_hashes, saved, text_bytes, touched_and_rest, words_of

MIN_PASSAGE_WORDS = 45

_UNITS = "doc_id long, text_hash long, nth int, start int, stop int, words int, rest int, before int, beyond int, digest long"
_WORDS = "text_hash long, unit int, hashes array<int>, starts array<int>, stops array<int>"
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def _units_of(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of a text's words, the characters where each starts and stops, and the words where the units begin and the last ends.

    A unit ends with its line or sentence, and also after every word whose hash is
    a multiple of 7. So a passage has the same units wherever it stands, even in
    the middle of a longer line.
    """
    words, first, after = words_of(_LOWER[data])
    breaks = np.flatnonzero(data == 10)
    ends_line = np.searchsorted(breaks, after) < np.searchsorted(breaks, np.append(first[1:], len(data) + 1))
    last = ends_line | _ENDS_SENTENCE[data[after - 1]] | (words % np.uint64(7) == 0)
    last[-1:] = True
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return words, characters[first], characters[after], np.concatenate([[0], np.flatnonzero(last) + 1])


def text_units(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of a UTF-8 text, each together with the next.

    For each pair: first character, character after the last, words of the one and
    of the other, words of the unit before the pair and of the one beyond it, and a
    digest. Single units are often a few common words; two together are seldom
    equal by chance. A text of one unit has that alone.
    """
    words, first, after, bounds = _units_of(data)
    sizes = np.diff(bounds)
    if len(bounds) > 2:
        starts, middles, stops = bounds[:-2], bounds[1:-1], bounds[2:]
        before, beyond = np.append(0, sizes[:-2]), np.append(sizes[2:], 0)
    else:
        starts, middles, stops = bounds[:-1], bounds[1:], bounds[1:]
        before = beyond = np.zeros(len(sizes), np.int64)
    digests = run_hashes(words, starts, stops).view(np.int64)
    return first[starts], after[stops - 1], middles - starts, stops - middles, before, beyond, digests


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("doc_id", "text_hash", "nth", "start", "stop", "words", "rest", "before", "beyond", "digest")
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            *numbers, digest = text_units(text_bytes(text))
            if len(digest):
                own = [pa.repeat(batch.column(n)[row], len(digest)) for n in names[:2]]
                small = [pa.array(x.astype(np.int32)) for x in (np.arange(len(digest)), *numbers)]
                yield pa.RecordBatch.from_arrays([*own, *small, pa.array(digest)], names=names)


def _unit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every single unit: hashes and places."""
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            words, first, after, bounds = _units_of(text_bytes(text))
            if n := len(bounds) - 1:
                offsets = pa.array(bounds.astype(np.int32))
                columns = [(words >> np.uint64(32)).astype(np.uint32).view(np.int32), first.astype(np.int32), after.astype(np.int32)]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("text_hash")[row], n), pa.array(np.arange(n, dtype=np.int32)), *lists],
                    names=["text_hash", "unit", "hashes", "starts", "stops"],
                )


def _extended(runs: DataFrame, source: DataFrame) -> DataFrame:
    """``runs`` with the words at both ends that also agree with the first occurrence.

    A passage seldom begins and ends with a unit. Its first words are the end of
    the unit before the run, its last words the beginning of the unit after it.
    Only these units are fetched, by text and number.
    """
    def end(side: int, own: Column, first: Column, step: int) -> Column:
        return F.struct(F.lit(side).alias("side"), (own + step).alias("unit"), first["text_hash"].alias("first_hash"), (first["nth"] + step).alias("first_unit"))

    # A run next to its own first occurrence must not grow into it.
    elsewhere = ~F.col("head")["doc_id"].eqNullSafe(F.col("doc_id")) | (F.col("head")["text_hash"] != F.col("text_hash"))
    ends = F.array(F.when((F.col("before") > 0) & elsewhere, end(0, F.col("from"), F.col("head"), -1)), F.when(F.col("beyond") > 0, end(1, F.col("to"), F.col("tail"), 2)))
    open_ends = saved(runs.select("doc_id", "text_hash", "run", F.inline(F.filter(ends, lambda e: e.isNotNull()))), "passage-ends")
    places = open_ends.select(F.inline(F.array(
        F.struct("text_hash", "unit"), F.struct(F.col("first_hash").alias("text_hash"), F.col("first_unit").alias("unit"))
    ))).distinct()
    keys = saved(places.select(F.xxhash64("text_hash", "unit").alias("key")), "passage-end-keys")
    words = source.mapInArrow(_unit_words, _WORDS).withColumn("code", F.xxhash64("text_hash", "unit"))
    near = saved(likely_in(words, "code", keys, keys.count()).drop("code").dropDuplicates(["text_hash", "unit"]), "passage-end-words")
    there = near.select(F.col("text_hash").alias("first_hash"), F.col("unit").alias("first_unit"), F.col("hashes").alias("first_hashes"))
    compared = open_ends.join(near, ["text_hash", "unit"]).join(there, ["first_hash", "first_unit"])
    outward = [F.when(F.col("side") == 0, F.reverse(c)).otherwise(F.col(c)) for c in ("hashes", "first_hashes")]
    differs = F.array_position(F.zip_with(*outward, lambda a, b: a.eqNullSafe(b)), False)
    same = F.when(differs == 0, F.size("hashes")).otherwise(differs - 1).cast("int")
    more = compared.withColumn("same", same).where("same > 0").groupBy("doc_id", "text_hash", "run").agg(
        F.min(F.when(F.col("side") == 0, F.expr("element_at(starts, -same)"))).alias("new_start"),
        F.max(F.when(F.col("side") == 1, F.expr("element_at(stops, same)"))).alias("new_stop"),
        F.sum("same").alias("more"),
    ).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "run": "_run"})
    joined = runs.join(more, runs["doc_id"].eqNullSafe(more["_id"]) & (runs["text_hash"] == more["_hash"]) & (runs["run"] == more["_run"]), "left")
    return joined.withColumns({
        "start": F.coalesce("new_start", "start"), "stop": F.coalesce("new_stop", "stop"), "words": F.col("words") + F.coalesce("more", F.lit(0)),
    })


def repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Find the passages that an earlier document, or the same one before, already has.

    Texts are split into lines, sentences and parts of long sentences, which are
    compared without regard to white space and the case of A-Z. Of equal units the
    one in the document with the smallest doc_id stays, there the first one. Other
    occurrences that stand together in a run are followed word by word at both ends
    as far as they agree with the first, and are to be removed if the run then has at
    least ``min_words`` words; short ones that many texts share by chance are left alone.

    Returns one row for each run to remove: ``doc_id``, ``text_hash`` (xxhash64 of
    the text), ``start`` and ``stop`` (character offsets in the original text),
    ``words`` and ``first_doc_id`` (a document that keeps the run's first unit).
    Null and empty texts have no passages. A null id sorts before every other, and
    rows that repeat both id and text count as one. Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    units = saved(source.mapInArrow(_units, _UNITS), "text-units")
    repeated = saved(units.groupBy("digest").count().where("count > 1").select("digest"), "repeated-digests")
    # Most units are unique; they drop out here and not after a shuffle.
    likely = likely_in(units, "digest", repeated.withColumnRenamed("digest", "key"), repeated.count())
    # An inner join, as Spark would move a semi join in front of the filter.
    copies = saved(likely.join(repeated, "digest"), "repeated-units")
    place = F.struct("doc_id", "text_hash", "nth")
    first = saved(copies.groupBy("digest").agg(F.min(place).alias("first")), "first-units")
    later = copies.join(first, "digest").where(~F.col("first").eqNullSafe(place))
    text = Window.partitionBy("doc_id", "text_hash").orderBy("nth")
    # Rows that repeat both id and text give each unit several times; it counts once.
    counted = F.when(F.col("nth").eqNullSafe(F.lag("nth").over(text)), 0).otherwise(F.col("words"))
    runs = later.select("*", (F.col("nth") - F.dense_rank().over(text)).alias("run"), counted.alias("new_words"))
    found = runs.groupBy("doc_id", "text_hash", "run").agg(
        F.min("nth").alias("from"), F.max("nth").alias("to"), F.min_by("first", "nth").alias("head"), F.max_by("first", "nth").alias("tail"),
        F.min_by("before", "nth").alias("before"), F.max_by("beyond", "nth").alias("beyond"),
        F.min("start").alias("start"), F.max("stop").alias("stop"),
        (F.sum("new_words") + F.max_by("rest", "nth")).alias("words"),
    )
    possible = saved(found.where(F.col("words") + F.col("before") + F.col("beyond") >= min_words), "possible-passages")
    return _extended(possible, source).where(F.col("words") >= min_words).select(
        "doc_id", "text_hash", "start", "stop", "words", F.col("head")["doc_id"].alias("first_doc_id")
    )


@F.pandas_udf(StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(whole: str, gone) -> str:
        kept, at = [], 0
        for span in gone:
            kept.append(whole[at : span["start"]])
            at = span["stop"] + whole.startswith(" ", span["stop"])
        return "".join([*kept, whole[at:]])

    return pd.Series([t if s is None else cut(t, s) for t, s in zip(text, spans)], dtype=object)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; all rows and columns stay."""
    cuts = passages.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_cuts"))
    touched, rest = touched_and_rest(docs, saved(cuts, "passage-cuts"))
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_cuts")))
    return rest.union(touched.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns)))
