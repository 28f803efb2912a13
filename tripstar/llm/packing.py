"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import saved

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Python's split() also cuts at these, which the tokenizer does not take for white space.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CACHED_CHUNKS = 800_000


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins what it separates.

    So the ids of a text are those of its chunks between white space, each of
    which is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for text in texts:
            chunks = _CHUNK.findall(text) if _NOT_SPACE.search(text) else text.split()
            found = list(map(self._ids.get, chunks))
            if None in found:
                new = list({c for c, ids in zip(chunks, found) if ids is None})
                if len(self._ids) + len(new) > _CACHED_CHUNKS:
                    self._ids.clear()
                    new = list(set(chunks))
                for chunk, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    self._ids[chunk] = np.array(encoding.ids, "<u4").tobytes()
                found = map(self._ids.__getitem__, chunks)
            yield b"".join(found)


_encoders: WeakKeyDictionary[Broadcast, ChunkEncoder] = WeakKeyDictionary()


def _encoder(tokenizer: Broadcast) -> ChunkEncoder:
    """The worker's encoder for a tokenizer.

    Spark takes the broadcast from a worker that turns to other work; the encoder
    and all that it remembers go with it.
    """
    if tokenizer not in _encoders:
        _encoders[tokenizer] = ChunkEncoder(tokenizer.value)
    return _encoders[tokenizer]


def _pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Every document's ids, with an end mark, in pieces of at most ``capacity``: what is needed to place and check them."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end, size = np.array([END_OF_TEXT], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids += end
                rows += [(row, k // size, k // 4, len(part) // 4, zlib.crc32(part)) for k in range(0, len(ids), size) if (part := ids[k : k + size])]
            row, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths instead of over pieces.

    Sequences with equal contents are planned together, so the work depends on the
    number of different lengths only. Returns rows ``(length, first_rank, ranks,
    each, sequence, offset)``: pieces of that length with ranks from ``first_rank``
    on go to sequences from ``sequence`` on, ``each`` of them side by side from
    ``offset``.
    """
    # Groups of planned sequences by free room: (first sequence, number of sequences).
    open_groups: dict[int, list[tuple[int, int]]] = {}
    rows, used = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r in open_groups if r >= length), default=capacity)
            if room in open_groups:
                first, number = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room]
            else:
                first, number = used, -(-left // (capacity // length))
                used += number
            each = min(room // length, left)
            full = min(number, left // each)
            rows.append((length, rank, full * each, each, first, capacity - room))
            open_groups.setdefault(room - each * length, []).append((first, full))
            rank, left = rank + full * each, left - full * each
            if number > full:
                open_groups.setdefault(room, []).append((first + full, number - full))
    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise all documents and give every piece a place in a sequence of ``capacity`` tokens.

    Each document is its ids and then id 0; only longer ones are cut, into pieces
    of ``capacity``. The driver plans with the number of pieces of each length,
    at most ``capacity`` numbers. Pieces then take the planned places by their rank
    among the pieces of equal length.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its place there). A
    null or empty text is the end mark alone. Repeated rows are packed as often as
    they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = saved(
        _pieces(docs, tokenizer_file, capacity).withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "packing-pieces"
    )
    # Ranks without gathering a length in one task: each part counts its own, after those of the parts before it.
    by_part = saved(pieces.groupBy("length", "_part").count(), "packing-counts")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = pieces.withColumn("_nth", F.row_number().over(within) - 1).join(starts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_nth"))

    histogram = {r["length"]: r["total"] for r in by_part.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    # As an Arrow table, the plan needs no Python workers of its own.
    columns = np.array(plan_sequences(histogram, capacity), np.int64).reshape(-1, 6).T
    plan = spark.createDataFrame(pa.table(list(map(pa.array, columns)), names=["length", "first", "ranks", "each", "sequence", "place"]))
    places = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "ranks", "each", "sequence", "place"))).alias("_slots"))
    slot = F.element_at(F.filter("_slots", lambda s: (s["first"] <= F.col("_rank")) & (F.col("_rank") < s["first"] + s["ranks"])), 1)
    placed = ranked.join(F.broadcast(places), "length").withColumn("_slot", slot).withColumn("_at", F.col("_rank") - F.col("_slot.first"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_slot.sequence") + F.floor(F.col("_at") / F.col("_slot.each"))).alias("sequence_id"),
        (F.col("_slot.place") + F.col("_at") % F.col("_slot.each") * F.col("length")).alias("offset"),
    )
