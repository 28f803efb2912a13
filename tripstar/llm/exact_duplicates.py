"""Exact duplicate documents, found by naming blocks of text."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import saved

BLOCK_BYTES = 16384


def block_prints(block: Column, attempt: int) -> Column:
    """Two 64-bit fingerprints of a block; every attempt has its own."""
    return F.struct(
        F.xxhash64(F.lit(2 * attempt), block).alias("left"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("right")
    )


def _blocks(text: Column, size: int) -> Column:
    """The text's UTF-8 bytes in pieces of ``size`` bytes; an empty text has one empty piece."""
    def cut(data: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int"))
        return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))

    return F.flatten(F.transform(F.array(text.cast("binary")), cut))


def _named(pairs: DataFrame) -> DataFrame:
    """Give every different ``left, right`` an integer; returns ``row, place, size, name``."""
    ordered = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    names = saved(ordered.withColumn("name", F.monotonically_increasing_id()), "block-names")
    return saved(pairs.join(names, ["left", "right"]).select("row", "place", "size", "name"), "named-blocks")


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
    prints: Callable[[Column, int], Column] = block_prints,
) -> DataFrame:
    """Find the documents whose (normalised) texts are identical.

    Texts are cut into blocks of ``block_bytes``. Different blocks get different
    integers, in sorted order; then adjacent pairs of integers are named the same
    way, again and again, until one integer is left for each text. Equal names of
    equal depth mean equal texts. Blocks travel as fingerprints, and one pass over
    the full blocks proves that no two different ones share theirs; otherwise all
    blocks get other fingerprints. So the result never rests on a hash.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (doc_id of
    the row that stays: the largest), ``group_size``, ``kept``, ``text_sha256``
    (lower-case hex) and ``text_hash`` (xxhash64 of the text as it came). Null counts as empty text. A null id is smaller than any
    other. Of rows that also share the largest id, one stays. Other columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), (normalise(text) if normalise else text).alias("text"))
    blocks = texts.select("doc_id", "text_hash", "text", _blocks(F.col("text"), block_bytes).alias("blocks"))
    for attempt in count():
        full = blocks.select(F.explode("blocks").alias("block")).select(prints(F.col("block"), attempt).alias("print"), "block").distinct()
        if full.groupBy("print").count().where("count > 1").isEmpty():
            break
    rows = saved(
        blocks.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", F.sha2("text", 256).alias("text_sha256"),
            F.transform("blocks", lambda b: prints(b, attempt)).alias("prints"),
        ),
        "block-prints",
    )
    pairs = rows.select("row", F.size("prints").alias("size"), F.posexplode("prints").alias("place", "print")).select(
        "row", "place", "size", "print.left", "print.right"
    )
    named, depth, done = _named(pairs), 0, None
    while True:
        whole = named.where("size = 1").select("row", F.lit(depth).alias("depth"), "name")
        done = whole if done is None else done.union(whole)
        if (rest := named.where("size > 1")).isEmpty():
            break
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        halves = rest.groupBy("row", F.floor(F.col("place") / 2).alias("half")).agg(
            side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"), F.ceil(F.first("size") / 2).alias("size")
        )
        named, depth = _named(halves.withColumnRenamed("half", "place")), depth + 1
    known = saved(rows.drop("prints").join(done, "row"), "text-names")
    groups = saved(
        known.groupBy("depth", "name").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")).where("group_size > 1"),
        "text-groups",
    )
    return known.join(groups, ["depth", "name"], "left").select(
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "text_hash",
    )
