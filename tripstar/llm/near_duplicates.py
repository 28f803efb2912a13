"""Near-duplicate documents by weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.bag_minhash import shingle_bag, signature
from tripstar.llm.bloom import likely_in
from tripstar.llm.common import mix, saved, text_bytes, word_hashes
from tripstar.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
# Texts that share a band are paired as rows up to this number; more are compared inside tasks.
MAX_PAIRED = 5
# A task compares two blocks of about so many texts, and about so many shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 400, 500_000
_COLUMNS = 4096
FEATURE_ROWS = 256

_FEATURES = "doc_id long, text_hash long, bag long, size int, keys array<long>, elements binary"


def _bag_elements(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A set that stands for the multiset: each repetition gets a name of its own."""
    repeated = np.repeat(values, counts)
    nth = np.arange(len(repeated)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique((mix(repeated + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32))


def _band_keys(names: np.ndarray) -> np.ndarray:
    """One key for each band; different bands have different keys."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + names[k::ROWS])
    return keys.view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A worker holds the features of a few texts, not those of a whole batch.
        for part in (batch.slice(at, FEATURE_ROWS) for at in range(0, batch.num_rows, FEATURE_ROWS)):
            rows = []
            for text in part.column("text"):
                values, counts = shingle_bag(word_hashes(text_bytes(text)), SHINGLE_WORDS)
                if not len(values):
                    rows.append((None, 0, None, None))
                    continue
                keys = _band_keys(signature(values, counts, BANDS * ROWS))
                bag = int(np.sum(mix(values ^ mix(counts.astype(np.uint64)))).view(np.int64))
                rows.append((bag, int(counts.sum()), keys, _bag_elements(values, counts).tobytes()))
            bag, size, keys, elements = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(bag, pa.int64()), pa.array(size, pa.int32()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(elements, pa.binary())],
                names=["doc_id", "text_hash", "bag", "size", "keys", "elements"],
            )


def _meetings(features: DataFrame) -> DataFrame:
    """``key, bag, texts, blocks`` for all different bags that share a band's key with another."""
    one_each = saved(features.where("bag is not null").groupBy("bag").agg(F.first("size").alias("size"), F.first("keys").alias("keys")), "near-keys")
    entries = one_each.select("bag", "size", F.explode("keys").alias("key"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    shared = saved(
        entries.groupBy("key").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles")).where("texts > 1").select("key", "texts", blocks.alias("blocks")),
        "near-shared",
    )
    # Most keys have one bag; they drop out here and not after a shuffle.
    return saved(likely_in(entries.select("key", "bag"), "key", shared.select("key"), shared.count()).join(shared, "key"), "near-meetings")


def _few_paired(meetings: DataFrame) -> DataFrame:
    """All pairs of bags (a < b) that meet among at most MAX_PAIRED."""
    together = meetings.where(F.col("texts") <= MAX_PAIRED).groupBy("key").agg(F.collect_list("bag").alias("bags"))
    return together.select(F.explode("bags").alias("a"), "bags").select("a", F.explode("bags").alias("b")).where("a < b").distinct()


def _forest(similarity: float):
    def links(table: pa.Table) -> pa.Table:
        """Links that connect the texts of one table just as all links between them would."""
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("elements")]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles that only one text has cannot overlap.
        number = np.cumsum(holders > 1) - 1
        common = holders[column] > 1
        column, owner = number[column[common]], owner[common]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(sets), len(sets)))
        for at in range(0, int(number[-1]) + 1, _COLUMNS):
            part = slice(*np.searchsorted(column, [at, at + _COLUMNS]))
            held = np.zeros((len(sets), _COLUMNS), np.float32)
            held[owner[part], column[part] - at] = 1
            both += held @ held.T
        near = both >= similarity * (sizes[:, None] + sizes - both) - 1e-9
        unseen, found = np.ones(len(sets), bool), []
        for root in range(len(sets)):
            waiting = [root] if unseen[root] else []
            unseen[root] = False
            while waiting:
                one = waiting.pop()
                new = np.flatnonzero(near[one] & unseen)
                unseen[new] = False
                found += [(one, other) for other in new]
                waiting += new.tolist()
        bags = table.column("bag").to_numpy()
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": bags[a], "b": bags[b]})

    return links


def _many_linked(meetings: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links between bags that meet among more than MAX_PAIRED: every two blocks of them come together in one task."""
    own = F.pmod(F.xxhash64("bag"), F.col("blocks")).cast("int")
    blocks = meetings.where(F.col("texts") > MAX_PAIRED).select("key", "bag", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = blocks.where("blocks = 1 or own != other").select("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "bag")
    return tasks.join(bags.select("bag", "elements"), "bag").groupBy("key", "one", "two").applyInArrow(_forest(similarity), "a long, b long").distinct()


def _similar(similarity: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(batch.column("a_elements"), batch.column("b_elements")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint32) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                good.append(both >= similarity * (len(one) + len(other) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return check


def _links(features: DataFrame, similarity: float) -> DataFrame:
    """Pairs of bags whose multisets of shingles really overlap enough; of large groups, as many as connect them."""
    meetings = _meetings(features)
    pairs = saved(_few_paired(meetings), "near-pairs")
    wanted = saved(meetings.select("bag").distinct(), "near-wanted")
    # Most documents meet no other; they drop out here and not after a shuffle of all elements.
    sought = likely_in(features.select("bag", "size", "elements"), "bag", wanted.withColumnRenamed("bag", "key"), wanted.count())
    # An inner join, as Spark would move a semi join in front of the filter.
    bags = saved(
        sought.join(wanted, "bag").groupBy("bag").agg(F.first("size").alias("size"), F.first("elements").alias("elements")),
        "near-bags",
    )
    sides = [bags.select(F.col("bag").alias(x), F.col("size").alias(f"{x}_size"), F.col("elements").alias(f"{x}_elements")) for x in "ab"]
    sizes = [s.drop(f"{x}_elements") for s, x in zip(sides, "ab")]
    possible = pairs.join(sizes[0], "a").join(sizes[1], "b").where(
        F.least("a_size", "b_size") >= similarity * F.greatest("a_size", "b_size")
    )
    checked = possible.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_elements", "b_elements").mapInArrow(_similar(similarity), "a long, b long")
    return checked.union(_many_linked(meetings, bags, similarity))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Put every document into the class of the documents it is a near copy of.

    Two documents are linked if the weighted Jaccard similarity of their
    multisets of five-word shingles is at least ``similarity``; classes are the
    connected components of the links. Only ``doc_id`` and ``text`` are read.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash``
    (xxhash64 of the text), ``class_id`` (the smallest doc_id of the class) and
    ``kept`` (true for one document of each class, the one with that id).

    A text that is null or has no word is alone in its class and is kept. A text
    of fewer than five words is one shingle. Rows that repeat both id and text
    share one fate. A null id sorts before every other.

    Identical bags count as one from the start. All documents that share a band of
    their BagMinHash signatures are compared with each other. Where many share one,
    tasks compare blocks of them and return only the links that connect them, so
    there is never a row for each pair of a large group.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    features = saved(source.mapInArrow(_features, _FEATURES), "near-features")
    component = connected_components(_links(features, similarity))
    member = F.struct("doc_id", "text_hash")
    firsts = features.where("bag is not null").groupBy("bag").agg(F.min(member).alias("first"), F.count("*").alias("rows"))
    named = firsts.join(component.withColumnRenamed("node", "bag"), "bag", "left").withColumn("component", F.coalesce("component", "bag"))
    lead = named.groupBy("component").agg(F.min("first").alias("lead"), F.sum("rows").alias("total")).where("total > 1")
    classes = saved(named.select("bag", "component").join(lead, "component").select("bag", "lead"), "near-classes")
    lead = F.coalesce("lead", member)
    return features.select("doc_id", "text_hash", "bag").join(classes, "bag", "left").select(
        "doc_id", "text_hash", lead["doc_id"].alias("class_id"), lead.eqNullSafe(member).alias("kept")
    )
