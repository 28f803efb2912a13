"""Ranked search for texts by their rare words, exact and without scoring every text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import saved, text_bytes

TOP = 50
# Terms of the items that are searched for at once, about; more items take several searches.
BLOCK_TERMS = 500_000
# A task orders so many impacts at a time by the length of their vectors, and cuts them into buckets of so many texts.
_HELD_IMPACTS, _BUCKET_TEXTS = 2_000_000, 4096
# Partial results of an item are merged in so many parts before they meet.
_MERGE_PARTS = 64

# ASCII letters and digits belong to terms, the former as small letters, and so does all beyond ASCII.
_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(data: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: letters and digits of ASCII, A-Z lowered, and all characters beyond it."""
    return data.translate(_FOLDED).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [sorted(set(terms_of(text_bytes(t).tobytes()))) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(own, pa.list_(pa.binary()))], names=["item_id", "terms"])


def _counted(vocabulary: list[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary)}
        for batch in batches:
            lengths, places, often = [], [], []
            for text in batch.column("text"):
                terms = terms_of(text_bytes(text).tobytes())
                known = np.fromiter(map(number.get, terms, repeat(-1)), np.int64, len(terms))
                term, tf = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(terms))
                places.append(term.astype(np.int32))
                often.append(tf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "tf"],
            )

    return count


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each term occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(batch.column("terms").flatten().to_numpy())
        if len(own) > len(total):
            own, total = total, own
        total[: len(own)] += own
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "df"])


class _Item:
    """One item's weights, heaviest first, and the best texts so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        # The length of what is left of the weights after the first 0, 1, 2, ... of them.
        self.rest = np.sqrt(np.append(np.cumsum((self.weights[::-1].astype(float)) ** 2)[::-1], 0))
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self, top: int) -> int:
        """A text below this score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, top: int) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[:top]
        self.scores, self.ids = scores[best], ids[best]


class _Bucket:
    """Impact vectors of similar length, by text and by term."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, lengths: np.ndarray, terms: int):
        self.keys, self.impact, self.lengths, self.width = owner * terms + term, impact, lengths, terms
        self.by_term = np.argsort(term, kind="stable")
        self.sorted_terms = term[self.by_term]
        self.owner = owner

    def exact(self, texts: np.ndarray, item: _Item) -> np.ndarray:
        """The scores of some texts, in integers."""
        wanted = texts[:, None] * self.width + item.terms[None, :]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (np.where(self.keys[at] == wanted, self.impact[at], 0) * item.weights[None, :]).sum(axis=1)

    def survivors(self, item: _Item, least: int) -> np.ndarray:
        """The texts that may reach a score, by bounds on single coordinates."""
        # A text without any of the first terms gets no more than the length of the others allows.
        first = int(np.argmax(item.rest * self.lengths[0] < least * (1 - 1e-9)))
        lo, hi = (np.searchsorted(self.sorted_terms, item.terms[:first], side) for side in ("left", "right"))
        found = self.by_term[np.repeat(lo - np.append(0, np.cumsum(hi - lo)[:-1]), hi - lo) + np.arange((hi - lo).sum())]
        part = np.bincount(self.owner[found], np.repeat(item.weights[:first], hi - lo) * self.impact[found].astype(float), len(self.lengths))
        return np.flatnonzero((part > 0) & (part + item.rest[first] * self.lengths >= least * (1 - 1e-9)))


def _best(items: list[tuple[np.ndarray, np.ndarray]], texts: int, all_terms: int, width: int, top: int):
    """Search a task's texts for every item: texts in blocks, each ordered by the length of the vectors."""

    def search(block: list[pa.RecordBatch], best: list[_Item]) -> None:
        table = pa.Table.from_batches(block).combine_chunks()
        n, sizes = table.column("n").to_numpy(), table.column("terms").combine_chunks().value_lengths().to_numpy()
        ids = table.column("doc_id").to_numpy()
        term, tf = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
        owner = np.repeat(np.arange(len(n)), sizes)
        long = 50 + (50 * n * texts) // all_terms
        impact = (1_000_000_000 * tf) // (1000 * tf + 20 * long[owner])
        lengths = np.sqrt(np.bincount(owner, impact.astype(float) ** 2, len(n)))
        order = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(sizes) - sizes
        for at in range(0, len(order), _BUCKET_TEXTS):
            own = order[at : at + _BUCKET_TEXTS]
            if not lengths[own[0]]:
                break
            entries = np.repeat(starts[own] - (np.cumsum(sizes[own]) - sizes[own]), sizes[own]) + np.arange(sizes[own].sum())
            bucket = _Bucket(np.repeat(np.arange(len(own)), sizes[own]), term[entries], impact[entries], lengths[own], width)
            for item in best:
                least = item.least(top)
                # No text of this bucket can reach the score, by the Cauchy-Schwarz inequality.
                if item.rest[0] * lengths[own[0]] < least * (1 - 1e-9):
                    continue
                near = bucket.survivors(item, least)
                scores = bucket.exact(near, item)
                good = scores >= least
                item.add(scores[good], ids[own[near[good]]], top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, block, held = [_Item(*i) for i in items], [], 0
        for batch in batches:
            block.append(batch)
            held += len(batch.column("terms").flatten()) + batch.num_rows
            if held >= _HELD_IMPACTS:
                search(block, best)
                block, held = [], 0
        if block:
            search(block, best)
        number = np.repeat(np.arange(len(best)), [len(i.ids) for i in best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([i.ids for i in best], [i.scores for i in best]))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    return run


def _top(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each item, the ``top`` documents that share the most telling terms with it.

    ``items`` has ``item_id`` and ``text``. A term of an item weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where N documents have terms and df
    of them this one. A document's impact of a term grows with its occurrences,
    less so the longer the document is. The score is the sum of weight times impact
    over the item's different terms, in whole numbers.

    Every task takes the documents' impact vectors in order of length. Buckets
    whose longest vector can't reach the item's best ``top`` so far are passed
    over. Inside a bucket, only documents that hold one of the item's heavier
    terms, and can still reach that score with the others, are scored exactly.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; of equal
    scores the smaller doc_id comes first. Only documents with a score above 0 are
    returned, so an item may have fewer than ``top`` or none. Null and empty texts
    have no terms. Rows that repeat an item_id are one item with the terms of all.
    Documents with a null id are not returned but count in the statistics;
    repeated documents are ranked each. Very long texts are read as a whole; other
    columns are ignored.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    listed = saved(
        items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(_item_terms, f"item_id {id_type}, terms array<binary>")
        .select("item_id", F.explode("terms").alias("term")).distinct(),
        "search-items",
    )
    blocks = max(1, math.ceil(listed.count() / BLOCK_TERMS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    results = None
    for block in range(blocks):
        own = listed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        by_item: dict = {}
        for row in own.collect():
            by_item.setdefault(row["item_id"], []).append(bytes(row["term"]))
        vocabulary = sorted({t for terms in by_item.values() for t in terms})
        number = {t: i for i, t in enumerate(vocabulary)}
        counted = saved(texts.mapInArrow(_counted(vocabulary), "doc_id long, n long, terms array<int>, tf array<long>"), "search-terms")
        with_terms, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        for row in counted.select("terms").mapInArrow(_holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
            df[row["term"]] = row["df"]
        weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        places = [np.array([number[t] for t in terms], np.int64) for terms in by_item.values()]
        search = _best([(p, weights[p]) for p in places], with_terms, max(all_terms, 1), max(len(vocabulary), 1), top)
        found = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
        # First in parts, so that no task gets what all others found for an item.
        merged = _top(_top(found.withColumn("part", F.spark_partition_id() % _MERGE_PARTS), top, "item", "part").drop("rank"), top, "item")
        names = spark.createDataFrame(list(enumerate(by_item)), f"item long, item_id {id_type}")
        ranked = merged.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        results = ranked if results is None else results.union(ranked)
    return results


# What the search returns for the documents and the benchmark items, in DuckDB's SQL.
RANKED_SEARCH_SQL = r"""WITH
document_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
item_terms AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM document_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS N_docs, sum(n)::BIGINT AS L FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM document_terms WHERE term IN (SELECT term FROM item_terms) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(N_docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * N_docs) // L))))::BIGINT AS score
  FROM item_terms JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50"""
