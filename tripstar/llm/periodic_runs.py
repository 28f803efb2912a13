"""Stretches of text that repeat themselves: the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import text_bytes

# A run holds its period at least so many times, and at least so many words.
MIN_REPEATS, MIN_WORDS = 4, 6

_FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _matching(words: np.ndarray, at: int, lag: int) -> int:
    """How many words in a row, from ``at`` on, equal the word ``lag`` further on."""
    total, size = 0, 64
    while True:
        ahead = words[at + lag + total : at + lag + total + size]
        differ = np.flatnonzero(words[at + total : at + total + len(ahead)] != ahead)
        if len(differ):
            return total + int(differ[0])
        total += len(ahead)
        if len(ahead) < size:
            return total
        size *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start, then period.

    Periods are taken in octaves (1, 2 to 3, 4 to 7, ...). A run overlaps itself,
    moved by its period, in at least ``k`` words, the same ``k`` for the octave.
    So some run of ``k`` words occurs there twice, one period apart, and not in
    between, as ``k`` is no less than the period. Every two neighbouring
    occurrences are therefore a seed, which is extended to both sides. For each
    distance, seeds that an earlier extension has covered are passed over. If no
    ``k`` words repeat, no longer ones do, and the search ends.
    """
    n, found = len(words), []
    backwards = words[::-1]
    names, size, low = words.astype(np.int64), 1, 1
    base = max(n, int(words.max(initial=0))) + 1
    while n >= max(MIN_WORDS, MIN_REPEATS * low):
        k = MIN_WORDS - 1 if low == 1 else (MIN_REPEATS - 1) * low
        while 2 * size <= k:
            # The name of a longer stretch comes from the names of its halves, so equal names mean equal words.
            names = np.unique(names[:-size] * base + names[size:], return_inverse=True)[1]
            size *= 2
        grams = names[: n - k + 1] * base + names[k - size :][: n - k + 1]
        order = np.argsort(grams, kind="stable")
        same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(same):
            break
        seeds, lags = order[same], order[same + 1] - order[same]
        own = (lags >= low) & (lags < 2 * low)
        seeds, lags = seeds[own], lags[own]
        by_lag = np.lexsort((seeds, lags))
        seeds, lags = seeds[by_lag], lags[by_lag]
        for group in np.split(np.arange(len(seeds)), np.flatnonzero(np.diff(lags)) + 1):
            at = 0
            while at < len(group):
                seed, lag = int(seeds[group[at]]), int(lags[group[at]])
                covered = seed + _matching(words, seed, lag)
                start = seed - _matching(backwards, n - seed - lag, lag)
                length = covered - start + lag
                if length >= max(MIN_WORDS, MIN_REPEATS * lag):
                    found.append((start, length, lag))
                at = int(np.searchsorted(seeds[group], covered))
        low *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, runs, collapsed = [], [], []
        for text in batch.column("text"):
            # Without an argument, bytes are split at the six ASCII white-space characters.
            words = text_bytes(text).tobytes().split()
            own = find_runs(pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()) if len(words) >= MIN_WORDS else []
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words_left = [words[i] for i in np.flatnonzero(kept)]
            counts.append(len(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            collapsed.append(b" ".join(words_left if own else words))
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every stretch of each text that repeats a few words at least four times.

    Words are separated by ASCII white space. A run is a stretch of at least six
    words in which words one period apart are equal, for the smallest such period,
    that is at least four periods long and as long as it can be. Its last
    repetition may be incomplete.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``runs``
    (``start`` as a word number from 0, ``length`` and ``period`` in words; by
    start, then period) and ``collapsed``, the words with one space between them
    and of every run only the first period. Null, empty and blank texts have no
    words and an empty ``collapsed``. Repeated rows and null ids are treated like
    all others, very long texts as a whole; other columns are ignored.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(_search, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {_FOUND}")


def run_digest(found: DataFrame) -> DataFrame:
    """One comparable row for each row of ``periodic_runs``.

    ``doc_id``, ``n_runs``, the longest run (``start``, ``length``, ``period``,
    ``exponent_milli``: length by period in thousandths; of equally long ones the
    first, then the one of the smallest period; nulls without runs), and SHA-256
    digests of all runs and of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
