"""Document quality from rules that vote, weighted by how often each is right."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import saved, text_bytes, windows, words_of

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_marked_words", "n_letters")
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
# For each byte: is it a symbol; does it begin a letter (all beyond ASCII count as such); does it begin a character of a word.
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_IS_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) >= 0xC0)
_IN_WORD = ~np.isin(np.arange(256), list(_SPACES)) & ~((np.arange(256) & 0xC0) == 0x80)


def text_counts(data: np.ndarray) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` for one UTF-8 text."""
    words, _, after = words_of(data)
    _, which, found = np.unique(windows(words, WINDOW_WORDS), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(found[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW_WORDS, -1)
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(_SPACES)]
    return (
        len(words), int(_IN_WORD[data].sum()), int(_IS_SYMBOL[data].sum()), len(lines) - len(set(lines)),
        int((np.cumsum(edges) > 0).sum()), len(lines), len(np.unique(words)),
        int(_IS_SYMBOL[data[after - 1]].sum()), int(_IS_LETTER[data].sum()),
    )


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([text_counts(text_bytes(t)) for t in batch.column("text")], np.int64).reshape(-1, len(_COUNTS))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], names=["doc_id", *_COUNTS])


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good text, -1 for bad, 0 to abstain. Most rules only know bad text."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    length = F.col("word_chars") / words
    blamed = {
        "symbols": F.col("n_symbols") / words > 0.1,
        "marked_words": F.col("n_marked_words") / words > 0.1,
        "letters": F.col("n_letters") < 0.8 * F.col("word_chars"),
        "repetition": F.col("n_repeat_words") / words > 0.25,
        "lines": (F.col("n_dup_lines") / lines > 0.3) & (F.col("n_dup_lines") > 2),
        "word_length": (words >= MIN_WORDS) & ((length < 2.5) | (length > 12)),
        "variety": (words >= MIN_WORDS) & (F.col("n_distinct_words") / F.sqrt(words) < 2.5),
    }
    return {name: F.when(bad, -1).otherwise(0) for name, bad in blamed.items()} | {"length": F.when(words >= 50, 1).otherwise(0)}


def fit_votes(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of good documents, and how likely each vote of each rule is on good and on bad ones.

    ``patterns`` has a row for each combination of votes and ``weights`` the
    number of documents that have it. Expectation-maximisation: the rules judge
    independently, given the true quality. It starts from the suspicion that a
    document with a bad vote is bad, and from there every rate is free: a rule that
    often blames texts to which no other rule objects loses its weight. The results have a
    row for each of the votes -1, 0 and 1.
    """
    outcomes = np.stack([patterns < 0, patterns == 0, patterns > 0])
    chance = np.where((patterns < 0).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        on_good = ((weights * chance) @ outcomes + 1) / (weights @ chance + 3)
        on_bad = ((weights * (1 - chance)) @ outcomes + 1) / (weights @ (1 - chance) + 3)
        good = float((weights @ chance + 9) / (weights.sum() + 10))
        odds = np.log(good / (1 - good)) + np.einsum("vpr,vr->p", outcomes, np.log(on_good / on_bad))
        chance = 1 / (1 + np.exp(-odds))
    return good, on_good, on_bad


def quality_verdicts(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Decide which documents are good enough to keep.

    Eight rules look at symbols, words that end in one, letters, repetition,
    repeated lines, word length, variety and length, and vote or abstain. How far
    each is to be trusted is learned from the votes of all documents, without
    labels, and gives every document a probability of being good. Noise is seen by
    several rules at once; a clean source that a single rule dislikes is kept. The
    driver sees only how many documents have each of the at most 2**8 combinations
    of votes.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 20 words or over 30 % repeated words), ``kept`` (not
    failed and a probability of at least ``threshold``) and ``quality`` (that
    probability). Words are runs of anything but ASCII white space. A null text
    has no words; very long texts are read whole. Other columns are ignored.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = ", ".join([f"doc_id {source.schema['doc_id'].dataType.simpleString()}", *(f"{c} long" for c in _COUNTS)])
    rules = votes()
    counted = saved(source.mapInArrow(_counts, schema).select("*", *(v.cast("int").alias(f"vote_{k}") for k, v in rules.items())), "text-counts")
    names = [f"vote_{k}" for k in rules]
    found = counted.groupBy(names).count().collect()
    patterns = np.array([[row[n] for n in names] for row in found], float).reshape(-1, len(names))
    good, on_good, on_bad = fit_votes(patterns, np.array([row["count"] for row in found], float))
    odds = F.lit(float(np.log(good / (1 - good))))
    for name, (blame, silence, praise) in zip(names, np.log(on_good / on_bad).T.tolist()):
        odds = odds + F.when(F.col(name) < 0, blame).when(F.col(name) > 0, praise).otherwise(silence)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return counted.select("doc_id", *_COUNTS[:5], failed.alias("base_failed"), (~failed & (quality >= threshold)).alias("kept"), quality.alias("quality"))
