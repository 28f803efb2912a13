"""Exact token counts for every prefix of a text, under a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.bpe import TokenPaths

# The tokenizer's split pattern, and the coarser split that never cuts one of its pieces.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_SPACE = regex.compile(r"\s")
_LATE_CONTRACTIONS = ("'re", "'ve", "'ll")
_CACHED_UNITS = 800_000


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of texts and of all their prefixes.

    Texts fall into units that the tokenizer never joins. One dynamic program gives
    a unit's count and those of all its prefixes; those of a text follow by
    addition. The counts of whole units are remembered, and those of prefixes where
    they were asked for.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.paths = TokenPaths({bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()})
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._units: dict[str, bytes | tuple[int, ...]] = {}
        self._totals: dict[str, int] = {}

    def _piece_counts(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "surrogatepass")
        counts = [0]
        for end, token in enumerate(self.paths.last_tokens(data), 1):
            counts.append(counts[end - len(token)] + 1)
        if len(data) > len(piece):
            ends = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in piece])
            counts = [0, *(counts[e] for e in ends)]
        if piece in _LATE_CONTRACTIONS:
            counts[2] = 2  # before its last letter, the contraction is a quote and a letter
        return counts[1:]

    def unit_counts(self, unit: str):
        """Token counts of the unit's prefixes of 1, 2, ... characters."""
        known = self._units.get(unit)
        if known is None:
            pieces = _PIECE.findall(unit)
            counts = self._piece_counts(unit) if len(pieces) == 1 else [0]
            for piece in pieces if len(pieces) > 1 else ():
                before = counts[-1]
                counts += [before + c for c in self.unit_counts(piece)]
            counts = counts[-len(unit) :]
            known = bytes(counts) if max(counts) < 256 else tuple(counts)
            if len(self._units) >= _CACHED_UNITS:
                self._units.clear()
            self._units[unit] = known
        return known

    def _segments(self, text: str) -> list[str]:
        """Ordinary text and special tokens in turn."""
        return self._split.split(text) if self._split and any(s in text for s in self.special) else [text]

    def _total(self, unit: str) -> int:
        """Tokens of a whole unit."""
        known = self._totals.get(unit)
        if known is None:
            pieces = _PIECE.findall(unit)
            if len(pieces) > 1:
                known = sum(map(self._total, pieces))
            else:
                data, known = unit.encode("utf-8", "surrogatepass"), 0
                lasts, end = self.paths.last_tokens(data), len(data)
                while end:
                    end -= len(lasts[end - 1])
                    known += 1
            if len(self._totals) >= _CACHED_UNITS:
                self._totals.clear()
            self._totals[unit] = known
        return known

    def _plain_count(self, segment: str) -> int:
        units = _UNIT.findall(segment)
        return sum([k or self._total(u) for k, u in zip(map(self._totals.get, units), units)])

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special token inside it counts as one."""
        return sum(1 if i % 2 else self._plain_count(s) for i, s in enumerate(self._segments(text)))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for every i from 0 to the text's length."""
        counts, base = [0], 0
        segments = self._segments(text)
        for i, segment in enumerate(segments):
            if i % 2:
                # Until its last character, a special token is ordinary text that continues the segment before it.
                unfinished = self._ordinary(segments[i - 1] + segment[:-1])[len(segments[i - 1]) + 1 :]
                start = base - self._plain_count(segments[i - 1])
                counts += [start + c for c in unfinished] + [base + 1]
                base += 1
            else:
                counts += [base + c for c in self._ordinary(segment)[1:]]
                base += self._plain_count(segment)
        return np.array(counts, np.int32)

    def _ordinary(self, segment: str) -> list[int]:
        counts, base, gap = [0], 0, ""
        for unit in _UNIT.findall(segment):
            own = [base + c for c in self.unit_counts(unit)]
            base = own[-1]
            if gap and _SPACE.match(unit):
                # A text that ends here has all this white space in one piece.
                own[0] = counts[-1 - len(gap)] + self.unit_counts(gap + unit[0])[-1]
            counts += own
            gap = unit if _SPACE.match(unit[-1]) else ""
        return counts

    def longest_prefix(self, text: str, limit: int) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens."""
        if self._split and any(s in text for s in self.special):
            return int(np.flatnonzero(self.prefix_counts(text) <= limit)[-1])
        # Every unit has a token, so a text's first ones are enough. Of these, only what follows
        # the last unit within the limit needs a table, as white space alone looks back.
        units = [u.group() for u in islice(_UNIT.finditer(text), limit + 2)]
        totals = [0, *accumulate(map(self._total, units))]
        begin, end = bisect_right(totals, limit) - 1, bisect_right(totals, limit + 1)
        while begin and _SPACE.match(units[begin - 1][-1]):
            begin -= 1
        rest = self.prefix_counts("".join(units[begin:end])) <= limit - totals[begin]
        return sum(map(len, units[:begin])) + int(np.flatnonzero(rest)[-1])


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text and find where each would be cut.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and
    ``chars_within_limit`` (length of the longest prefix of at most ``limit``
    tokens). No begin or end tokens are added; the tokenizer's special tokens are
    recognised inside texts. A null text is empty. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens = [counter.count(t) for t in texts]
            within = [len(t) if n <= limit else counter.longest_prefix(t, limit) for t, n in zip(texts, tokens)]
            yield batch.drop_columns(["text"]).append_column("n_tokens", pa.array(tokens, pa.int64())).append_column("within", pa.array(within, pa.int64()))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, within long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), F.col("within").alias("chars_within_limit"))


def prefix_tables(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Store the token count of every prefix: ``doc_id`` and ``prefix_tokens``, an array with an entry for 0, 1, ... characters.

    ``tokens_before`` and ``characters_within`` answer budget questions from it.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer.value)
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                table = pa.array([counter.prefix_counts(text.as_py())], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row : row + 1], table], names=["doc_id", "prefix_tokens"])

    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return source.mapInArrow(tables, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, prefix_tokens array<int>")


def tokens_before(characters: int):
    """Tokens of the first ``characters`` characters, from ``prefix_tokens``."""
    return F.element_at("prefix_tokens", F.least(F.lit(characters + 1), F.size("prefix_tokens")))


def characters_within(limit: int):
    """Length of the longest prefix of at most ``limit`` tokens, from ``prefix_tokens``."""
    places = F.transform("prefix_tokens", lambda n, i: F.when(n <= limit, i))
    return F.array_max(places)
