"""Toxic texts, scored after disguised spellings are undone by a noisy-channel decoder."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents of each class that the scorer learns from, at most.
SAMPLE_PER_CLASS = 3000
TOXIC_FROM = 0.3

# Characters written in place of letters, and the letters they may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# What the writer's disguises cost, as negative log probabilities: a look-alike for a letter or
# for nothing but itself, another sign inside a word that is meant or was put in, a look-alike
# that was put in, and one more of three or more equal letters.
_SUBSTITUTED, _LOOKALIKE_MEANT, _MEANT, _INSERTED, _INSERTED_LOOKALIKE, _REPEATED = 1.0, 7.0, 3.0, 1.0, 9.0, 0.3

_SYMBOLS = 64
_TABLED = 0x3000
_SLICE = 1 << 20
_REMEMBERED = 300_000
_SPACED = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){2,}(?!\S)")
_DISGUISED = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|[0-9@$!|+€][^\W\d_]|[^\W\d_][0-9@$€]|([^\W\d_])\1\1")
_WORDS = re.compile(r"[^\W\d_]+")


def _symbol(character: str) -> int:
    """a-z are 1 to 26, other letters share 27 to 63, anything else ends a word and is 0."""
    if not character.isalpha():
        return 0
    return ord(character) - 96 if "a" <= character <= "z" else 27 + ord(character) % 37


_SYMBOL_OF = np.array([_symbol(chr(i)) for i in range(_TABLED)], np.int32)


def letter_counts(text: str) -> np.ndarray:
    """How often each run of three symbols occurs in a lower-cased text, as a flat table."""
    total = np.zeros(_SYMBOLS**3, np.int64)
    for at in range(0, len(text), _SLICE):
        points = np.frombuffer((" " * (at == 0) + text[max(at - 2, 0) : at + _SLICE] + " ").encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(points < _TABLED, _SYMBOL_OF[np.minimum(points, _TABLED - 1)], 27 + points % 37)
        before, last, now = codes[:-2], codes[1:-1], codes[2:]
        total += np.bincount((np.where(last == 0, 0, before) * _SYMBOLS + last) * _SYMBOLS + now, minlength=len(total))
    return total


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        waiting, size = [], 0
        for text in batch.column("text"):
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= _SLICE:
                total += letter_counts("\n".join(waiting).lower())
                waiting, size = [], 0
        total += letter_counts("\n".join(waiting).lower())
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["letters", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Costs of each letter after the two before it, from the texts of all documents.

    Every task counts its own texts; the driver gets one sum for each of at most
    64**3 runs of three letters, however large the corpus is.
    """
    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_corpus_counts, "letters long, n long")
    total = np.zeros(_SYMBOLS**3)
    for row in parts.groupBy("letters").agg(F.sum("n").alias("n")).collect():
        total[row["letters"]] = row["n"]
    three = total.reshape((_SYMBOLS,) * 3)
    two = three.sum(axis=0)
    one = (two.sum(axis=0) + 1) / (two.sum() + _SYMBOLS)
    two = (two + 5 * one) / (two.sum(axis=1, keepdims=True) + 5)
    return -np.log((three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


class Restorer:
    """Finds the likeliest plain spelling of disguised words.

    The characters of a word span a lattice: each may stand for itself or for a
    letter that it looks like, a character between letters may have been put in,
    and a repeated letter may be one. The cheapest path under the letter model
    (Viterbi) is the restored word. A word without disguise has one path, itself.
    """

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def word(self, word: str) -> str:
        """The restored form of a lower-cased word."""
        if not _DISGUISED.search(word):
            return word
        cost, paths = self.costs, {(0, 0): (0.0, None)}
        for i, character in enumerate(word):
            own = _symbol(character)
            inside = own == 0 and 0 < i < len(word) - 1
            options = [(character, own, _LOOKALIKE_MEANT if character in LOOKALIKES else _MEANT if inside else 0.0)]
            options += [(letter, ord(letter) - 96, _SUBSTITUTED) for letter in LOOKALIKES.get(character, "")]
            if own:
                skipped = _REPEATED if i and character == word[i - 1] and character * 3 in word[max(i - 2, 0) : i + 3] else None
            else:
                skipped = _INSERTED_LOOKALIKE if character in LOOKALIKES else _INSERTED
            best: dict = {}
            for (before, last), (spent, trail) in paths.items():
                if skipped is not None and (spent + skipped, 0) < (best.get((before, last), (np.inf,))[0], 1):
                    best[before, last] = (spent + skipped, trail)
                for letter, symbol, extra in options:
                    total = spent + extra + float(cost[before, last, symbol])
                    state = (last if symbol else 0, symbol)
                    if total < best.get(state, (np.inf,))[0]:
                        best[state] = (total, (trail, letter))
            paths = best
        ends = [(spent + float(cost[before, last, 0]), i, trail) for i, ((before, last), (spent, trail)) in enumerate(paths.items())]
        trail, letters = min(ends, key=lambda e: e[:2])[2], []
        while trail:
            trail, letter = trail
            letters.append(letter)
        return "".join(reversed(letters))

    def joined(self, text: str) -> str:
        """Lower-cased text in which single letters with blanks between them stand together if that is likelier."""
        return _SPACED.sub(lambda m: self.word(m[0]), text.lower())

    def text(self, text: str) -> str:
        """The whole text restored, its words separated by one blank."""
        return " ".join(map(self.word, self.joined(text).split()))


def word_features(restored: str) -> list[int]:
    """What the scorer sees of a restored word: short codes of its beginnings and of the whole."""
    found = []
    for word in _WORDS.findall(restored):
        found += [zlib.crc32(word[:k].encode()) for k in range(3, min(len(word), 8))]
        found.append(zlib.crc32(word.encode() + b"."))
    return found


class _Weights(dict):
    """The weight of each word as written, worked out when it is first seen; starts anew when full."""

    def __init__(self, restorer: Restorer, weights: dict[int, float]):
        super().__init__()
        self.restorer, self.weights = restorer, weights

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = sum(self.weights.get(f, 0.0) for f in word_features(self.restorer.word(word)))
        if len(word) < 50:
            self[word] = value
        return value


def fit_weights(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, importance: np.ndarray, rounds: int = 200, penalty: float = 3e-3) -> tuple[float, dict[int, float]]:
    """Logistic regression with a preference for few features (accelerated proximal gradient).

    Each text has its features and, for each, the number of different words that
    have it. Features of fewer than three texts are left out.
    """
    names, columns = np.unique(np.concatenate([t[0] for t in texts]), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    values = np.concatenate([t[1] for t in texts]).astype(float)
    often = np.bincount(columns)[columns] >= 3
    rows, columns, values = rows[often], columns[often], values[often]
    scale = np.sqrt(np.bincount(columns, values**2, len(names)) / len(texts) + 1e-3)
    values = values / scale[columns]
    share = importance / importance.sum()
    weights = ahead = np.zeros(len(names))
    bias = bias_ahead = float(np.log((share @ labels) / (share @ (1 - labels))))
    # The largest curvature, by power iteration, sets the step.
    probe = np.ones(len(names))
    for _ in range(15):
        probe = np.bincount(columns, values * (share * np.bincount(rows, values * probe[columns], len(texts)))[rows], len(names))
        norm = np.linalg.norm(probe) or 1.0
        probe /= norm
    step, speed = 1 / (0.3 * norm + 0.3), 1.0
    for _ in range(rounds):
        margin = np.bincount(rows, values * ahead[columns], len(texts)) + bias_ahead
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        moved = ahead - step * np.bincount(columns, values * error[rows], len(names))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = bias_ahead - step * error.sum()
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, bias_ahead = new + (speed - 1) / faster * (new - weights), new_bias + (speed - 1) / faster * (new_bias - bias)
        weights, bias, speed = new, new_bias, faster
    return float(bias), {int(names[i]): float(weights[i] / scale[i]) for i in np.flatnonzero(weights)}


def is_held_out(doc_id: Column) -> Column:
    """Documents that are kept for measuring accuracy and never learned from: a quarter of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[Restorer, float, dict[int, float]]:
    """Learn the letter model from all texts and the scorer from labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; the largest counts if an id
    repeats). The scorer learns from at most ``per_class`` documents of each class
    that are not held out: those whose ids have the smallest hashes. They weigh as
    much as all labelled documents of their class. Without both classes the scorer
    has no weights and gives every text the same score.
    """
    restorer = Restorer(letter_model(docs))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
    sizes = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return restorer, -30.0 if not sizes.get(1) else 30.0, {}
    drawn = [known.where(F.col("_toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    # At most 2 * per_class ids, so the texts are met where they are read.
    chosen = F.broadcast(drawn[0].union(drawn[1]).withColumnRenamed("doc_id", "_id"))
    sample = docs.join(chosen, F.col("doc_id") == F.col("_id")).select("_toxic", F.col("text").cast("string").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column("_toxic"), batch.column("text")):
                words = sorted(set(restorer.joined(text.as_py() or "").split()))
                codes, often = np.unique(np.array([f for word in words for f in word_features(restorer.word(word))], np.uint32), return_counts=True)
                yield pa.RecordBatch.from_pydict({"toxic": pa.array([toxic.as_py()], pa.int32()), "codes": [codes.tobytes()], "often": [often.astype(np.uint32).tobytes()]})

    rows = sample.mapInArrow(features, "toxic int, codes binary, often binary").orderBy("toxic", "codes").collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    if not 0 < toxic.sum() < len(toxic):
        return restorer, -30.0 if not toxic.sum() else 30.0, {}
    weight = np.where(toxic == 1, sizes[1] / toxic.sum(), sizes[0] / (len(toxic) - toxic.sum()))
    return restorer, *fit_weights([(np.frombuffer(r["codes"], np.uint32), np.frombuffer(r["often"], np.uint32)) for r in rows], toxic, weight)


def toxicity_scores(docs: DataFrame, model: tuple[Restorer, float, dict[int, float]], with_text: bool = False) -> DataFrame:
    """Score every whole text for toxicity.

    Disguised words are restored first: look-alike characters, letters apart and
    repeated letters. Only ``text`` is an input.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``, ``score``
    (0 to 1), ``predicted`` (1 from a score of 0.3) and, ``with_text``, the
    ``restored`` text. A null text counts as empty and gets the score of a text
    without words. A very long text needs memory for its own words only. Repeated
    rows are scored each; other columns are ignored.
    """
    restorer, bias, weights = model
    source = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Weights(restorer, weights)
        for batch in batches:
            odds, restored = np.empty(batch.num_rows), []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                odds[i] = bias + sum(map(table.__getitem__, sorted(set(restorer.joined(text).split()))))
                if with_text:
                    restored.append(restorer.text(text))
            score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            out = batch.drop_columns(["text"]).append_column("score", pa.array(score)).append_column("predicted", pa.array((score >= TOXIC_FROM).astype(np.int32)))
            yield out.append_column("restored", pa.array(restored, pa.string())) if with_text else out

    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int"
    return source.mapInArrow(scored, schema + (", restored string" if with_text else ""))
