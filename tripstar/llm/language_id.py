"""The language of a text, by a small convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import text_bytes

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Documents of each language that the network learns from, about, and windows of each at most.
SAMPLE_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 8
_BATCH_WINDOWS = 512


def windows_of(data: np.ndarray) -> np.ndarray:
    """The whole text in rows of WINDOW_BYTES; the last is filled with zeros."""
    n = max(1, -(-len(data) // WINDOW_BYTES))
    padded = np.zeros(n * WINDOW_BYTES, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(n, WINDOW_BYTES)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """Filters of several widths over one-hot bytes, the largest response of each, and a softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter in each window, and where it is."""
        best, places = [], []
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :span]]
            for k in range(1, len(table)):
                response += table[k][windows[:, k : k + span]]
            at = response.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1), 0), np.concatenate(places, axis=1)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """The largest responses alone, by the shortest way."""
        best, windows = [], windows.astype(np.intp)
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            response = np.take(table[0], windows[:, :span], axis=0)
            for k in range(1, len(table)):
                response += np.take(table[k], windows[:, k : k + span], axis=0)
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.responses(windows[i : i + 16]) for i in range(0, len(windows), 16)]
        return np.log(_softmax(np.concatenate(parts) @ self.weights + self.bias) + 1e-6)


def train(texts: list[bytes], labels: list[str], rounds: int = 4, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts, or windows of them in a row, by gradient descent (Adam)."""
    languages = sorted(set(labels))
    parts = [windows_of(np.frombuffer(t, np.uint8)) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([languages.index(label) for label in labels], [len(p) for p in parts])
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for table in filters:
        table[:, 0] = 0
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, filters, rng.normal(0, 0.1, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    params = [*net.filters, net.weights, net.bias]
    mean, spread, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 64):
            some = order[i : i + 64]
            inputs = x[some]
            hidden, places = net.pooled(inputs)
            error = _softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = []
            for j, width in enumerate(WIDTHS):
                own = slice(j * FILTERS, (j + 1) * FILTERS)
                slope = np.zeros_like(net.filters[j])
                for k in range(width):
                    seen = np.take_along_axis(inputs, places[:, own] + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), back[:, own])
                slopes.append(slope)
            step += 1
            for p, g, m, v in zip(params, [*slopes, hidden.T @ error, error.sum(axis=0)], mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _predict(net: ByteNetwork):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(rows: list[np.ndarray]) -> np.ndarray:
            """The mean log probabilities of each text, from windows of many texts at once."""
            counts = [len(r) for r in rows]
            return np.add.reduceat(net.log_probabilities(np.concatenate(rows)), np.cumsum([0, *counts[:-1]])) / np.array(counts)[:, None]

        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch.column("text"):
                waiting.append(windows_of(text_bytes(text)))
                size += len(waiting[-1])
                if size >= _BATCH_WINDOWS:
                    found.append(scored(waiting))
                    waiting, size = [], 0
            if waiting:
                found.append(scored(waiting))
            chance = _softmax(np.concatenate(found)) if found else np.zeros((0, len(net.languages)))
            best = chance.argmax(axis=1) if len(chance) else np.zeros(0, int)
            guess = pa.array([net.languages[k] for k in best], pa.string())
            yield batch.drop_columns(["text"]).append_column("guess", guess).append_column("sure", pa.array(chance.max(axis=1) if len(chance) else [], pa.float64()))

    return predict


def is_held_out(doc_id: Column) -> Column:
    """Documents that are kept for measuring accuracy and never learned from: a third of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _spread_windows(text: Column, draw: Column) -> Column:
    """Up to WINDOWS_PER_TEXT windows from all parts of a text, in order and joined together."""
    data = text.cast("binary")
    total = F.ceil(F.octet_length(data) / WINDOW_BYTES)
    taken = F.least(total, F.lit(WINDOWS_PER_TEXT))
    parts = []
    for k in range(WINDOWS_PER_TEXT):
        # Each window lies somewhere in its own share of the text. A short text gives all its windows.
        at = F.floor((k * total + F.pmod(F.xxhash64(draw, F.lit(k)), total)) / taken)
        parts.append(F.when(k < taken, F.substring(data, (at * WINDOW_BYTES + 1).cast("int"), F.lit(WINDOW_BYTES))).otherwise(F.lit(b"")))
    return F.concat(*parts)


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on about ``per_language`` labelled documents of each language that are not held out.

    The sample is random but the same in every run: a hash of id and text decides
    alone, with a limit that follows from the number of documents. So only the
    sample, eight windows from all over each text, reaches the driver, whatever the
    size of the table. Rows that repeat both id and text count once. Null or empty
    texts are left out. None without labels.
    """
    usable = docs.where(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = usable.select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    counts = {r["lang"]: r["n"] for r in drawn.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, per_language / max(n, 1))])
    sample = drawn.where(F.pmod("draw", F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))
    rows = sample.select("lang", "draw", _spread_windows(F.col("text"), F.col("draw")).alias("data")).groupBy("lang", "draw").agg(F.first("data").alias("data")).collect()
    rows.sort(key=lambda r: (r["lang"], r["draw"]))
    return train([bytes(r["data"]) for r in rows], [r["lang"] for r in rows]) if rows else None


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def detect_languages(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """Predict the language of every whole text.

    Every text is read in windows of 256 bytes; the language with the largest mean
    log probability over all its windows wins. Only ``text`` is an input.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64
    of the text), ``held_out``, ``lang_pred`` and ``score`` (0 to 1). A text that
    is null or has no letters is ``und`` with score 0, and so is every text if
    there is no model. Very long texts are read whole. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    judged_at_all = has_letters(text) & F.lit(model is not None)
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), is_held_out(F.col("doc_id")).alias("held_out"), judged_at_all.alias("letters"), text.alias("text"))
    if model is None:
        judged = source.withColumns({"guess": F.lit(""), "sure": F.lit(0.0)})
    else:
        id_type = source.schema["doc_id"].dataType.simpleString()
        judged = source.mapInArrow(_predict(model), f"doc_id {id_type}, text_hash long, held_out boolean, letters boolean, guess string, sure double")
    return judged.select(
        "doc_id", "text_hash", "held_out",
        F.when(F.col("letters"), F.col("guess")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("sure")).otherwise(0.0).alias("score"),
    )
