"""Encoding and decoding with a SentencePiece BPE model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.bpe import TokenPaths

SPACE = "▁"
_NORMAL, _BYTE = 1, 6
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CACHED_UNITS = 800_000


class PieceTransducer:
    """Maps text to piece ids and back.

    A space is put in front if the model asks for it, and spaces become U+2581. The
    pieces come from a dynamic program over the merges (``TokenPaths``), as a BPE
    encoding is not the path of best total score. Characters that no piece has become
    bytes. No piece holds a space after another character; the encodings between
    spaces are found once and remembered.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        normaliser = spec.normalizer_spec
        if normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces or spec.trainer_spec.model_type != 2:
            raise ValueError("only BPE models that leave the text as it is are supported")
        self.prefix = SPACE if normaliser.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == _BYTE}
        self.outputs = [p.piece.encode() if p.type == _NORMAL else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" for p in spec.pieces]
        self.paths = TokenPaths({p.piece: -p.score for p in spec.pieces if p.type == _NORMAL})
        self._units: dict[str, bytes] = {}

    def _encode_unit(self, unit: str) -> bytes:
        lasts, end, path = self.paths.last_tokens(unit), len(unit), []
        while end:
            piece = lasts[end - 1]
            if piece in self.ids:
                path.append(self.ids[piece])
            else:
                path += [self.byte_ids[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))]
            end -= len(piece)
        if len(self._units) >= _CACHED_UNITS:
            self._units.clear()
        known = self._units[unit] = np.array(path[::-1], np.int32).tobytes()
        return known

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a text, without begin or end marks."""
        units = _UNIT.findall(self.prefix + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(k or self._encode_unit(u) for k, u in zip(map(self._units.get, units), units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that has these ids."""
        data = b"".join(map(self.outputs.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").replace(SPACE, " ")[len(self.prefix) :]


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def _load(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and check that decoding gives it back.

    Returns one row for each row of ``docs``: ``doc_id``, ``pieces`` (ids) and
    ``restored`` (the decoded ids equal the text; only texts that hold U+2581
    itself, the sign for a space, do not come back). A null text is empty and has no
    pieces. Other columns are ignored.
    """
    model = _load(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            pieces = [transducer.encode(t) for t in texts]
            restored = [transducer.decode(p) == t for p, t in zip(pieces, texts)]
            ends = np.cumsum([0, *map(len, pieces)])
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int32), *pieces])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists.cast(pa.list_(pa.int32())), pa.array(restored, pa.bool_())], names=["doc_id", "pieces", "restored"])

    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts of encoded documents: ``doc_id`` and ``text`` from ``doc_id`` and ``pieces``; null pieces are an empty text."""
    model = _load(encoded, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            texts = [transducer.decode(np.array(p or [], np.int32)) for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    source = encoded.select("doc_id", "pieces")
    return source.mapInArrow(decode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string")
