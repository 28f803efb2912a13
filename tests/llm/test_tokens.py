"""Token counts, packing and piece ids against the tokenizer libraries."""

import gc
import os
import random
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.tables import ODD_TEXTS, documents
from tripstar.llm.packing import ChunkEncoder, _encoder, pack_documents, plan_sequences
from tripstar.llm.piece_transducer import PieceTransducer, decode_pieces, encode_pieces
from tripstar.llm.queries import tokenizer_path
from tripstar.llm.token_counts import PrefixCounter, characters_within, prefix_tables, token_counts, tokens_before

# Fragments that meet at awkward places: contractions, white space, special tokens, several scripts.
FRAGMENTS = ["a", "re", "'", "'re", "'ll", "'s", " ", "  ", "\n", "\t", "é", "ß", "漢", "1", "23", ".", "!?", "<|endoftext|>", "<|endof", "the", "\xa0", "　", "\x1c", "🙂", "I'm", "\r\n", "▁"]


def odd_texts(n, seed):
    rng = random.Random(seed)
    return [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randrange(13))) for _ in range(n)]


def read(name, mode="r"):
    with open(tokenizer_path(name), mode) as file:
        return file.read()


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return lambda name: Tokenizer.from_file(tokenizer_path(name))


def test_every_prefix_has_its_exact_count(library):
    counter, tokenizer = PrefixCounter(read("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    for text in odd_texts(300, 1):
        if len(text) < 100:
            prefixes = [text[:i] for i in range(len(text) + 1)]
            expected = [len(e.ids) for e in tokenizer.encode_batch(prefixes, add_special_tokens=False)]
            assert counter.prefix_counts(text).tolist() == expected, repr(text)
            assert counter.longest_prefix(text, 3) == max(i for i, n in enumerate(expected) if n <= 3)
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_new_words_with_known_beginnings_take_little_work():
    counter, steps = PrefixCounter(read("byte_bpe_50k.json")), []
    grown = counter.paths._grown
    counter.paths._grown = lambda lasts, whole: steps.append(len(whole) + 1 - len(lasts)) or grown(lasts, whole)
    # Made up for this test: words that differ only at their ends.
    words = [f"preparat{a}{b}{c}" for a in "aeiou" for b in "lmnrst" for c in "aeiou"]
    counts = [counter.count(w) for w in words]
    assert sum(steps) < 0.6 * sum(map(len, words))
    assert counts == [PrefixCounter.prefix_counts(counter, w)[-1] for w in words]


def test_token_counts_and_stored_prefixes(spark, library):
    texts = dict(enumerate([*ODD_TEXTS, "word " * 700]))
    docs, path = documents(spark, texts).withColumn("n_tokens", F.lit("clash")), tokenizer_path("byte_bpe_50k.json")
    rows = {r["doc_id"]: r for r in token_counts(docs, path).collect()}
    for i, t in texts.items():
        n = len(library("byte_bpe_50k.json").encode(t or "").ids)
        assert (rows[i]["n_bytes"], rows[i]["n_tokens"], rows[i]["over_limit"]) == (len((t or "").encode()), n, n > 512)
    stored = prefix_tables(docs, path).select("doc_id", tokens_before(10).alias("n"), characters_within(512).alias("c")).collect()
    assert {r["doc_id"]: r["c"] for r in stored} == {i: r["chars_within_limit"] for i, r in rows.items()}
    assert next(r["n"] for r in stored if r["doc_id"] == len(ODD_TEXTS)) == len(library("byte_bpe_50k.json").encode("word word ").ids)
    assert token_counts(docs.limit(0), path).count() == 0


def test_chunks_give_the_ids_of_whole_texts(library):
    tokenizer, texts = library("word_bpe_49k.json"), odd_texts(500, 2)
    found = ChunkEncoder(read("word_bpe_49k.json")).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_rank_once(seed):
    rng = random.Random(seed)
    histogram = {rng.randrange(1, 65): rng.randrange(1, 200) for _ in range(rng.randrange(1, 40))}
    filled, placed = defaultdict(list), defaultdict(list)
    for length, first, ranks, each, sequence, offset in plan_sequences(histogram, 64):
        placed[length] += range(first, first + ranks)
        for k in range(ranks):
            filled[sequence + k // each].append((offset + k % each * length, length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for items in filled.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 64
    # Best-fit decreasing needs at most 11/9 of the best number of sequences and one more.
    assert len(filled) <= 11 / 9 * -(-sum(k * n for k, n in histogram.items()) // 64) * 1.1 + 1


def test_packed_pieces_hold_all_ids(spark, library):
    texts = dict(enumerate([*ODD_TEXTS, "many words " * 90, "same", "same"]))
    docs, path = documents(spark, texts).withColumn("length", F.lit("clash")), tokenizer_path("word_bpe_49k.json")
    rows = pack_documents(docs, path, capacity=32).collect()
    tokenizer = library("word_bpe_49k.json")
    expected = set()
    for i, t in texts.items():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        expected |= {(i, k // 32, k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k in range(0, len(ids), 32) for p in [ids[k : k + 32]]}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected and len(rows) == len(expected)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 32
    assert pack_documents(docs.limit(0), path).count() == 0


def test_pieces_equal_the_library_and_come_back():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    transducer = PieceTransducer(read("piece_bpe_32k.model", "rb"))
    for text in odd_texts(1000, 4):
        pieces = transducer.encode(text)
        assert pieces.tolist() == library.encode(text), repr(text)
        assert transducer.decode(pieces) == text.replace("▁", " ")


def test_encode_and_decode_tables(spark):
    texts = dict(enumerate(ODD_TEXTS))
    docs, path = documents(spark, texts).withColumn("pieces", F.lit("clash")), tokenizer_path("piece_bpe_32k.model")
    encoded = encode_pieces(docs, path)
    assert encoded.where("not restored").count() == 0
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in texts.items()}
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_encoder_goes_with_its_broadcast(spark):
    tokenizer = spark.sparkContext.broadcast(read("word_bpe_49k.json"))
    encoder = weakref.ref(_encoder(tokenizer))
    assert _encoder(tokenizer) is encoder()
    del tokenizer
    gc.collect()
    assert encoder() is None
