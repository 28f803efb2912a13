"""Exact and near duplicates, and repeated passages, against brute force on small made-up texts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.tables import ODD_TEXTS, documents, prose
from tripstar.llm.bag_minhash import shingle_bag, signature
from tripstar.llm.common import word_hashes
from tripstar.llm.components import connected_components
from tripstar.llm.exact_duplicates import block_prints, exact_duplicates
from tripstar.llm.near_duplicates import near_duplicate_classes
from tripstar.llm.repeated_passages import repeated_passages, without_passages


def edited(rng, text, share):
    """A copy with some words replaced."""
    return " ".join("changed" + str(rng.randrange(10**6)) if rng.random() < share else w for w in text.split(" "))


def bag(text):
    words = text.split()
    size = min(5, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def classes_by_force(texts):
    """Connected components of all pairs that are similar enough."""
    bags = {i: bag(t or "") for i, t in texts.items()}
    lead = {i: i for i in texts}

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        if bags[a] and bags[b] and similarity(bags[a], bags[b]) >= 0.8:
            a, b = sorted((root(a), root(b)))
            lead[b] = a
    return {i: root(i) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for base in range(12):
        first = prose(rng, 150)
        texts[base] = first
        for copy in range(rng.randrange(1, 6)):
            texts[100 * (base + 1) + copy] = edited(rng, first, rng.choice([0, 0.005, 0.01, 0.2]))
    texts |= {5000: None, 5001: "", 5002: " \n", 5003: "two words", 5004: "two words", 5005: "again " * 400, 5006: "again " * 430}
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: r["class_id"] for r in found} == classes_by_force(texts)
    kept = Counter(r["class_id"] for r in found if r["kept"])
    assert set(kept.values()) == {1} and set(kept) == {r["class_id"] for r in found}


@pytest.mark.parametrize("block", [400, 60])
def test_near_duplicates_in_a_large_group_of_different_texts(spark, monkeypatch, block):
    """Each text has one near copy among hundreds of texts that only resemble it."""
    monkeypatch.setattr("tripstar.llm.near_duplicates.BLOCK_TEXTS", block)
    rng = random.Random(8)
    common, texts = prose(rng, 140), {}
    for i in range(150):
        texts[i] = f"{common} {prose(rng, 30)}"
        texts[1000 + i] = f"{texts[i]} {prose(rng, 12)}"
    expected = classes_by_force(texts)
    assert len(set(expected.values())) == 150
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()} == expected


def test_near_duplicates_of_odd_tables(spark):
    odd = documents(spark, {1: "one two three four five six"}).union(documents(spark, {1: "one two three four five six", None: "x y z"}))
    odd = odd.withColumns({"bag": F.lit("clash"), "key": F.lit(1)})
    rows = near_duplicate_classes(odd).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["class_id"], r["kept"]) for r in rows] == [(None, None, True), (1, 1, True), (1, 1, True)]
    assert near_duplicate_classes(odd.limit(0)).count() == 0


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        values = rng.integers(0, 2**62, 60).astype(np.uint64)
        one = rng.integers(0, 40, 60)
        other = np.where(rng.random(60) < 0.5, one, rng.integers(0, 40, 60))
        true = np.minimum(one, other).sum() / np.maximum(one, other).sum()
        a, b = (signature(values[c > 0], c[c > 0], 125) for c in (one, other))
        errors.append((a == b).mean() - true)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    data = np.frombuffer(("a bb  ccc\nd" * 50 + "e" * 300 + " f").encode(), np.uint8)
    whole = word_hashes(data)
    monkeypatch.setattr("tripstar.llm.common._SLICE_BYTES", 16)
    assert (word_hashes(data) == whole).all()
    assert len(whole) == len(bytes(data).split())
    assert len(shingle_bag(word_hashes(data[:0]), 5)[0]) == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}


def weak_prints(block, attempt):
    """Fingerprints that confuse blocks of equal length at the first attempt."""
    if attempt:
        return block_prints(block, attempt)
    return F.struct(F.octet_length(block).cast("long").alias("left"), F.lit(0).cast("long").alias("right"))


@pytest.mark.parametrize("prints", [block_prints, weak_prints])
def test_exact_duplicates_equal_grouping(spark, prints):
    rng = random.Random(3)
    texts = dict(enumerate(ODD_TEXTS * 2 + ["".join(rng.choice("ab") for _ in range(rng.choice([3, 8, 9, 40]))) for _ in range(200)]))
    found = exact_duplicates(documents(spark, texts), block_bytes=4, prints=prints).collect()
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    assert len({r["text_sha256"] for r in found}) == len(groups)


def test_exact_duplicates_of_odd_tables(spark):
    odd = documents(spark, {1: "a", 2: None}).union(documents(spark, {1: "a", None: "a"})).withColumns({"name": F.lit(0), "row": F.lit(0)})
    rows = exact_duplicates(odd).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in rows) == [(0, 1, 3), (1, 1, 3), (1, 1, 3), (2, 2, 1)]
    assert sum(r["kept"] for r in rows) == 2
    assert exact_duplicates(odd.limit(0)).count() == 0


def test_passages_inside_other_lines_are_found(spark):
    rng = random.Random(9)
    passage = prose(rng, 60)
    texts = {i: f"{prose(rng, 40)} é{i} {passage} {prose(rng, 30)}" if i % 3 == 0 else prose(rng, 80) for i in range(12)}
    texts |= {50: None, 51: "", 52: "short line.\n" * 2}
    docs = documents(spark, texts).withColumn("words", F.lit("clash"))
    found = repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == {3, 6, 9} and {r["first_doc_id"] for r in rows} == {0}
    for r in rows:
        assert texts[r["doc_id"]][r["start"] : r["stop"]] == passage and r["words"] == 60
    cleaned = without_passages(docs, found)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    after = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    changed = {i for i in texts if after[i] != texts[i]}
    assert changed == {3, 6, 9}
    assert all(sum(w in passage.split() for w in after[i].split()) < 35 for i in changed)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_nearly_all_passages_of_51_words_are_found(spark):
    """Passages without punctuation, each in the middle of two other texts, against their known places."""
    rng = random.Random(12)
    bare = lambda words: prose(rng, words).replace(".", "")
    passages = [bare(51) for _ in range(300)]
    texts = {2 * i + k: f"{bare(rng.randrange(5, 60))} {p} {bare(rng.randrange(5, 60))}" for i, p in enumerate(passages) for k in (0, 1)}
    texts |= {1000 + i: bare(100) for i in range(100)}
    # Shared by two texts, but too short.
    short = bare(35)
    texts |= {2000 + i: f"{bare(30)} {short} {bare(30)}" for i in range(2)}
    rows = repeated_passages(documents(spark, texts)).collect()
    exact = {r["doc_id"] for r in rows if r["doc_id"] < 1000 and texts[r["doc_id"]][r["start"] : r["stop"]] == passages[r["doc_id"] // 2]}
    assert all(r["doc_id"] < 1000 and r["doc_id"] % 2 == 1 and r["first_doc_id"] == r["doc_id"] - 1 for r in rows)
    assert len(exact) >= 0.95 * len(passages)


def test_passages_of_repeated_rows_and_long_texts(spark):
    rng = random.Random(13)
    long = prose(rng, 60_000)
    docs = documents(spark, {1: long, 2: "Another start " + long, 3: prose(rng, 60)})
    docs = docs.union(docs).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    rows = repeated_passages(docs).collect()
    # The row without an id sorts first, so document 3 repeats it; rows that are equal in all count as one.
    assert sorted((r["doc_id"], r["first_doc_id"], r["words"]) for r in rows if r["doc_id"] == 2) == [(2, 1, 60_000)]
    assert [(r["first_doc_id"], r["words"]) for r in rows if r["doc_id"] == 3] == [(None, 60)] and len(rows) == 2
