"""Periodic runs against a search through all periods and places."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.tables import ODD_TEXTS, documents
from tripstar.llm.periodic_runs import find_runs, periodic_runs, run_digest


def runs_by_force(words):
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            e = i
            while e + q < n and words[e] == words[e + q]:
                e += 1
            length = e - i + q
            stretch = words[i : i + length]
            smaller = any(all(stretch[k] == stretch[k + d] for k in range(length - d)) for d in range(1, q))
            if e > i and length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = max(e, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_force():
    rng = random.Random(5)
    for case in range(500):
        words = []
        while len(words) < rng.choice([3, 20, 90]):
            piece = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randrange(1, 12))]
            words += piece * rng.choice([1, 1, 2, 5, 9])
            words += words[: rng.randrange(4)]
        assert find_runs(np.array(words)) == runs_by_force(words), words
    square_free = [bin(i).count("1") % 2 for i in range(3000)]
    assert find_runs(np.array(square_free)) == []
    assert find_runs(np.zeros(200_000, np.int32)) == [(0, 200_000, 1)]


def test_runs_of_odd_texts(spark):
    texts = dict(enumerate([*ODD_TEXTS, "a b " * 5 + "c", "\x85x " * 6, "y y " * 6 + "end", "a a a a a", "w " * 300_000]))
    docs = documents(spark, texts).withColumns({"runs": F.lit("clash"), "n_words": F.lit(0)})
    docs = docs.union(docs).union(spark.createDataFrame([(None, "z " * 7, "en", "clash", 0)], docs.schema))
    rows = periodic_runs(docs).collect()
    assert len(rows) == 2 * len(texts) + 1
    found = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows}
    at = len(ODD_TEXTS)
    assert found[0] == found[1] == found[2] == (0, [], "")
    assert found[at] == (11, [(0, 10, 2)], "a b c")
    assert found[at + 1] == (6, [(0, 6, 1)], "\x85x")
    assert found[at + 2] == (7, [(0, 6, 1)], "y y end")
    assert found[at + 3] == (5, [], "a a a a a")
    assert found[at + 4] == (300_000, [(0, 300_000, 1)], "w")
    assert found[None] == (7, [(0, 7, 1)], "z")
    digests = {r["doc_id"]: r for r in run_digest(periodic_runs(docs)).collect()}
    assert tuple(digests[at])[1:6] == (1, 0, 10, 2, 5000)
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert digests[0]["runs_sha256"] == digests[0]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periodic_runs(docs.limit(0)).count() == 0
