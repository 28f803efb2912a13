"""Ranked search against scoring every text for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tests.llm.tables import ODD_TEXTS, documents, prose
from tripstar.llm import lexical_search
from tripstar.llm.lexical_search import RANKED_SEARCH_SQL, ranked_search


def terms(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def ranked_by_force(texts, items, top):
    counts = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if t in c
            )
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("top, block_terms", [(50, 500_000), (3, 40)])
def test_search_equals_scoring_every_text(spark, monkeypatch, top, block_terms):
    rng = random.Random(11)
    common = prose(rng, 40).split()
    texts = {i: " ".join([*rng.choices(common, k=rng.randrange(1, 60)), prose(rng, rng.randrange(9))]) for i in range(400)}
    texts |= {1000 + i: t for i, t in enumerate([*ODD_TEXTS, "İK É" * 20, "Ünder_score A1b2"])} | {2000: common[0] + " " * 200_000 + common[1]}
    items = {i: " ".join(rng.choices(common, k=9)) + prose(rng, 3) for i in range(8)} | {90: None, 91: "...", 92: texts[7], 93: "ik É same"}
    docs = documents(spark, texts).withColumns({"terms": F.lit("clash"), "n": F.lit("clash")})
    # Some texts stand there twice.
    docs = docs.union(docs.where("doc_id % 10 = 3")).repartition(3)
    both = [*texts.items(), *((i, t) for i, t in texts.items() if i % 10 == 3)]
    asked = spark.createDataFrame([(i, t, "clash") for i, t in items.items()], "item_id long, text string, doc_id string")
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    found = sorted(tuple(r) for r in ranked_search(docs, asked, top).collect())
    assert found == ranked_by_force(both, items, top)
    assert ranked_search(docs.limit(0), asked).count() == 0 and ranked_search(docs, asked.limit(0)).count() == 0


def test_search_matches_sql(spark):
    folder = oracle.data_dir("sf0.01")
    con = oracle.duck(folder)
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")]
    oracle.assert_same(ranked_search(*tables), con, RANKED_SEARCH_SQL)
