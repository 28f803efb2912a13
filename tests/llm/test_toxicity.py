"""Toxicity scores: restored spellings, held-out accuracy and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.tables import ODD_TEXTS, documents
from tripstar.llm.toxicity import fit_toxicity, toxicity_scores


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(tables):
    return fit_toxicity(*tables)


def test_held_out_accuracy(tables, model):
    docs, labels = tables
    rows = toxicity_scores(docs.withColumn("score", F.lit("clash")), model).where("held_out").join(labels, "doc_id").where("toxic is not null")
    score, toxic, predicted = np.array(rows.select("score", "toxic", "predicted").collect()).T
    assert len(score) > 500 and (predicted == (score >= 0.3)).all()
    assert (toxic[predicted == 1]).mean() > 0.95 and (predicted[toxic == 1]).mean() > 0.9
    rank = np.argsort(np.argsort(score)) + 1
    positive = toxic.sum()
    area = (rank[toxic == 1].sum() - positive * (positive + 1) / 2) / positive / (len(toxic) - positive)
    assert area > 0.98


def test_disguised_words_are_restored_and_found(spark, model):
    # Made-up insults as they are disguised to get past word lists.
    plain = "you are a stupid idiot and a worthless moron"
    disguised = ["you s t u p i d 1d10t and a w0rthl3ss m0r0n", "you are a stuuupid id!ot and a w.o.r.t.h.l.e.s.s mooooron", "YOU ARE A $TUPID I-D-I-O-T AND A WORTHLESS MORON"]
    texts = dict(enumerate([plain, *disguised, "the answer to that is of no use to him on the 14th at 10:30"]))
    rows = toxicity_scores(documents(spark, texts), model, with_text=True).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows] == [1, 1, 1, 1, 0]
    for r in rows[1:4]:
        assert {"stupid", "idiot", "worthless", "moron"} <= set(r["restored"].split()), r["restored"]


def test_odd_rows_and_missing_labels(spark, model):
    texts = dict(enumerate([*ODD_TEXTS, "word " * 300_000]))
    docs = documents(spark, texts).withColumns({"held_out": F.lit("clash"), "toxic": F.lit("clash")})
    docs = docs.union(docs).union(spark.createDataFrame([(None, "text", "en", "clash", "clash")], docs.schema))
    rows = toxicity_scores(docs, model).collect()
    assert len(rows) == 2 * len(texts) + 1 and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if texts.get(r["doc_id"], "text") in (None, "", " ", "\n\n")}) == 1
    assert toxicity_scores(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(0, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert {r["predicted"] for r in toxicity_scores(docs, fit_toxicity(docs, known)).collect()} == {0}
