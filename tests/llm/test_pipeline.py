"""The pipeline on odd rows and on a whole small table."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.tables import ODD_TEXTS, documents, prose
from tripstar.llm.common import saved


def test_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(1)
    texts = {i: prose(rng, 80) for i in range(40)} | {100 + i: t for i, t in enumerate(ODD_TEXTS)}
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(5)).withColumns({"lang": F.lit("en"), "kept": F.lit("clash")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert set(range(40)) <= {r["doc_id"] for r in out.select("doc_id").collect()}
        assert stage(spark, docs.limit(0), "").count() == 0
    assert corpus_pipeline.without_exact_copies(spark, docs, "").where("doc_id < 40").count() == 40


def test_documents_without_language_labels_stay(spark):
    texts = {1: "plain words", 2: "漢字", 3: "123 !?", 4: None, 5: ""}
    docs = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    out = corpus_pipeline.known_language(spark, docs, "")
    assert out.columns == docs.columns and {r["doc_id"] for r in out.collect()} == {1, 2}


def test_run_packs_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert 0 < packed.count() and full.where("n > 2048").count() == 0


def test_python_workers_get_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("text "), 1000).alias("text"))
    found = [r["size"] for r in saved(texts.mapInArrow(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 4_000_000
    assert spark.conf.get(key) == before
