"""Quality, language, url and preference operators on small made-up rows and labelled texts."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.tables import ODD_TEXTS, documents, prose
from tripstar.llm.language_id import WINDOW_BYTES, _spread_windows, detect_languages, fit_language_model
from tripstar.llm.preferences import preference_examples
from tripstar.llm.quality_votes import quality_verdicts
from tripstar.llm.url_verdicts import listed_test, url_verdicts


def counts_by_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    spans = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(spans)
    repeated = {i + k for i, s in enumerate(spans) if often[s] > 1 for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    good = {i: prose(rng, 120) + ".\n" + prose(rng, 60) for i in range(300)}
    noisy = {1000 + i: " ".join(w + rng.choice(["#", "$$", "|"]) for w in prose(rng, 90).split()) for i in range(30)}
    repeating = {2000 + i: prose(rng, 30) + (" " + prose(rng, 9)) * 8 for i in range(20)}
    texts = good | noisy | repeating | {5000 + i: t for i, t in enumerate([*ODD_TEXTS, "line one\nline one\n line one\n\x85 é|é"])}
    docs = documents(spark, texts).withColumns({"kept": F.lit("clash"), "count": F.lit(0)})
    rows = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    for i, t in texts.items():
        n, chars, symbols, lines, repeated = counts_by_force(t)
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, chars, symbols, lines, repeated)
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n) and not (r["base_failed"] and r["kept"])
    assert all(rows[i]["kept"] for i in good)
    assert not any(rows[i]["kept"] for i in noisy) and not any(rows[i]["kept"] for i in repeating)
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_a_clean_source_that_one_rule_dislikes_is_kept(spark):
    rng = random.Random(3)
    plain = {i: prose(rng, 120) for i in range(400)}
    # Tables with a bar between cells: many symbols, but whole words and letters as in any text.
    tables = {1000 + i: " ".join(w + ("|x" if k % 6 == 0 else "") for k, w in enumerate(prose(rng, 90).split())) for i in range(60)}
    noisy = {2000 + i: " ".join(w + rng.choice(["###", "$$$", "|||"]) for w in prose(rng, 90).split()) for i in range(40)}
    rows = {r["doc_id"]: r for r in quality_verdicts(documents(spark, plain | tables | noisy)).collect()}
    assert all(rows[i]["n_symbols"] > 0.1 * rows[i]["n_words"] for i in tables)
    assert all(rows[i]["kept"] for i in plain | tables) and not any(rows[i]["kept"] for i in noisy)


def test_quality_of_repeated_rows_and_long_texts(spark):
    rng = random.Random(4)
    docs = documents(spark, {1: prose(rng, 60_000), 2: prose(rng, 100)})
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = [(r["doc_id"], r["n_words"], r["kept"]) for r in quality_verdicts(docs).collect()]
    assert Counter(found) == Counter([(1, 60_000, True), (2, 100, True), (None, 60_000, True), (None, 100, True)] + [(1, 60_000, True), (2, 100, True)])


def test_training_windows_come_from_the_whole_text(spark):
    texts = {n: "".join(chr(97 + k % 26) * WINDOW_BYTES for k in range(n)) for n in (1, 3, 8, 9, 26)} | {100: "ab" * 200}
    draws = documents(spark, texts).select("doc_id", _spread_windows(F.col("text"), F.xxhash64("doc_id")).alias("data"))
    data = {r["doc_id"]: bytes(r["data"]).decode() for r in draws.collect()}
    assert all(data[n] == texts[n] for n in (1, 3, 8, 100))
    for n in (9, 26):
        places = [ord(c) - 97 for c in data[n][::WINDOW_BYTES]]
        assert len(data[n]) == 8 * WINDOW_BYTES and all(k * n // 8 <= p <= (k + 1) * n // 8 for k, p in enumerate(places))


def test_language_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).withColumn("guess", F.lit("clash"))
    model = fit_language_model(docs)
    tested = detect_languages(docs, model).where("held_out and lang_pred != 'und'").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    right, total = tested.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right > 0.97 * total
    odd = documents(spark, dict(enumerate([None, "", "123 !?", "Der Text ist und die"])))
    assert [r["lang_pred"] == "und" for r in detect_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert detect_languages(odd.limit(0), model).count() == 0
    assert fit_language_model(odd.limit(0)) is None
    assert {r["lang_pred"] for r in detect_languages(odd, None).collect()} == {"und"}


# Made-up urls, each with the host, path, rule and verdict it must get.
URLS = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
    ("https://x.example.com/de/#f", "x.example.com", "/de/", "example.com/de/", "block"),
    ("https://x.example.com/DE/", "x.example.com", "/DE/", None, "allow"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("https://spam-farm.example.org/en/", "spam-farm.example.org", "/en/", None, "block"),
    ("https://spam-farm.example.org/fr/", "spam-farm.example.org", "/fr/", "org/fr/", "allow"),
    ("http://example.net?q=http://a.org/fr/", "example.net", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in enumerate(URLS)], "page_id long, url string, listed string")
    rows = url_verdicts(pages.union(pages)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows[::2]] == [u[1:] for u in URLS] and rows[::2] == rows[1::2]
    assert url_verdicts(pages.limit(0)).count() == 0


def test_filter_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    test = listed_test(keys)
    assert keys.where(test(F.col("key")) != F.col("listed")).count() == 0
    none = listed_test(keys.withColumn("listed", F.lit(False)))
    assert keys.where(none(F.col("key"))).count() == 0


def test_preference_examples(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn long, role string, text string, turns string"
    chosen = [(1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (1, 2, "user", "more"), (1, 3, "assistant", "good"), (2, 0, None, None), (3, 0, "user", "alone")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", "bad"), (2, 0, None, None), (4, 0, "user", "alone")]
    tables = [spark.createDataFrame([(*r, "clash") for r in t], schema) for t in (chosen, rejected)]
    first, second = preference_examples(*tables).orderBy("conv_id").collect()
    assert first["prompt"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nmore<|im_end|>\n"
    assert [tuple(p) for p in first["rejected"]] == [("<|im_start|>assistant\n", False), ("bad<|im_end|>", True), ("\n", False)]
    assert [p["text"] for p in first["chosen"] if p["trained"]] == ["good<|im_end|>"]
    assert (second["common_turns"], second["prompt"], second["chosen"], second["rejected"]) == (1, "<|im_start|>unknown\n<|im_end|>\n", [], [])
    assert preference_examples(tables[0].limit(0), tables[1]).count() == 0
