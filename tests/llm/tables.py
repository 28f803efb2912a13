"""Small tables of made-up texts."""

ODD_TEXTS = [None, "", " ", "\n\n", "a", "é", "漢字 🙂", "a\x00b", "x" * 5000, "tab\tand\r\nline", "Same", "same", "same "]


def prose(rng, words):
    """Random words with now and then the end of a sentence."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) + ("." if rng.random() < 0.1 else "") for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
