"""Made-up texts for the corpus tests."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "vo", "ne", "sha", "pir", "dol", "é", "gra"]


def prose(seed, words):
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if rng.random() < 0.1 else "") for w in made)


#: Null, empty, wordless and very long texts, repeated rows and a null id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 60_000)), (5, prose(5, 80)), (5, prose(5, 80)), (6, "x" * 100_000),
       (7, "one"), (8, "日本語 текст 🙂 \x00 ▁x  y"), (None, prose(9, 90)), (None, None)]
#: Columns whose names operators could use themselves.
CLASHING = ["key", "block", "id", "rest", "row", "record", "shard", "slot", "bucket", "signals", "votes", "score", "n_words",
            "kept", "print", "node", "position", "document"]


def odd_docs(spark, rows=ODD):
    """The odd rows with a null column for every clashing name."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for name in CLASHING:
        df = df.withColumn(name, df["text"].substr(1, 0))
    return df.selectExpr("*", "cast(length(text) as long) as n_chars")
