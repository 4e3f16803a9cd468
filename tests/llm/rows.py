"""Small made-up documents, with the odd rows that every operator must stand."""

import random

from pyspark.sql import functions as F

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("ra", "lo", "ni") for c in ("n", "st", "m", "k")]


def prose(seed: int, words: int) -> str:
    """Made-up sentences: the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


def documents(spark, texts):
    """A documents table with further columns whose names clash with results."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns({"kept": F.lit("x"), "n_words": F.lit(None).cast("int"), "row_id": F.lit(1)})


ODD_TEXTS = [None, "", " \t\n ", "one", "a b c d", "\n\n", "é ü ß 中文 \U0001F600", "x " * 30_000]


def words_of(text):
    """Words as the operators cut them, A-Z lower-cased."""
    cut = "".join(" " if c in "\t\n\x0b\f\r" else c for c in text or "").split(" ")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in cut if w]
