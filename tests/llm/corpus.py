"""Small made-up documents for the corpus operators' tests, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "pel", "dra", "in", "os", "be"]


def prose(rng: random.Random, words: int) -> str:
    """Invented prose: words of one to four syllables."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def docs(spark: SparkSession, rows: list[tuple], extra: bool = False) -> DataFrame:
    """Rows of (doc_id, text[, lang]) as a documents table; ``extra`` adds columns whose names clash."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "src", len(r[1] or "")) for r in rows]
    df = spark.createDataFrame(full, SCHEMA)
    if extra:
        for name in ("fp", "key", "kept", "repeated", "bits", "position", "root", "score", "doc", "size"):
            df = df.selectExpr("*", f"'x' AS {name}")
    return df
