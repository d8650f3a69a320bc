"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order.  A document's own most frequent
n-grams are compared to each profile: every n-gram costs how far its rank is out of place, or
the profile's length where the profile lacks it.  The language with the least total wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kubecast.llm.texts import documents, keyed_texts

UNDETERMINED = "und"
CHAR_BITS = 21  # of a code point; three fit a 64-bit number
STEP = 1 << 20


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams of one to three characters, as numbers, and their counts.

    Letters are lower-cased and every run of other characters becomes one space, so words
    carry their edges.  A text without a letter has no n-grams.
    """
    found: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.int64), np.empty(0, np.int64))
    text = text.lower() + " "
    before = np.array([32])  # the last characters of the part before, which n-grams reach back to
    for at in range(0, len(text), STEP):
        points = np.frombuffer(text[at : at + STEP].encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
        points = np.concatenate((before, np.where(_letters(points), points, 32)))
        points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
        new = points[len(before) :]
        two = points[:-1] << CHAR_BITS | points[1:]
        three = two[:-1] << CHAR_BITS | points[2:]
        part = np.unique(np.concatenate((new[new != 32], two[len(before) - 1 :], three)), return_counts=True)
        found = part if not len(found[0]) else merged_counts(*map(np.concatenate, zip(found, part)))
        before = points[-2:]
    return found


_is_letter = np.zeros(0x110000, dtype=np.int8)  # 0: not looked up yet, 1: a letter, 2: not


def _letters(points: np.ndarray) -> np.ndarray:
    kinds = _is_letter[points]
    if not kinds.all():
        for p in np.unique(points[kinds == 0]).tolist():
            _is_letter[p] = 1 if chr(p).isalpha() else 2
        kinds = _is_letter[points]
    return kinds == 1


def merged_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal n-grams."""
    distinct, where = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(where, weights=counts).astype(np.int64)


def language_profiles(docs: DataFrame, size: int = 300) -> DataFrame:
    """``lang``, ``gram`` and ``rank`` (from 0) of each language's ``size`` most frequent n-grams.

    Learns from all given documents with a language; each task sends one summed row per
    language and n-gram.  Ties go to the smaller n-gram.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                held.setdefault(lang.as_py(), []).append(gram_counts(text.as_py()))
            for lang, parts in held.items():
                held[lang] = [merged_counts(*map(np.concatenate, zip(*parts)))]
        for lang, [(grams, counts)] in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counts = keyed_texts(docs.where("lang IS NOT NULL"), "lang").select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return totals.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", (F.col("place") - 1).alias("rank"))


class ProfileTable:
    """All profiles as one sorted n-gram table with a rank per language."""

    def __init__(self, profiles: pd.DataFrame, size: int):
        self.size = size
        self.langs = sorted(profiles["lang"].unique())
        self.grams = np.unique(profiles["gram"].to_numpy(np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1, dtype=np.int64)
        for i, lang in enumerate(self.langs):
            own = profiles[profiles["lang"] == lang]
            self.ranks[i, np.searchsorted(self.grams, own["gram"].to_numpy(np.int64))] = own["rank"].to_numpy(np.int64)

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and 1 minus its share of the largest possible distance."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        if len(grams) > self.size:  # the boundary count and above, then ties by n-gram
            least = np.partition(counts, len(counts) - self.size)[len(counts) - self.size]
            grams, counts = grams[counts >= least], counts[counts >= least]
        top = grams[np.lexsort((grams, -counts))][: self.size]
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(top)))


def predict_languages(docs: DataFrame, profiles: DataFrame, size: int = 300) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every text.

    Texts that are null or have no letter are ``und`` with score 0; equal distances go to the
    first language by name.  The profiles sent to the tasks hold ``size`` rows per language.
    """
    table = ProfileTable(profiles.toPandas(), size)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([table.predict(t) for t in texts], columns=["lang_pred", "score"])

    return keyed_texts(docs).select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def fold(modulus: int) -> Column:
    """A document's fold by the checksum of its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(0))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn profiles from three quarters of the labelled corpus and predict every document."""
    docs = documents(spark, tables_dir)
    profiles = language_profiles(docs.where(fold(4) != 2))
    ids = predict_languages(docs, profiles)
    return ids.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
