"""Toxicity by a chain of linear classifiers.

The categories are predicted in order.  Each category has a logistic model over the words and
word stems that tell it apart, and every later model also sees the probabilities of the earlier
ones.  While training, those probabilities come from models that have not seen the document
(out-of-fold), so later models learn how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import checkpointed, documents, keyed_texts
from kubecast.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
# Inflected languages vary a word's ending: its first letters stand for its stem.
STEMS = range(4, 8)
FOLDS = 3


def word_features(word: str) -> list[str]:
    """The word itself and its stems, each marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if n < len(word))]


def feature_counts(text: str) -> tuple[Counter, int]:
    """How often each feature occurs in a text, and its number of words."""
    words = Counter(LETTERS.findall(text.lower()))
    counts: Counter = Counter()
    for word, n in words.items():
        for feature in word_features(word):
            counts[feature] += n
    return counts, words.total()


def informative_features(sample: DataFrame, categories: Sequence[str], size: int) -> list[str]:
    """For each category the ``size`` features whose presence shifts its rate most clearly.

    Clearness is the squared shift over its variance by chance; features in under five
    documents are left out.  Ties go to the first feature by name.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        with_label = [Counter() for _ in categories]
        for batch in batches:
            labels = [batch.column(c).to_pylist() for c in categories]
            for row, text in enumerate(batch.column("text")):
                features = list(feature_counts(text.as_py())[0])
                seen.update(features)
                for counter, values in zip(with_label, labels):
                    if values[row]:
                        counter.update(features)
        names = list(seen)
        columns = [pa.array(names, pa.string()), pa.array([seen[n] for n in names], pa.int64())]
        columns += [pa.array([c[n] for n in names], pa.int64()) for c in with_label]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "n", *categories])

    schema = "feature string, n long, " + ", ".join(f"`{c}` long" for c in categories)
    sums = sample.select("text", *categories).mapInArrow(count, schema).groupBy("feature")
    sums = sums.agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 5")
    sums = checkpointed(sums)
    rates = sample.agg(*[F.avg(c).alias(c) for c in categories]).first()
    chosen: dict[str, None] = {}
    for c in categories:
        rate = rates[c] or 0.0
        if 0 < rate < 1:
            shift = F.pow(F.col(c) - F.col("n") * rate, 2) / (F.col("n") * rate * (1 - rate))
            chosen |= dict.fromkeys(r["feature"] for r in sums.orderBy(F.desc(shift), "feature").limit(size).collect())
    return list(chosen)


class Vectors:
    """Sparse feature vectors: each feature's share of a text's words, on a square-root scale."""

    def __init__(self, features: Sequence[str]):
        self.index = {f: i for i, f in enumerate(features)}
        self._known: dict[str, tuple[int, ...]] = {}

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and values of the features in ``text``."""
        known, counts, total = self._known, Counter(), 0
        if len(known) > 500_000:
            known.clear()
        for word in (words := LETTERS.findall(text.lower())):
            found = known.get(word)
            if found is None:
                found = known[word] = tuple(self.index[f] for f in word_features(word) if f in self.index)
            for i in found:
                counts[i] += 1
        total = max(len(words), 20)
        at = np.fromiter(counts, dtype=np.int32, count=len(counts))
        values = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
        return at, np.minimum(1.0, np.sqrt(values * 100 / total))


@dataclass
class Linear:
    """A logistic model over sparse features and the earlier categories' probabilities."""

    weights: np.ndarray
    chain: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, at: np.ndarray, values: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities of ``len(earlier)`` texts given as (row, feature, value) triples."""
        z = np.bincount(rows, weights=self.weights[at] * values, minlength=len(earlier)) + earlier @ self.chain + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(rows: np.ndarray, at: np.ndarray, values: np.ndarray, earlier: np.ndarray, labels: np.ndarray, width: int, steps: int = 150, ridge: float = 1e-4) -> Linear:
    """Fit by accelerated gradient descent on the ridge-penalised log loss, from zero weights."""
    model = Linear(np.zeros(width), np.zeros(earlier.shape[1]), 0.0)
    flat = ahead = np.zeros(width + earlier.shape[1] + 1)
    size = np.bincount(rows, weights=values**2, minlength=len(labels)) + (earlier**2).sum(axis=1) + 1
    rate = 4 / max(1.0, size.mean() * 2)
    for step in range(steps):
        model = Linear(ahead[:width], ahead[width:-1], ahead[-1])
        miss = (model.score(rows, at, values, earlier) - labels) / max(1, len(labels))
        slope = np.concatenate((np.bincount(at, weights=miss[rows] * values, minlength=width), miss @ earlier, [miss.sum()]))
        slope[:width] += ridge * ahead[:width]
        following = ahead - rate * slope
        ahead = following + step / (step + 3) * (following - flat)
        flat = following
    return Linear(flat[:width], flat[width:-1], flat[-1])


@dataclass
class ToxicityChain:
    """Fitted models in chain order, and the probability from which each category applies."""

    categories: tuple[str, ...]
    features: list[str]
    models: list[Linear]
    thresholds: list[float]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], train_rows: int = 20_000, features: int = 1000) -> ToxicityChain:
    """Fit the chain on at most ``train_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a null label are
    left out.  A document with several label rows is in a category if one of them says so, and of
    documents with the same id one is learnt from.  Thresholds maximise the F1 score of the out-of-fold predictions.  Without any
    labelled document every probability is 0.
    """
    marks = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    marks = marks.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    sample = keyed_texts(docs).join(F.broadcast(chosen), "doc_id")  # train_rows bounds its size
    sample = sample.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))
    names = informative_features(sample, categories, features)

    @F.pandas_udf("at array<int>, values array<double>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        vectors = Vectors(names)
        return pd.DataFrame([vectors.of(t) for t in texts], columns=["at", "values"])

    table = sample.select("doc_id", vector("text").alias("v"), *categories).select("doc_id", "v.*", *categories).toPandas()
    table = table.sort_values("doc_id", kind="stable").reset_index(drop=True)
    lengths = table["at"].map(len).to_numpy(dtype=np.int64)
    rows = np.repeat(np.arange(len(table)), lengths)
    at = np.concatenate([np.empty(0, np.int32), *table["at"]]).astype(np.int64)
    values = np.concatenate([np.empty(0), *table["values"]])
    folds = np.arange(len(table)) % FOLDS
    earlier = np.zeros((len(table), 0))
    models, thresholds = [], []
    for category in categories:
        truth = table[category].to_numpy(dtype=float)
        if not truth.any():
            models.append(Linear(np.zeros(len(names)), np.zeros(earlier.shape[1]), -30.0))
            thresholds.append(1.0)
            earlier = np.column_stack((earlier, np.zeros(len(table))))
            continue
        unseen = np.zeros(len(table))
        for fold in range(FOLDS):
            rest = folds != fold
            part = rest[rows]
            place = np.cumsum(rest) - 1
            model = fit_linear(place[rows[part]], at[part], values[part], earlier[rest], truth[rest], len(names))
            unseen[~rest] = model.score(rows, at, values, earlier)[~rest]
        models.append(fit_linear(rows, at, values, earlier, truth, len(names)))
        thresholds.append(best_threshold(unseen, truth))
        earlier = np.column_stack((earlier, unseen))
    return ToxicityChain(tuple(categories), names, models, thresholds)


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The score from which predicting 1 gives the largest F1."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + truth.sum())
    best = int(f1.argmax())
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def toxicity_columns(docs: DataFrame, chain: ToxicityChain) -> Column:
    """A struct column of ``docs``: for each category its probability ``p_<category>`` and decision ``is_<category>``."""

    @F.pandas_udf(", ".join(f"`p_{c}` double, `is_{c}` boolean" for c in chain.categories))
    def predict(texts: pd.Series) -> pd.DataFrame:
        vectors = Vectors(chain.features)
        found = [vectors.of(t) for t in texts]
        rows = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
        at = np.concatenate([np.empty(0, np.int32), *(a for a, _ in found)]).astype(np.int64)
        values = np.concatenate([np.empty(0), *(v for _, v in found)])
        scores = np.zeros((len(found), 0))
        out = {}
        for category, model, threshold in zip(chain.categories, chain.models, chain.thresholds):
            probability = model.score(rows, at, values, scores)
            scores = np.column_stack((scores, probability))
            out |= {f"p_{category}": probability, f"is_{category}": probability >= threshold}
        return pd.DataFrame(out)

    return predict(F.coalesce(docs["text"], F.lit("")))


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and the probability and decision of every category, for every whole text.

    Null and empty texts get what the models say of a text without any feature.
    """
    return docs.select("doc_id", toxicity_columns(docs, chain).alias("toxicity")).select("doc_id", "toxicity.*")


def drop_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The documents outside the chain's last category, with all their columns."""
    return docs.where(~toxicity_columns(docs, chain)[f"is_{chain.categories[-1]}"])


# The labelled judgements, in chain order: a text's quality informs whether it is toxic.
CHAIN = ("quality", "toxic")


def toxicity_chain(spark: SparkSession, tables_dir: str) -> ToxicityChain:
    return fit_chain(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), CHAIN)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the chain from the ``labels`` table and score the whole corpus."""
    return score_toxicity(documents(spark, tables_dir), toxicity_chain(spark, tables_dir))
