"""Document probability under word counts backed by a subword lattice.

A document is drawn from one of several groups (its language), then word by word.  A word's
probability is its discounted share of the group's training words, plus what the discounts
left over times the word's lattice probability: the sum over all its segmentations into the
pieces of an existing vocabulary.  The vocabulary's scores give the first piece weights, which
are re-estimated from the training words.  The document's score sums over the groups as well.

Training counts and scores travel between words and documents through blocks: documents are
dealt into blocks of bounded size, every block asks for each of its distinct words once, and
gets back one row per word.  So neither tokens nor the vocabulary are ever held in one place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.language_id import fold
from kubecast.llm.piece_encoding import MARK, load_pieces, model_path
from kubecast.llm.texts import documents, keyed_texts, word_blocks
from kubecast.session import job_dir

DISCOUNT = 0.5
ROUNDS = 2  # of re-estimating the piece weights
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CODE_POINTS = 0x110000


def _mix(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ points) * FACTOR
    return hashes ^ (hashes >> np.uint64(31))


class Lattice:
    """All segmentations of many words at once, with one set of piece weights per group.

    ``weights`` has a row of log probabilities for each piece (in ``vocabulary`` order), then
    one for a character that no piece covers and one for the end of a word.
    """

    def __init__(self, vocabulary: list[str], weights: np.ndarray):
        # Hashes of everything that a piece begins with, and the piece that each one is, if any.
        prefixes, ids = [], []
        for at, points in self._same_length(vocabulary):
            h = np.zeros(len(at), dtype=np.uint64)
            for length, column in enumerate(points.T, 1):
                h = _mix(h, column)
                prefixes.append(h)
                ids.append(at if length == points.shape[1] else np.full(len(at), -1))
        hashes, ids = np.concatenate(prefixes), np.concatenate(ids)
        order = np.lexsort((-ids, hashes))
        first = np.append(True, np.diff(hashes[order]) != 0)
        self.prefixes, self.pieces = hashes[order][first], ids[order][first]
        self.weights = weights
        self.groups = weights.shape[1]

    @staticmethod
    def _same_length(words: list[str], most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and code points of words of equal length, about ``most`` characters at a time."""
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, places in by_length.items():
            step = max(1, most // max(1, length))
            for k in range(0, len(places), step):
                part = places[k : k + step]
                text = "".join(words[i] for i in part).encode("utf-32-le", "surrogatepass")
                yield np.array(part), np.frombuffer(text, dtype=np.uint32).reshape(len(part), length).astype(np.uint64)

    def _edges(self, points: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(end, word rows, pieces) of the pieces that begin at ``start``."""
        rows, h = np.arange(len(points)), np.zeros(len(points), dtype=np.uint64)
        for end in range(start + 1, points.shape[1] + 1):
            h = _mix(h, points[rows, end - 1])
            near = np.minimum(np.searchsorted(self.prefixes, h), len(self.prefixes) - 1)
            alive = np.flatnonzero(self.prefixes[near] == h)
            rows, h, pieces = rows[alive], h[alive], self.pieces[near[alive]]
            if not len(rows):  # no piece goes on like this
                return
            whole = pieces >= 0
            if whole.any():
                yield end, rows[whole], pieces[whole]

    def _forward(self, points: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log probability of every prefix; ``keep`` receives the edges by start."""
        count, length = points.shape
        reach = np.full((length + 1, count, self.groups), -np.inf)
        reach[0] = 0
        for start in range(length):
            lost = np.flatnonzero(reach[start, :, 0] == -np.inf) if start else []
            if len(lost):  # no piece ends here: the character before stands for itself
                reach[start, lost] = reach[start - 1, lost] + self.weights[-2]
            edges = list(self._edges(points, start))
            for end, rows, pieces in edges:
                reach[end, rows] = np.logaddexp(reach[end, rows], reach[start, rows] + self.weights[pieces])
            if keep is not None:
                keep.append(edges)
        lost = reach[length, :, 0] == -np.inf
        reach[length, lost] = reach[length - 1, lost] + self.weights[-2]
        return reach

    def log_probability(self, words: list[str]) -> np.ndarray:
        """For each word and group the log of the summed probability of all segmentations."""
        out = np.zeros((len(words), self.groups))
        for at, points in self._same_length([MARK + w for w in words]):
            out[at] = self._forward(points)[-1] + self.weights[-1]
        return out

    def expected_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that each group saw ``times`` times."""
        counts = np.zeros_like(self.weights)
        counts[-1] = times.sum(axis=0)
        for g in range(self.groups):  # most words belong to one group
            seen = np.flatnonzero(times[:, g])
            one = copy(self)
            one.weights, one.groups = self.weights[:, g : g + 1], 1
            for at, points in self._same_length([MARK + words[i] for i in seen]):
                counts[:, g] += one._expected(points, times[seen[at], g : g + 1])
        return counts

    def _expected(self, points: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected pieces of words of equal length in a single group."""
        counts, edges = np.zeros(len(self.weights)), []
        reach = self._forward(points, edges)
        length = points.shape[1]
        rest = np.full_like(reach, -np.inf)
        rest[length] = np.log(times) - reach[length]
        for start in range(length - 1, -1, -1):
            for end, rows, pieces in edges[start]:
                path = rest[end, rows] + self.weights[pieces]
                rest[start, rows] = np.logaddexp(rest[start, rows], path)
                counts += np.bincount(pieces, weights=np.exp(path + reach[start, rows])[:, 0], minlength=len(counts))
            lost = np.flatnonzero(rest[start, :, 0] == -np.inf)
            rest[start, lost] = rest[start + 1, lost] + self.weights[-2]
        return counts


def normalised(counts: np.ndarray) -> np.ndarray:
    """Log weights from expected counts; an uncovered character is any code point alike."""
    counts = counts + 1e-3
    weights = np.log(counts / counts.sum(axis=0))
    weights[-2] -= math.log(CODE_POINTS)
    return weights


def first_weights(model_file: str, groups: int) -> tuple[list[str], np.ndarray]:
    """The vocabulary's pieces and their weights by its own scores, the same for every group.

    The scores of a merge-ranked vocabulary are negative ranks; a piece weighs the inverse of
    its rank.
    """
    model = load_pieces(model_file)
    by_score = [1 / (10 + model.ranks[p]) for p in model.ids]
    counts = np.array([*by_score, 0.0, sum(by_score) / 4])
    return list(model.ids), normalised(np.repeat(counts[:, None], groups, axis=1))


def _word_requests(rows: DataFrame, groups: list[str]) -> DataFrame:
    """The distinct words of every block, with their training count in each group."""

    def count(table: pa.Table) -> pa.Table:
        counts = [Counter() for _ in groups]
        seen: set[bytes] = set()
        for text, group, held_out in zip(table["text"], table["grp"], table["held_out"]):
            for words in word_blocks(text.as_py()):
                if held_out.as_py():
                    seen.update(words)
                else:
                    counts[groups.index(group.as_py())].update(words)
        words = list(seen.union(*counts))
        columns = [pa.array([c[w] for w in words], pa.int64()) for c in counts]
        block = pa.array([table["block"][0].as_py()] * len(words), pa.int32())
        return pa.Table.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), block, *columns], ["word", "block", *_names(groups)])

    schema = "word string, block int, " + ", ".join(f"{c} long" for c in _names(groups))
    return rows.groupBy("block").applyInArrow(count, schema)


def _names(groups: list[str]) -> list[str]:
    return [f"g{i}" for i in range(len(groups))]


def piece_weights(words: DataFrame, groups: list[str], model_file: str) -> Lattice:
    """Piece weights re-estimated from all distinct training words of every group.

    Each task adds up its words; what reaches the driver has one row per vocabulary piece.
    """
    vocabulary, weights = first_weights(model_file, len(groups))
    names = _names(groups)
    for _ in range(ROUNDS):

        def expect(batches: Iterable[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(vocabulary, weights), np.zeros_like(weights)
            for batch in batches:
                times = np.column_stack([batch.column(n).to_numpy() > 0 for n in names]).astype(float)
                total += lattice.expected_counts(batch.column("word").to_pylist(), times)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["piece", *names])

        parts = words.where(" + ".join(names) + " > 0").select("word", *names).mapInArrow(expect, "piece long, " + ", ".join(f"{n} double" for n in names))
        sums = parts.groupBy("piece").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("piece")
        if len(sums):
            weights = normalised(sums[names].to_numpy())
    return Lattice(vocabulary, weights)


def score_documents(docs: DataFrame, held_out: Column, model_file: str, group: str = "lang", block_bytes: int = 1 << 24) -> DataFrame:
    """The log10 probability of every whole text, learning from the documents not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (add-one word counts without groups or
    pieces), ``score`` and ``lattice_score``: the log10 probability of the words by their
    segmentations alone, each word drawn from the groups by their share of documents.  ``group`` names a column with few values, used only in training; a
    null is a value of its own.  Null and empty texts are an end alone.  Without training
    documents, words have their lattice probability by the vocabulary's own scores.
    """
    spark = docs.sparkSession
    rows = keyed_texts(docs.withColumns({"grp": F.coalesce(docs[group].cast("string"), F.lit("")), "held_out": held_out}), "grp", "held_out")
    trained = rows.where("NOT held_out").groupBy("grp").count().orderBy("grp").collect()
    groups = [r["grp"] for r in trained] or [""]
    ends = np.array([r["count"] for r in trained] or [0], dtype=float)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    names = _names(groups)
    folder = job_dir(spark, "language_model", fresh=True)
    asked = _word_requests(rows, groups).groupBy("word").agg(*[F.sum(n).alias(n) for n in names], F.collect_list("block").alias("blocks"))
    asked.write.parquet(folder)
    words = spark.read.schema(asked.schema).parquet(folder)
    sums = words.agg(
        F.count_if(F.expr(" + ".join(names) + " > 0")),
        *[F.coalesce(F.sum(n), F.lit(0)) for n in names], *[F.count_if(F.col(n) > 0) for n in names],
    ).first()
    tokens, types = np.array(sums[1 : len(names) + 1], dtype=float), np.array(sums[len(names) + 1 :], dtype=float)
    train_tokens = int(tokens.sum() + ends.sum())
    base_total = math.log10(train_tokens + sums[0] + (ends.sum() > 0) + 1)
    base_end = math.log10(ends.sum() + 1) - base_total

    lattice = piece_weights(words, groups, model_file)
    end_share = (ends + 0.5) / (tokens + ends + 1)
    spare = np.where(tokens > 0, DISCOUNT * types / np.maximum(tokens, 1), 1.0)
    log_prior = np.log((ends + 1) / (ends + 1).sum())

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word's training count and log probability by group."""
        for batch in batches:
            counts = np.column_stack([batch.column(n).to_numpy() for n in names])
            seen = np.maximum(counts - DISCOUNT, 0) / np.maximum(tokens, 1)
            with np.errstate(divide="ignore"):
                known = np.log(seen * (1 - end_share))
                spelled = lattice.log_probability(batch.column("word").to_pylist())
                logs = np.logaddexp(known, spelled + np.log(spare * (1 - end_share))).astype(np.float32)
            alone = np.logaddexp.reduce(spelled + log_prior, axis=1).astype(np.float32)
            columns = [batch.column("word"), batch.column("blocks"), pa.array(counts.sum(axis=1)), pa.array(alone), *map(pa.array, logs.T)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "blocks", "n", "alone", *names])

    kinds = ", ".join(f"{n} float" for n in names)
    answers = words.mapInArrow(weigh, f"word string, blocks array<int>, n long, alone float, {kinds}")
    answers = answers.select(F.explode("blocks").alias("block"), "word", "n", "alone", *names)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        place = {w: i for i, w in enumerate(answers["word"].cast(pa.binary()).to_pylist())}
        seen = answers["n"].to_numpy()
        base = np.log10(seen + 1) - base_total
        logs = np.column_stack([answers[n].to_numpy() for n in names]).astype(float)
        alone = answers["alone"].to_numpy()
        out = []
        for text in texts["text"]:
            n, known, plain, total, pieces = 1, int(ends.sum() > 0), base_end, log_prior + np.log(end_share), 0.0
            for found in word_blocks(text.as_py()):
                at = np.fromiter(map(place.__getitem__, found), dtype=np.int64, count=len(found))
                n, known = n + len(at), known + int((seen[at] > 0).sum())
                plain, total = plain + base[at].sum(), total + logs[at].sum(axis=0)
                pieces += alone[at].sum(dtype=float)
            out.append((n, known, plain, np.logaddexp.reduce(total) / math.log(10), pieces / math.log(10)))
        n, known, plain, total, pieces = zip(*out) if out else ([], [], [], [], [])
        columns = [texts["doc_id"], texts["held_out"], pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array([train_tokens] * len(out), pa.int64())]
        columns += [pa.array(c, pa.float64()) for c in (plain, total, pieces)]
        return pa.Table.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score"])

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double"
    texts = rows.select("doc_id", "text", "held_out", "block")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score the whole corpus, learning from six sevenths of it."""
    return score_documents(documents(spark, tables_dir), fold(7) == 2, model_path(tokenizer_dir))
