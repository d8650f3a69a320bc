"""SimHash near-duplicates: fingerprints, a byte-position inverted index and its components.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their eight bytes.  The index lists fingerprints under combinations of
three (position, byte) pairs, chosen so that any two fingerprints with four equal bytes meet
under one of them.  For the pairs that meet, the equal bytes are tallied; those that reach the
guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.components import connected_components
from kubecast.llm.texts import checkpointed, documents, keyed_texts, sorted_groups, word_blocks

SEED = 42
# Byte positions in three circular groups.  Four positions always hold three of one group, or
# two of a group and one of the next.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles as an unsigned number; zero without words."""
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    seen = 0
    for words in word_blocks(text):
        words = tail + words
        seen += len(words) - len(tail)
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()] if words else []
        ends = ends.tolist()
        hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle - 1 :])]
        ones, total = ones + _bit_counts(hashes), total + len(hashes)
        tail = words[len(words) - shingle + 1 :] if len(words) >= shingle else words
    if 0 < seen < shingle:
        ones, total = _bit_counts([xxhash.xxh64_intdigest(b" ".join(tail), SEED)]), 1
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many hashes have each bit set, highest bit first."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at : at + 65536], dtype=">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return counts


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and its text's SimHash ``fp`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return keyed_texts(docs).select("doc_id", simhash("text").alias("fp"))


def posting_positions() -> list[tuple[int, ...]]:
    """The byte positions listed together: any four of the eight contain one of these triples."""
    triples = [g for g in GROUPS if len(g) == 3]
    for i, group in enumerate(GROUPS):
        triples += [(*pair, other) for pair in combinations(group, 2) for other in GROUPS[(i + 1) % 3]]
    return triples


def linking_pairs(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints (unsigned, distinct) exactly as all close pairs would.

    Each fingerprint reached claims its unclaimed neighbours, so a dense group of near copies
    gives one link per member instead of all its pairs.
    """
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            differing = left ^ one
            equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = equal_bytes >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            reached += list(left[near])
            links += [(one, other) for other in left[near]]
            left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 4, block: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints ``fp`` within ``max_bits`` bits.

    A posting list longer than ``block`` is cut into blocks, and every two blocks are compared
    in a task of their own, so no list has to fit one task and no pair is lost.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees a meeting for 0 to 4 differing bits")

    def byte(i: int):
        return F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255))

    keys = [
        F.lit(n << 24) + F.shiftleft(byte(i), 16) + F.shiftleft(byte(j), 8) + byte(k)
        for n, (i, j, k) in enumerate(posting_positions())
    ]
    postings = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / block).cast("int")
    tiles = (
        postings.join(lists, "key")
        .select("key", "fp", parts.alias("parts"), F.pmod(F.xxhash64("fp"), parts).cast("int").alias("part"))
        .select("key", "fp", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("key", "fp", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "low", "high"]):
            pairs = linking_pairs(group["fp"].to_numpy().view(np.uint64), max_bits)
            if pairs:
                ends = np.array(pairs, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    order = ["key", "low", "high"]
    return tiles.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and ``component_id``, the smallest id it is linked to.

    Links are transitive.  Equal fingerprints are one node, however many documents share it;
    texts without words share fingerprint zero.  Repeated rows and null ids keep their rows, a
    null id never names a component that has another id.
    """
    marked = checkpointed(fingerprints(docs, shingle))
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes.select("fp"), max_bits))
    labelled = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    labelled = checkpointed(labelled)
    least = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(least, "root").select("fp", "component_id")
    return marked.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id, with all columns.

    Rows that share an id stay or go together, and rows without an id stay, as nothing names them.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    stays = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
    return docs.join(stays.where("NOT stays").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole corpus by SimHash over four-word shingles."""
    return near_duplicate_groups(documents(spark, tables_dir))
