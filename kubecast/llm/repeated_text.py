"""Removal of long repeated byte strings with suffix order and previous-factor arrays.

Every string of ``length`` bytes is owned by its smallest-hashed gram, its anchor, so equal
strings have equal anchors.  Anchors that occur once need no further look.  Around the others,
the text of all strings they own is brought together, and its suffix order tells which of the
strings start at an earlier place too: the nearest smaller positions before and after a suffix
in that order hold its longest earlier match.

The strings of a very common anchor are dealt over several parts.  Those without an earlier
match in their own part are compared between parts by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import documents, sorted_groups

GRAM = 64
STRETCH = 1 << 22  # bytes of one text looked at together
ROOM = 65_000  # bytes whose suffixes are ordered together, if no single group is larger: ranks take 16 bits


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes (a power of two) of ``data``."""
    h, step = data.astype(np.uint64) + np.uint64(1), 1
    while step < size:
        h = (h[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ h[step:]) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        step *= 2
    return h


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` bytes, from two overlapping powers of two."""
    size = 1 << (length.bit_length() - 1)
    h = gram_hashes(data, size)
    return (h[: len(data) - length + 1] * np.uint64(0xA0761D6478BD642F)) ^ h[length - size :]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def local_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Which values are the smallest of at least one run of ``width`` neighbours."""
    around = np.pad(~sliding_minimum(values, width), width - 1, constant_values=np.iinfo(np.uint64).max)
    return ~sliding_minimum(around, width) == values


def owned_grams(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """The hashes of all grams, and how many of them a string of ``length`` bytes holds."""
    gram = min(GRAM, 1 << (length.bit_length() - 1))
    return gram_hashes(data, gram), length - gram + 1


def stretches(data: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a long text that together hold each of its strings once."""
    for at in range(0, max(0, len(data) - length + 1), STRETCH):
        yield at, np.frombuffer(data, dtype=np.uint8, offset=at, count=min(len(data) - at, STRETCH + length - 1))


def anchor_counts(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The anchors of a text and how many grams with that hash own a string, by stretches.

    A string that repeats within one run of neighbours has its anchor's gram there twice.
    """
    for _, part in stretches(data, length):
        hashes, width = owned_grams(part, length)
        owning = hashes[local_minima(hashes, width)]
        found, counts = np.unique(owning, return_counts=True)
        yield found.view(np.int64), counts


def anchored_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, first start, last start) of neighbouring strings with one anchor, by stretches of the text."""
    for at, part in stretches(data, length):
        own = sliding_minimum(*owned_grams(part, length))
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        last = np.append(first[1:], len(own)) - 1
        yield own[first].view(np.int64), first + at, last + at


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length``-byte strings at ``starts`` in alphabetical order; equal strings share one.

    Ranks of longer and longer prefixes are sorted, each made of as many shorter ones as fit a
    64-bit number; the last ones overlap to end exactly at the length.
    """

    def dense(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(keys), dtype=np.uint64)
        ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        return ranks

    ranks, size, bits = np.append(data, np.zeros(length, dtype=np.uint8)).astype(np.uint64), 1, 8
    while True:
        fit = 64 // bits
        last = length <= size * fit
        offsets = [*range(0, length - size, size), length - size] if last else range(0, size * fit, size)
        at = starts if last else np.arange(len(ranks) - offsets[-1])
        keys = np.zeros(len(at), dtype=np.uint64)
        for offset in offsets:
            keys = keys << np.uint64(bits) | ranks[at + offset]
        ranks = dense(keys)
        if last:
            return ranks
        size, bits = size * fit, (len(data) + length).bit_length()


def earlier_matches(ranks: np.ndarray) -> np.ndarray:
    """For each string the place of an earlier equal one, or -1; strings are numbered by place.

    In suffix order, the nearest smaller place before and the nearest one after are the only
    candidates for the longest earlier match.  Here a match counts if it spans the whole
    string, so the search ends where the rank changes.
    """
    order = np.argsort(ranks)
    ordered, found = ranks[order], np.full(len(ranks), -1)
    for step in (1, -1):  # the previous smaller place, then the next smaller one
        places, rank = order[::step], ordered[::step]
        near = np.arange(-1, len(places) - 1)
        open_ = np.flatnonzero((near >= 0) & (rank[near] == rank))
        near[np.setdiff1d(np.arange(len(near)), open_, assume_unique=True)] = -1
        while len(open_):
            open_ = open_[places[near[open_]] > places[open_]]
            near[open_] = near[near[open_]]
            open_ = open_[near[open_] >= 0]
        has = near >= 0
        found[places[has]] = np.maximum(found[places[has]], places[near[has]])
    return found


SPANS = "array<struct<begin: long, end: long>>"
SPAN_TYPE = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
PIECES = ["anchor", "part", "parts", "ref", "mark", "begin", "piece", "spans"]
OPEN = ["anchor", "bucket", "ref", "mark", "starts", "hashes", "spans"]


def covered(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """The stretches that strings at ascending ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    begins, ends = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length
    return [{"begin": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist())]


def cut_pieces(texts: pa.Table, common: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """The text around the repeated anchors of one block of documents.

    Equal pieces are sent once, at their first place; the other places are already known to be
    repeated and go along as spans.
    """
    order = np.argsort(common["anchor"].to_numpy())
    wanted, parts = common["anchor"].to_numpy()[order], common["parts"].to_numpy()[order]
    pieces: dict[tuple[int, bytes], list] = {}
    copies = []
    texts = texts.sort_by([("ref", "ascending"), ("mark", "ascending")]) if len(wanted) else texts.slice(0, 0)
    for ref, mark, text in zip(texts["ref"].to_pylist(), texts["mark"].to_pylist(), texts["text"]):
        data = text.as_py().encode()
        for own, first, last in anchored_runs(data, length):
            near = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            for i in np.flatnonzero(wanted[near] == own).tolist():
                begin, end = int(first[i]), int(last[i]) + length
                piece, anchor, split = data[begin:end], int(own[i]), int(parts[near[i]])
                new = [anchor, mark % split, split, ref, mark, begin, piece, []]
                known = pieces.setdefault((anchor, hashlib.sha256(piece).digest()), new)
                if known is not new:  # rows that repeat id and text have equal places
                    copies.append([mark, -1, 0, ref, mark, None, None, [{"begin": begin, "end": end}]])
                    if not keep_first:
                        known[7] = [{"begin": known[5], "end": known[5] + len(piece)}]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), SPAN_TYPE]
    columns = zip(*pieces.values(), *copies) if pieces else [()] * len(kinds)
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PIECES)


def without_twins(rows: list[dict], length: int, keep_first: bool) -> tuple[list[dict], list[list]]:
    """The different pieces around one anchor, and spans of the pieces that equal an earlier one.

    A piece with a twin is repeated as a whole.  If it is the only one, nothing is left to match.
    """
    first: dict[bytes, dict] = {}
    spans = []
    for row in sorted(rows, key=lambda r: (r["ref"], r["mark"], r["begin"])):
        known = first.setdefault(row["piece"], row)
        whole = lambda r: {"begin": r["begin"], "end": r["begin"] + len(r["piece"])}
        if known is not row:
            spans.append([row["mark"], -1, row["ref"], row["mark"], None, None, [whole(row)]])
            if not keep_first:
                known["spans"] = [whole(known)]
    left = list(first.values())
    if len(left) == 1 and left[0]["spans"] and left[0]["parts"] == 1:
        row = left.pop()
        spans.append([row["mark"], -1, row["ref"], row["mark"], None, None, row["spans"]])
    return left, spans


def match_pieces(rows: list[dict], length: int, keep_first: bool) -> pa.RecordBatch:
    """Spans of the strings that match inside these pieces.

    Pieces of divided anchors also send the hashes of their strings without an earlier match.
    """
    rows = sorted(rows, key=lambda r: (r["ref"], r["mark"], r["begin"]))
    counts = np.array([len(r["piece"]) - length + 1 for r in rows])
    offsets = np.cumsum([0] + [len(r["piece"]) for r in rows[:-1]])
    firsts = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(offsets - firsts, counts)
    earlier = earlier_matches(suffix_ranks(np.frombuffer(b"".join(r["piece"] for r in rows), dtype=np.uint8), starts, length))
    repeated = earlier >= 0
    if not keep_first:
        repeated[earlier[repeated]] = True
    out = []
    for row, first, count in zip(rows, firsts.tolist(), counts.tolist()):
        spans = row["spans"] + covered(row["begin"] + np.flatnonzero(repeated[first : first + count]), length)
        if spans:
            out.append([row["mark"], -1, row["ref"], row["mark"], None, None, spans])
        if row["parts"] > 1:
            single = np.flatnonzero(earlier[first : first + count] < 0)
            hashes = string_hashes(np.frombuffer(row["piece"], dtype=np.uint8), length)[single]
            buckets = (hashes % np.uint64(row["parts"])).astype(int)
            for b in np.unique(buckets).tolist():
                chosen = buckets == b
                out.append([row["anchor"], b, row["ref"], row["mark"], row["begin"] + single[chosen], hashes[chosen].view(np.int64), []])
    return _batch(out)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), SPAN_TYPE]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], OPEN)


def match_hashes(rows: list[dict], length: int, keep_first: bool) -> list[list]:
    """Spans of the strings whose hash occurs more than once in these rows, which are ordered by place."""
    hashes = np.concatenate([r["hashes"] for r in rows])
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order[1:][same]] = True
    if not keep_first:
        repeated[order[:-1][same]] = True
    out, at = [], 0
    for row in rows:
        spans = covered(np.array(row["starts"])[repeated[at : at + len(row["starts"])]], length)
        at += len(row["starts"])
        if spans:
            out.append([row["anchor"], -1, row["ref"], row["mark"], None, None, spans])
    return out


def repeated_spans(texts: DataFrame, length: int = 400, keep_first: bool = True, block_bytes: int = 1 << 24, group: int = 4000) -> DataFrame:
    """The byte ``spans`` that repeated strings cover in each text (``ref``, ``mark``, ``text``).

    A string of ``length`` bytes is repeated if it also starts anywhere else in any text, its
    own included.  With ``keep_first`` the first place of each string, by ``ref``, ``mark`` and
    position, is left out.  ``ref`` and ``mark`` are numbers that together identify a text.
    Texts without repeated strings have no row; spans of a text may overlap.

    ``block_bytes`` bounds the texts a task looks at together, ``group`` the pieces around one
    anchor that are ordered together.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("ref", "mark"), F.lit(size // block_bytes + 1)).cast("int")
    rows = texts.where(F.octet_length("text") >= length).select("ref", "mark", "text", block.alias("block"))

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, block in zip(batch.column("text"), batch.column("block").to_pylist()):
                for own, counts in anchor_counts(text.as_py().encode(), length):
                    columns = [pa.array(own), pa.array(np.full(len(own), block, dtype=np.int32)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "block", "n"])

    # Blocks of documents name their anchors and get back those that occur more than once.
    listed = rows.select("text", "block").mapInArrow(list_anchors, "anchor long, block int, n long").groupBy("anchor", "block").agg(F.sum("n").alias("n"))
    common = listed.groupBy("anchor").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")).where("n > 1")
    common = common.select("anchor", F.ceil(F.col("n") / group).cast("int").alias("parts"), F.explode("blocks").alias("block"))

    def cut(texts: pa.Table, common: pa.Table) -> pa.Table:
        return cut_pieces(texts, common, length, keep_first)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        room = ROOM
        for one in sorted_groups(batches, ["anchor", "part"]):
            rows = one.to_pylist()
            if rows[0]["part"] < 0:
                yield _batch([[r["anchor"], -1, r["ref"], r["mark"], None, None, r["spans"]] for r in rows])
                continue
            rows, spans = without_twins(rows, length, keep_first)
            if spans:
                yield _batch(spans)
            size = sum(len(r["piece"]) for r in rows)
            if held and room < size:
                yield match_pieces(held, length, keep_first)
                held, room = [], ROOM
            held += rows
            room -= size
        if held:
            yield match_pieces(held, length, keep_first)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in sorted_groups(batches, ["anchor", "bucket"]):
            rows = one.to_pylist()
            yield _batch([[r[c] for c in OPEN] for r in rows] if rows[0]["bucket"] < 0 else match_hashes(rows, length, keep_first))

    pieces = rows.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(
        cut, f"anchor long, part int, parts int, ref long, mark long, begin long, piece binary, spans {SPANS}"
    )
    opened = f"anchor long, bucket int, ref long, mark long, starts array<long>, hashes array<long>, spans {SPANS}"
    matched = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(match, opened)
    compared = matched.repartition("anchor", "bucket").sortWithinPartitions("anchor", "bucket", "ref", "mark", "starts").mapInArrow(compare, opened)
    return compared.select("ref", "mark", "spans")


def merged_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Touching and overlapping spans joined, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def remove_repeated_text(docs: DataFrame, length: int = 400, keep_first: bool = True, **options) -> DataFrame:
    """``doc_id``, the ``kept`` bytes of every text and the ``removed`` spans.

    Texts are UTF-8 bytes, so a removal may cut a character.  Null and empty texts keep nothing
    and lose nothing.  Rows that repeat both id and text count as two texts where every place of
    a string is removed, and as one where the first is kept.  Documents without an id come first.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    texts = docs.select("doc_id", F.coalesce(docs["doc_id"].cast("long"), F.lit(-1 << 63)).alias("ref"), F.xxhash64(text).alias("mark"), text.alias("text"))
    asked = texts.dropDuplicates(["ref", "mark"]) if keep_first else texts
    found = repeated_spans(asked.select("ref", "mark", "text"), length, keep_first, **options)
    found = found.groupBy("ref", "mark").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    @F.pandas_udf(f"kept binary, removed {SPANS}")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            if text is None:
                out.append((None, None))
                continue
            data, merged = text.encode(), merged_spans(own)
            edges = [0, *(e for span in merged for e in span), len(data)]
            kept = b"".join(data[b:e] for b, e in zip(edges[::2], edges[1::2]))
            out.append((kept, [{"begin": b, "end": e} for b, e in merged]))
        return pd.DataFrame(out, columns=["kept", "removed"])

    # Only texts that lose something are handed to Python.
    joined = texts.join(found, ["ref", "mark"], "left")
    joined = joined.withColumn("cut", remove(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    return joined.select(
        "doc_id",
        F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"),
        F.coalesce("cut.removed", F.expr(f"cast(array() as {SPANS})")).alias("removed"),
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of the corpus without any 400-byte string that occurs twice."""
    out = remove_repeated_text(documents(spark, tables_dir), keep_first=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return out.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
