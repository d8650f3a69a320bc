"""Benchmark items inside documents, re-parameterised ones included.

Texts are brought to a template: numbers, names and units become typed placeholders, other
words are lower-cased and lose the punctuation around them.  Windows of template words are
hashed and joined between items and documents.  An item counts as contained where its windows
cover most of it in one place, and where the filled-in values are consistent: one value of the
item always stands for one value of the document, and the reverse.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import documents
from kubecast.sources.tables import read_table

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
# Units of length, mass, volume, time, speed, energy, data and money, as written after a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft feet yd yards mi mile miles mg g kg t lb lbs oz ton tons ml cl l liter liters litre litres "
    "ms s sec seconds min minutes h hour hours day days week weeks month months year years km/h mph j kj kwh w kw v a hz "
    "b kb mb gb tb % percent ° °c °f k usd eur gbp dollars euros pounds cents".split()
)
EDGES = ".,;:!?\"'()[]{}<>*_“”‘’«»"
NUMBER_ID, NAME_ID, UNIT_ID = 1, 2, 3
# Mixes the position of a word into the hash of its window.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Matches are listed for this many places of a text at once, or for twice an item's length.
STRETCH = 4096


class Template:
    """Template words of a text: ids for hashing and, for placeholders, the value they hold."""

    def __init__(self):
        self._words: dict[str, tuple[int, bool, bool]] = {}

    def _kind(self, word: str) -> tuple[int, bool, bool]:
        """Id of a word, whether it may be a name, and whether a sentence ends with it."""
        core = word.strip(EDGES)
        low = core.lower()
        if NUMBER.fullmatch(core):
            kind = NUMBER_ID
        else:
            kind = xxhash.xxh64_intdigest(low) | 4  # never a placeholder's id
        found = (kind, core[:1].isupper() and core[1:].islower(), word.endswith((".", "!", "?", ":")) or not core)
        if len(self._words) > 500_000:
            self._words.clear()
        self._words[word] = found
        return found

    def read(self, text: str) -> tuple[np.ndarray, dict[int, str]]:
        """Ids of all words in order, and the values of the placeholders by position."""
        words = text.split()
        known = self._words
        kinds = [known.get(w) or self._kind(w) for w in words]
        ids = np.array([k[0] for k in kinds], dtype=np.uint64)
        slots: dict[int, str] = {}
        for i in np.flatnonzero(ids == NUMBER_ID).tolist():
            slots[i] = words[i].strip(EDGES)
            if i + 1 < len(words) and (unit := words[i + 1].strip(EDGES).lower()) in UNITS:
                ids[i + 1], slots[i + 1] = UNIT_ID, unit
        capital = np.array([k[1] for k in kinds], dtype=bool)
        inside = np.append(True, [k[2] for k in kinds[:-1]]).astype(bool) if words else capital
        for i in np.flatnonzero(capital & ~inside).tolist():
            if i not in slots:
                ids[i], slots[i] = NAME_ID, words[i].strip(EDGES)
        return ids, slots


def plain_words(text: str) -> tuple[str, ...]:
    """The words of a text in lower case, without the punctuation around them."""
    return tuple(w.strip(EDGES).lower() for w in text.split())


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` template words; none for shorter texts."""
    if len(ids) < size:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(ids) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = (out ^ ids[i : len(ids) - size + 1 + i]) * FACTOR
        out ^= out >> np.uint64(29)
    return out


class Values:
    """The values of a text's placeholders as numbers by position, to compare many places at once."""

    def __init__(self, slots: dict[int, str], length: int, margin: int):
        self.known = {value: i for i, value in enumerate(dict.fromkeys(slots.values()), 1)}
        self.margin = margin
        self.codes = np.zeros(length + 2 * margin, dtype=np.int64)
        self.codes[np.fromiter(slots, dtype=np.int64, count=len(slots)) + margin] = [self.known[v] for v in slots.values()]

    def alignable(self, own: dict[int, str], length: int, first: int, count: int, drift: int) -> np.ndarray:
        """For ``count`` shifts from ``first``: how many words of an item could be aligned with equal values at most."""
        out = np.full(count, length - len(own))
        for place, value in own.items():
            if code := self.known.get(value):
                begin = first + place - drift + self.margin
                same = np.zeros(count + drift + 1, dtype=np.int64)
                part = self.codes[max(begin, 0) : begin + count + drift] == code
                skipped = max(-begin, 0) + 1
                same[skipped : skipped + len(part)] = part
                sums = same.cumsum()
                out += sums[drift + 1 :] > sums[: -drift - 1]
        return out


class Items:
    """Benchmark items with their template windows as a hash table."""

    def __init__(self, rows: list[tuple[int, str]], window: int):
        self.window = window
        template, where = Template(), defaultdict(list)
        self.items = []
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in rows:
            words = plain_words(text)
            if len(words) < window and any(words):
                self.short[len(words)][words].append(item_id)
            ids, slots = template.read(text)
            for at, h in enumerate(window_hashes(ids, window).tolist()):
                where[h].append((len(self.items), at))
            self.items.append((item_id, len(ids), slots))
        self.where = dict(where)
        self.longest = max((length for _, length, _ in self.items), default=0)
        self.hashes = np.sort(np.fromiter(self.where, dtype=np.uint64, count=len(self.where)))

    def verbatim(self, text: str) -> list[tuple[int, float, bool]]:
        """The items shorter than a window that a text holds word by word, as ``contained`` gives them."""
        words = plain_words(text) if self.short else ()
        found = set()
        for size, known in self.short.items():
            for own in set(zip(*(words[i:] for i in range(size)))) & known.keys():
                found.update(known[own])
        return [(item_id, 1.0, False) for item_id in found]

    def contained(self, ids: np.ndarray, slots: dict[int, str], least: float) -> list[tuple[int, float, bool]]:
        """(item_id, covered share, values changed) of the items that a document contains."""
        windows = window_hashes(ids, self.window)
        if not len(windows) or not len(self.hashes):
            return []
        near = np.minimum(np.searchsorted(self.hashes, windows), len(self.hashes) - 1)
        hits = np.flatnonzero(self.hashes[near] == windows)
        if not len(hits):
            return []
        # For each item: the sorted places in the text of each shared window, with its places in the item.
        shared, which = np.unique(windows[hits], return_inverse=True)
        ends = np.bincount(which).cumsum()[:-1]
        matches = defaultdict(list)
        for window, at in zip(shared.tolist(), np.split(hits[np.argsort(which, kind="stable")], ends), strict=True):
            places = defaultdict(list)
            for item, place in self.where[window]:
                places[item].append(place)
            for item, inside in places.items():
                matches[item].append((at, inside))
        values = None
        out = []
        for item, found in matches.items():
            item_id, length, own = self.items[item]
            if 2 * len(own) > length and values is None:
                values = Values(slots, len(ids), 2 * self.longest)
            share, same = self._best_place(found, length, own, slots, values, least)
            if share >= least:
                out.append((item_id, share, not same))
        return out

    def _best_place(
        self, found: list[tuple[np.ndarray, list[int]]], length: int, own: dict[int, str],
        slots: dict[int, str], values: Values | None, least: float,
    ) -> tuple[float, bool]:
        """The largest consistent share of an item's words found within one stretch of its length, and whether its values are the same.

        The text is walked in stretches, so the matches held at once depend on the item's length
        and not on the text's.
        """
        best = (-1.0, False)
        drift = max(2, length // 5)  # words that may be missing or added inside
        by_value = 2 * len(own) > length  # mostly values: they must agree
        begin, end = min(int(at[0]) for at, _ in found) - length, max(int(at[-1]) for at, _ in found) + 1
        step = max(STRETCH, 2 * length)
        for first in range(begin, end, step):
            if best == (1.0, True):
                break
            near = [(at[np.searchsorted(at, first - drift) : np.searchsorted(at, first + step + length)], places) for at, places in found]
            if not any(len(at) for at, _ in near):
                continue
            open_shifts = np.ones(step, dtype=bool)
            if by_value:
                reach = values.alignable(own, length, first, step, drift) / length
                open_shifts = (reach >= least) & (reach > best[0])
                if not open_shifts.any():
                    continue
            by_shift = sorted((a - p, p, a) for at, places in near for a in at.tolist() for p in places if first - drift <= a - p < first + step)
            best = self._best_shift(by_shift, first, open_shifts, drift, length, own, slots, by_value, least, best)
        return best

    def _best_shift(
        self, by_shift: list[tuple[int, int, int]], first: int, open_shifts: np.ndarray, drift: int, length: int,
        own: dict[int, str], slots: dict[int, str], by_value: bool, least: float, best: tuple[float, bool],
    ) -> tuple[float, bool]:
        """The better of ``best`` and what the matches (shift, place, at) give at the open shifts from ``first``."""
        start = 0
        places = Counter()
        for last, (shift, place, _) in enumerate(by_shift):
            places[place] += 1
            while by_shift[start][0] < shift - drift:
                places[by_shift[start][1]] -= 1
                if not places[by_shift[start][1]]:
                    del places[by_shift[start][1]]
                start += 1
            final = last + 1 == len(by_shift) or by_shift[last + 1][0] != shift
            if not final or shift < first or not open_shifts[shift - first] or best == (1.0, True):
                continue
            if min(length, len(places) * self.window) >= max(least, best[0]) * length:
                words, same = aligned_words(by_shift[start : last + 1], self.window, own, slots)
                if same or not by_value:
                    best = max(best, (words / length, same))
        return best


def aligned_words(matches: list[tuple[int, int, int]], window: int, own: dict[int, str], slots: dict[int, str]) -> tuple[int, bool]:
    """How many words of an item these matches (shift, place, at) align consistently, and whether all values are the same.

    Repeated phrases and lists of numbers match their neighbours as well.  So every word of the
    item is given one word of the document, and the reverse: long runs of matches choose first,
    those with more equal values before others.  If the values of the first run do not map one
    to one, nothing is aligned; later runs that contradict it are left out.
    """
    runs: list[list[int]] = []
    for shift, place, _ in matches:
        if runs and runs[-1][0] == shift and place <= runs[-1][2]:
            runs[-1][2] = place + window
        else:
            runs.append([shift, place, place + window])

    def rank(run: list[int]) -> tuple[int, int]:
        shift, begin, end = run
        return begin - end, -sum(p in own and own[p] == slots.get(p + shift) for p in range(begin, end))

    taken: set[int] = set()
    used: set[int] = set()
    forward: dict[str, str] = {}
    back: dict[str, str] = {}
    for shift, begin, end in sorted(runs, key=rank):
        free = [p for p in range(begin, end) if p not in taken and p + shift not in used]
        values = {(own[p], slots.get(p + shift, "")) for p in free if p in own}
        one_to_one = len(dict(values)) == len({other for _, other in values}) == len(values)
        if one_to_one and all(forward.get(v, o) == o and back.get(o, v) == v for v, o in values):
            taken.update(free)
            used.update(p + shift for p in free)
            forward.update(values)
            back.update((o, v) for v, o in values)
        elif not taken:
            break
    return len(taken), all(v == o for v, o in forward.items())


def _search(sent: Broadcast, window: int, least: float):
    """A column function that finds the broadcast items in texts; items are prepared once a task."""

    @F.pandas_udf("array<struct<item_id: long, share: double, changed: boolean>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, template = Items(sent.value, window), Template()
        for texts in batches:
            yield pd.Series([table.contained(*template.read(t), least) + table.verbatim(t) for t in texts], dtype=object)

    return search


def search_items(docs: DataFrame, benchmark: DataFrame, window: int = 5, least: float = 0.8, block: int = 20_000) -> DataFrame:
    """One row per document: ``doc`` with its columns, and the ``items`` of ``benchmark`` that its text contains.

    An item (``item_id``, ``text``) is contained if windows of ``window`` template words cover
    at least ``least`` of it in one place with consistent values.  Items shorter than one
    window are contained if all their words follow each other unchanged; null and empty ones
    never are.  Repeated items are searched once; null and empty documents contain nothing.

    The items are sent to the tasks in blocks of about ``block``, and a task searches for one
    block only, so what it holds stays bounded whatever the size of the benchmark.  With one
    block documents are not shuffled.  With more, each block takes a pass over the texts, and
    what was found is joined back by the text's hash.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = max(1, -(-items.count() // block))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    text = F.coalesce("doc.text", F.lit(""))

    def search(part: int) -> Column:
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.collect()])
        return F.sort_array(_search(sent, window, least)(text))

    if parts == 1:
        return rows.withColumn("items", search(0))
    key = F.sha2(text, 256)
    passes = [rows.select(key.alias("text_sha"), search(p).alias("found")).where("size(found) > 0") for p in range(parts)]
    found = reduce(DataFrame.unionByName, passes)
    found = found.groupBy("text_sha").agg(F.sort_array(F.flatten(F.collect_set("found"))).alias("found"))
    return rows.join(found, key == F.col("text_sha"), "left").select(
        "doc", F.coalesce("found", F.array().cast("array<struct<item_id: long, share: double, changed: boolean>>")).alias("items")
    )


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document: ``contaminated`` and the benchmark ``items`` it contains."""
    found = search_items(docs.select("doc_id", "text"), benchmark, **options)
    return found.select("doc.doc_id", (F.size("items") > 0).alias("contaminated"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return search_items(docs, benchmark, **options).where(F.size("items") == 0).select("doc.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the whole corpus for the items of the ``benchmark`` table."""
    return find_benchmark_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
