import random
import re
from itertools import combinations

import numpy as np
import xxhash
from corpus import docs, prose

from kubecast.llm import simhash as sh


def plain_fingerprint(text, size=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if near(a, b):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_any_four_positions_hold_a_listed_triple():
    triples = [set(t) for t in sh.posting_positions()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_of_long_and_short_texts():
    rng = random.Random(3)
    for text in ["", " \n", "one", "Two words", "a b c d", "A\x0bb  c\td e", prose(rng, 300), prose(rng, 300_000)]:
        assert sh.fingerprint(text, 4) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 120)) for i in range(40)]
    for i in range(40, 110):  # near copies: a few words of an earlier text replaced
        words = rng.choice(rows)[1].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (199, ""), (201, " "), (7, rows[7][1]), (None, rows[3][1])]
    got = {(r[0], r[1], r[2]) for r in sh.near_duplicate_groups(docs(spark, rows, extra=True)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    by_id = components(sorted({p for _, p in prints}), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for i, p in prints:
        if i is not None:
            least[by_id[p]] = min(i, least.get(by_id[p], i))
    assert got == {(i, f"{p:016x}", least[by_id[p]]) for i, p in prints}


def test_blocks_of_a_long_posting_list_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 2**63))
    values = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (300, 2))}
    values |= {int(v) for v in rng.integers(0, 2**63, 100)}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    want = components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 4)
    for block in (7, 20_000):
        links = [(r.a, r.b) for r in sh.near_links(prints, block=block).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        pairs = {frozenset(p) for p in links}
        assert components(sorted(values), lambda a, b: frozenset((a, b)) in pairs) == want


def test_empty_table(spark):
    assert sh.near_duplicate_groups(docs(spark, [])).count() == 0
