import random
from collections import defaultdict

import numpy as np
import pytest
from corpus import docs, prose

from kubecast.llm import repeated_text as rt


def brute(rows, length, keep_first):
    """(doc_id, kept bytes) by listing every string of the length."""
    places = defaultdict(list)
    texts = [(r[1] or "").encode() for r in rows]
    for n, data in enumerate(texts):
        for at in range(len(data) - length + 1):
            places[data[at : at + length]].append((n, at))
    gone = [np.zeros(len(t), dtype=bool) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for n, at in found[keep_first:]:
                gone[n][at : at + length] = True
    return sorted((str(r[0]), bytes(b for b, g in zip(t, cut) if not g)) for r, t, cut in zip(rows, texts, gone))


def corpus_rows(rng):
    shared = [prose(rng, 12) for _ in range(4)]
    rows = []
    for i in range(90):
        parts = [prose(rng, rng.randint(1, 25)) for _ in range(3)]
        rows.append((i, f"{parts[0]}{rng.choice(shared)}{parts[1]}{shared[0] if i % 2 else ''}{parts[2]}"))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, "=" * 500), (103, "ab" * 90 + "é"), (104, None), (105, ""), (106, "short")]
    return rows


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("options", [{}, {"block_bytes": 2000, "group": 7}])
def test_matches_brute_force(spark, keep_first, options):
    rows = corpus_rows(random.Random(17))
    found = rt.remove_repeated_text(docs(spark, rows, extra=True), 40, keep_first, **options).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in found) == brute(rows, 40, keep_first)
    sizes = {i: len((t or "").encode()) for i, t in rows}
    assert all(len(r.kept) + sum(s.end - s.begin for s in r.removed) == sizes[r.doc_id] for r in found)


def test_repeated_rows_and_null_ids(spark):
    text = prose(random.Random(18), 30)
    rows = [(1, text), (1, text), (None, text + "x"), (1, "other")]
    every = rt.remove_repeated_text(docs(spark, rows), 40, keep_first=False).collect()
    assert sorted(bytes(r.kept) for r in every) == [b"", b"", b"other", b"x"]
    first = rt.remove_repeated_text(docs(spark, rows), 40).collect()
    assert sorted(bytes(r.kept) for r in first) == sorted([b"", b"", b"other", (text + "x").encode()])


def test_two_equal_rows_alone_lose_their_text(spark):
    text, other = (prose(random.Random(seed), 30) for seed in (25, 26))
    rows = [(1, text), (1, text), (None, other), (None, other)]
    every = rt.remove_repeated_text(docs(spark, rows), 40, keep_first=False).collect()
    assert [bytes(r.kept) for r in every] == [b""] * 4


def test_earlier_matches_of_equal_ranks():
    rng = np.random.default_rng(19)
    for _ in range(50):
        ranks = rng.integers(0, 9, 40).astype(np.uint64)
        found = rt.earlier_matches(ranks)
        for i, at in enumerate(found):
            assert ranks[at] == ranks[i] and at < i if at >= 0 else ranks[i] not in ranks[:i]


def test_long_texts_are_read_in_stretches(monkeypatch):
    data = prose(random.Random(20), 3000).encode()
    whole = [np.concatenate(x) for x in zip(*rt.anchored_runs(data, 400))]
    monkeypatch.setattr(rt, "STRETCH", 1000)
    parts = [np.concatenate(x) for x in zip(*rt.anchored_runs(data, 400))]
    assert np.array_equal(np.repeat(whole[0], whole[2] - whole[1] + 1), np.repeat(parts[0], parts[2] - parts[1] + 1))


def test_empty_table(spark):
    assert rt.remove_repeated_text(docs(spark, [])).count() == 0


def test_suffix_ranks_follow_the_alphabet():
    rng = np.random.default_rng(23)
    for size, length in ((300, 5), (300, 8), (300, 37), (70_000, 400)):
        data = rng.integers(97, 99, size).astype(np.uint8)
        data[size // 2 :] = data[: size - size // 2]
        starts = np.arange(0, size - length, 7)
        strings = [data[i : i + length].tobytes() for i in starts]
        place = {s: i for i, s in enumerate(sorted(set(strings)))}
        assert rt.suffix_ranks(data, starts, length).tolist() == [place[s] for s in strings]
