import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus import docs, prose
from pyspark.sql import functions as F

from kubecast.llm import language_model as lm
from kubecast.llm.piece_encoding import model_path


def segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            for rest in segmentations(word[end:], pieces):
                yield [word[:end], *rest]


def test_lattice_sums_all_segmentations():
    vocabulary = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "aba", "bb"]
    rng = np.random.default_rng(15)
    weights = lm.normalised(rng.random((len(vocabulary) + 2, 2)))
    place = {p: i for i, p in enumerate(vocabulary)}
    lattice = lm.Lattice(vocabulary, weights)
    words = ["", "a", "ab", "abab", "bbaba", "babbab"]
    times = rng.integers(0, 3, (len(words), 2)).astype(float)
    got, want = lattice.log_probability(words), np.zeros((len(words), 2))
    counts = np.zeros_like(weights)
    counts[-1] = times.sum(axis=0)
    for i, word in enumerate(words):
        paths = list(segmentations("▁" + word, place))
        shares = np.array([np.exp(weights[[place[p] for p in path]].sum(axis=0)) for path in paths])
        want[i] = np.log(shares.sum(axis=0)) + weights[-1]
        for path, share in zip(paths, shares / shares.sum(axis=0)):
            for p in path:
                counts[place[p]] += share * times[i]
    assert np.allclose(got, want)
    assert np.allclose(lattice.expected_counts(words, times), counts)
    assert np.isfinite(lattice.log_probability(["aXb", "X", "é" * 400])).all()


def test_base_matches_brute_force_and_score_beats_it_on_held_out_texts(spark):
    rng = random.Random(16)
    common = [prose(rng, 1) for _ in range(150)]
    # Two made-up languages that share no common words.
    speak = lambda lang, n: " ".join(prose(rng, 1) if rng.random() < 0.05 else rng.choice(common[75 * lang : 75 * lang + 75]) for _ in range(n))
    rows = [(i, speak(i % 2, 80), "xy"[i % 2]) for i in range(400)]
    rows += [(900, None), (901, "", None), (902, "Unseen ÉÉ 漢字\x0bx", "x"), (None, "a b"), (5, rows[5][1], "y"), (903, prose(rng, 60_000))]
    found = lm.score_documents(docs(spark, rows, extra=True), F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False)), model_path(), block_bytes=20_000).collect()
    tokens = {i: re.findall(rb"[^\x20\x09-\x0D]+", (r[1] or "").encode().lower()) + [None] for i, r in enumerate(rows)}
    held = lambda r: r[0] is not None and r[0] % 7 == 2
    counts = sum((Counter(tokens[i]) for i, r in enumerate(rows) if not held(r)), Counter())
    total, distinct = counts.total(), len(counts)
    want = sorted(
        (str(r[0]), held(r), len(tokens[i]), sum(t in counts for t in tokens[i]), total,
         round(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens[i]), 4))
        for i, r in enumerate(rows)
    )
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 4)) for r in found) == want
    unseen = [r for r in found if r.held_out]
    assert all(r.score < 0 for r in found)
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("rows", [[], [(2, "only held out")]])
def test_no_training_documents(spark, rows):
    found = lm.score_documents(docs(spark, rows), F.lit(True), model_path()).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found] == [(len(r[1].split()) + 1, 0, 0, 0.0) for r in rows]
    assert all(math.isfinite(r.score) for r in found)


def test_score_and_lattice_score_match_brute_force(spark, tmp_path, monkeypatch):
    """Every word's discounted share and the sum over its segmentations, computed word by word."""
    vocabulary = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba"]
    weights = lm.normalised(np.arange(1.0, len(vocabulary) + 3)[:, None].repeat(2, axis=1))
    monkeypatch.setattr(lm, "first_weights", lambda model_file, groups: (vocabulary, weights[:, :groups]))
    monkeypatch.setattr(lm, "ROUNDS", 0)
    rows = [(0, "a ab ab", "x"), (1, "ba b", "y"), (3, "ab", "x"), (2, "abab a", "x")]
    found = {r.doc_id: r for r in lm.score_documents(docs(spark, rows), F.col("doc_id") == 2, "").collect()}
    place = {p: i for i, p in enumerate(vocabulary)}

    def spelled(word):
        return sum(math.exp(sum(weights[place[p], 0] for p in path)) for path in segmentations("▁" + word, place)) * math.exp(weights[-1, 0])

    counts = [Counter("a ab ab ab".split()), Counter("ba b".split())]
    ends, prior = [2, 1], [3 / 5, 2 / 5]
    for doc_id, text, _ in rows:
        total = 0
        for group, documents, share in zip(counts, ends, prior):
            tokens, end = group.total(), (documents + 0.5) / (group.total() + documents + 1)
            probability = share * end
            for word in text.split():
                seen = max(group[word] - lm.DISCOUNT, 0) / tokens
                probability *= (1 - end) * (seen + lm.DISCOUNT * len(group) / tokens * spelled(word))
            total += probability
        assert found[doc_id].score == pytest.approx(math.log10(total), abs=1e-4)
        assert found[doc_id].lattice_score == pytest.approx(sum(math.log10(spelled(w)) for w in text.split()), abs=1e-4)
