import random

import numpy as np
from corpus import docs, prose

from kubecast.llm import toxicity as tx

# Made-up stand-ins for abusive words.
BAD, WORSE = ["grobnik", "flarzt"], ["murgh", "zektor"]


def sample(rng, n):
    """Texts with two categories: mild words in a third, harsh words mostly beside mild ones."""
    rows, labels = [], []
    for i in range(n):
        words = prose(rng, 60).split()
        mild = rng.random() < 0.35
        harsh = rng.random() < (0.5 if mild else 0.03)
        for on, kind in ((mild, BAD), (harsh, WORSE)):
            for _ in range(3 * on):
                words[rng.randrange(60)] = rng.choice(kind) + rng.choice(["", "en", "s"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(mild), int(harsh)))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(11)
    rows, labels = sample(rng, 700)
    rows += [(900, None), (901, ""), (None, rows[0][1]), (5, rows[5][1]), (902, prose(rng, 50_000))]
    table = docs(spark, rows, extra=True)
    marks = spark.createDataFrame(labels[:400] + [(900, None, 1), (5, 0, 0)], "doc_id long, mild int, harsh int")
    chain = tx.fit_chain(table, marks, ["mild", "harsh"], features=60)
    assert chain.models[1].chain.shape == (1,) and chain.models[1].chain[0] != 0
    found = tx.score_toxicity(table, chain).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for place, name in ((1, "is_mild"), (2, "is_harsh")):
        right = sum(by_id[row[0]][name] == bool(row[place]) for row in labels[400:])
        assert right >= 0.95 * 300
    assert not by_id[900].is_harsh and not by_id[901].is_harsh and not by_id[902].is_harsh


def test_fit_finds_the_separating_feature():
    rows, at = np.arange(40), np.arange(40) % 2
    model = tx.fit_linear(rows, at, np.ones(40), np.zeros((40, 0)), (at == 1).astype(float), 2)
    scores = model.score(rows, at, np.ones(40), np.zeros((40, 0)))
    assert scores[at == 1].min() > 0.9 and scores[at == 0].max() < 0.1


def test_conflicting_labels_and_repeated_documents_have_one_outcome(spark):
    rng = random.Random(12)
    rows, labels = sample(rng, 200)
    plain = [(i, harsh) for i, _, harsh in labels]
    schema = "doc_id long, harsh int"
    want = tx.fit_chain(docs(spark, rows), spark.createDataFrame(plain, schema), ["harsh"], features=40)
    contrary = [(i, 0) for i, harsh in plain if harsh]
    repeated = rows + [(i, "") for i, _ in rows for _ in range(3)]
    got = tx.fit_chain(docs(spark, repeated), spark.createDataFrame(contrary + plain, schema), ["harsh"], features=40)
    assert got.features == want.features and got.thresholds == want.thresholds


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    table = docs(spark, [(1, "some text"), (2, None)])
    chain = tx.fit_chain(table, none, ["toxic"])
    assert [r.is_toxic for r in tx.score_toxicity(table, chain).collect()] == [False, False]
    assert tx.score_toxicity(docs(spark, []), chain).count() == 0
