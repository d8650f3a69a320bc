import random
from collections import Counter

from corpus import docs

from kubecast.llm import language_id as li

# Made-up languages: each has its own syllables.
SOUNDS = {"aa": ["thi", "ing", "the", "wor"], "bb": ["eux", "que", "oui", "ê"], "cc": ["sch", "ung", "ßer", "ich"]}


def speak(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def plain_counts(text):
    text = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    if not text.strip():
        return Counter()
    grams = Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
    del grams[" "]
    return grams


def as_text(gram):
    points = []
    while gram:
        points.append(chr(gram & (1 << li.CHAR_BITS) - 1))
        gram >>= li.CHAR_BITS
    return "".join(reversed(points))


def test_gram_counts_match_brute_force():
    for text in ["", "a", "12 !", "The cat, the CAT; ça\n\n42x", "ß ẞ É"]:
        grams, counts = li.gram_counts(text)
        assert {as_text(g): c for g, c in zip(grams.tolist(), counts.tolist())} == plain_counts(text)


def test_words_and_gaps_across_parts_of_a_long_text_stay_whole(monkeypatch):
    text = "The cat, the CAT; ça\n\n42x  ...  ΟΔΟΣ averyveryverylongword !? "
    for step in (1, 2, 3, 7, 20):
        monkeypatch.setattr(li, "STEP", step)
        grams, counts = li.gram_counts(text)
        assert {as_text(g): c for g, c in zip(grams.tolist(), counts.tolist())} == plain_counts(text)
        assert not len(li.gram_counts("12 !? 34")[0])


def test_profiles_and_distances_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, speak(rng, lang := rng.choice(list(SOUNDS)), 30), lang) for i in range(60)]
    size = 40
    table = docs(spark, rows + [(90, None, "aa"), (91, "x", None)])
    profiles = li.language_profiles(table, size)
    want = {}
    for lang in SOUNDS:
        total = sum((plain_counts(t) for _, t, l in rows if l == lang), Counter())
        code = lambda g: sum(ord(c) << li.CHAR_BITS * (len(g) - 1 - i) for i, c in enumerate(g))
        want[lang] = sorted(total, key=lambda g: (-total[g], code(g)))[:size]
    got = {lang: {} for lang in SOUNDS}
    for r in profiles.collect():
        got[r.lang][r["rank"]] = as_text(r.gram)
    assert {k: [v[i] for i in range(size)] for k, v in got.items()} == want
    text = speak(rng, "bb", 25)
    counts = plain_counts(text)
    top = sorted(counts, key=lambda g: (-counts[g], code(g)))[:size]
    distance = {k: sum(abs(i - v.index(g)) if g in v else size for i, g in enumerate(top)) for k, v in want.items()}
    best = min(distance, key=distance.get)
    assert li.ProfileTable(profiles.toPandas(), size).predict(text) == (best, 1 - distance[best] / (size * len(top)))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, speak(rng, lang := rng.choice(list(SOUNDS)), 20), lang) for i in range(300)]
    rows += [(500, None), (501, ""), (502, "123 !?"), (None, "ing the"), (7, rows[7][1])]
    table = docs(spark, rows, extra=True)
    found = li.predict_languages(table, li.language_profiles(docs(spark, rows[:150]))).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (500, 501, 502))
    assert sum(by_id[i].lang_pred == lang for i, _, lang in rows[150:300]) >= 148
    assert all(0 <= r.score <= 1 for r in found)


def test_empty_tables(spark):
    empty = docs(spark, [])
    assert li.predict_languages(empty, li.language_profiles(empty)).count() == 0
    assert li.predict_languages(docs(spark, [(1, "text")]), li.language_profiles(empty)).first().lang_pred == "und"


def test_accuracy_on_stored_documents(spark, sf001):
    found = li.language_identification(spark, sf001).where("held_out").join(li.documents(spark, sf001), "doc_id")
    right, total = found.selectExpr("count_if(lang_pred = lang)", "count(*)").first()
    assert right >= 0.97 * total
