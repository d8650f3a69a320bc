import random

from corpus import docs, prose

from kubecast.llm import benchmark_overlap as bo

ITEM = "A train leaves Berlin at 9:00 and travels 120 km to Hamburg in 90 minutes. How fast does the train go from Berlin to Hamburg over 120 km?"


def search(spark, rows, items, **options):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {r.doc_id: r for r in bo.find_benchmark_items(docs(spark, rows, extra=True), benchmark, **options).collect()}


def test_reparameterised_items_need_consistent_values(spark):
    rng = random.Random(9)
    around = lambda text: f"{prose(rng, 200)}. {text} {prose(rng, 200)}."
    changed = ITEM.replace("120", "300").replace("Berlin", "Madrid").replace("Hamburg", "Toledo").replace("9:00", "7:30")
    torn = changed.replace("over 300 km", "over 450 km")  # one value no longer stands for one value
    rows = [(1, around(ITEM)), (2, around(changed)), (3, around(torn)), (4, prose(rng, 400)), (5, None), (6, ""), (7, ITEM[:60])]
    found = search(spark, rows, [(10, ITEM), (11, None), (12, "too short"), (10, ITEM)])
    assert {i for i, r in found.items() if r.contaminated} == {1, 2}
    assert found[1]["items"][0].asDict() == {"item_id": 10, "share": 1.0, "changed": False}
    assert found[2]["items"][0]["changed"]


def test_verbatim_items_that_repeat_a_phrase_or_list_numbers(spark):
    rng = random.Random(11)
    items = [
        "What comes next in the sequence 2 4 8 16 32 64 ?",
        "Today Anna has 3 apples and Boris has 5 apples and Clara has 8 apples and Doris has 9 apples. How many apples are there?",
        "1 2 3 4 5 6 7 8 9 10",
    ]
    around = lambda text: f"{prose(rng, 50)} 0 {text} 11 {prose(rng, 50)}"
    longer = items[1].replace("and Clara", "and also Clara")  # a word more between two equal phrases
    other = items[2].replace("10", "12")  # mostly numbers, and not the same ones
    found = search(spark, list(enumerate(map(around, [*items, longer, other]))), list(enumerate(items)))
    assert {i: [(x.item_id, x.changed) for x in r["items"]] for i, r in found.items()} == {
        0: [(0, False)], 1: [(1, False)], 2: [(2, False)], 3: [(1, False)], 4: []
    }


def test_items_shorter_than_a_window_are_found_verbatim(spark):
    rows = [(1, "ka lo Name three primes. mi"), (2, "ka name four primes lo"), (3, "what is 7 + 5"), (4, "is 12")]
    found = search(spark, rows, [(1, "Name three primes."), (2, "7 + 5?"), (3, "?"), (4, None), (5, "is 13")])
    assert {i: [x.item_id for x in r["items"]] for i, r in found.items()} == {1: [1], 2: [], 3: [2], 4: []}


def test_near_copies_and_blocks_of_items(spark):
    rng = random.Random(10)
    items = [(i, prose(rng, 30)) for i in range(40)]
    rows = []
    for i, text in items:
        words = text.split()
        words[15] = "other"
        rows.append((i, f"{prose(rng, 50)} {' '.join(words)} {prose(rng, 50)}"))
        rows.append((100 + i, f"{' '.join(words[:12])} {prose(rng, 100)}"))  # under half of an item
    whole = search(spark, rows, items)
    assert {i for i, r in whole.items() if r.contaminated} == set(range(40))
    assert whole == search(spark, rows, items, block=7)


def test_a_very_long_list_of_numbers_is_searched_whole(spark):
    rng = random.Random(12)
    numbers = lambda count: " ".join(str(rng.randrange(1000)) for _ in range(count))
    item = numbers(40)
    found = search(spark, [(1, f"{numbers(300_000)} {item}"), (2, numbers(300_000))], [(5, item)])
    assert {i: [tuple(x) for x in r["items"]] for i, r in found.items()} == {1: [(5, 1.0, False)], 2: []}


def test_result_does_not_depend_on_the_stretches(monkeypatch):
    rng = random.Random(13)
    words = "a b the Anna Boris km 5 7 9 12".split()
    some = lambda *sizes: " ".join(rng.choices(words, k=rng.choice(sizes)))
    rows = [(i, some(8, 12, 25)) for i in range(20)]
    items = bo.Items(rows, 5)
    texts = [bo.Template().read(f"{some(20, 300)} {rng.choice(rows)[1]} {some(20, 900)}") for _ in range(40)]
    whole = [sorted(items.contained(*t, 0.8)) for t in texts]
    monkeypatch.setattr(bo, "STRETCH", 1)
    assert whole == [sorted(items.contained(*t, 0.8)) for t in texts] and sum(map(len, whole)) > 20


def test_repeated_rows_and_null_ids_are_judged_each(spark):
    rows = [(1, ITEM), (1, ITEM), (None, ITEM), (None, "clean"), (2, None)]
    benchmark = spark.createDataFrame([(7, ITEM), (None, ITEM), (8, "Name three primes.")], "item_id long, text string")
    for block in (1, 100):
        found = bo.find_benchmark_items(docs(spark, rows, extra=True), benchmark, block=block).collect()
        assert sorted((str(r.doc_id), [x.item_id for x in r["items"]]) for r in found) == [
            ("1", [None, 7]), ("1", [None, 7]), ("2", []), ("None", []), ("None", [None, 7])
        ]
        kept = bo.drop_contaminated(docs(spark, rows, extra=True), benchmark, block=block)
        assert kept.columns == docs(spark, rows, extra=True).columns
        assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean"]


def test_empty_tables(spark):
    assert search(spark, [], [(1, ITEM)]) == {}
    assert not search(spark, [(1, ITEM)], [])[1].contaminated
