import hashlib
import random
from collections import defaultdict

import duckdb
import pytest
from corpus import docs, prose

from kubecast.llm import exact_duplicates as ed


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        kept = False
        for i in ids:
            out.append((i, keep, len(ids), i == keep and not kept, sha))
            kept = kept or i == keep
    return sorted(out, key=str)


@pytest.mark.parametrize("filter_bits", [8, 100_000, None])
def test_groups_match_brute_force(spark, filter_bits):
    rng = random.Random(1)
    texts = [prose(rng, 20) for _ in range(150)] + ["", None, "ß é", "x" * 200_000]
    rows = [(i, rng.choice(texts)) for i in range(300)]
    rows += [(5, rows[5][1]), (5, rows[5][1]), (None, "only null id"), (None, rows[7][1])]
    got = [tuple(r) for r in ed.exact_duplicate_groups(docs(spark, rows, extra=True), filter_bits).collect()]
    assert sorted(got, key=str) == brute(rows)


def test_survivors_keep_all_columns_and_one_row_per_text(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (None, "a")]
    table = docs(spark, rows, extra=True)
    kept = ed.drop_exact_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(2, "a"), (4, ""), (5, "b")]


def test_unique_rows_pass_without_grouping(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 12)) for i in range(500)] + [(900, "same"), (901, "same")]
    marked = ed.possibly_repeated(docs(spark, rows).select("doc_id", "text"), "text")
    repeated = {r["doc_id"] for r in marked.where("repeated").collect()}
    assert {900, 901} <= repeated and len(repeated) < 10


def test_ten_times_the_unique_rows_leave_the_filter_as_sharp(spark):
    def shuffled(count):
        rows = [(i, f"text {i}") for i in range(count)] + [(-i % 7, f"copied {i % 20}") for i in range(60)]
        marked = ed.possibly_repeated(docs(spark, rows).select("doc_id", "text"), "text", filter_bits=2048)
        return marked.where("repeated and text like 'text%'").count()

    assert shuffled(2_000) < 20 and shuffled(20_000) < 200


def test_filter_size_is_bounded():
    assert ed.filter_size(0) == ed.LEAST_FILTER_BITS
    assert 16 * 10**7 <= ed.filter_size(10**7) < ed.MOST_FILTER_BITS
    assert ed.filter_size(10**12) == ed.MOST_FILTER_BITS


def test_empty_table(spark):
    empty = docs(spark, [])
    assert ed.exact_duplicate_groups(empty).count() == 0
    assert ed.drop_exact_duplicates(empty).count() == 0


def test_reference_sql(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf0001}/documents.parquet')")
    want = sorted(con.execute(ed.EXACT_DUPLICATE_GROUPS_SQL).fetchall())
    assert sorted(tuple(r) for r in ed.exact_duplicates(spark, sf0001).collect()) == want
