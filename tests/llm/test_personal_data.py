"""Personal data; all addresses, numbers and credentials here are made up for the tests."""

import hashlib
import random
import re
import time

from corpus import docs

from kubecast.llm.personal_data import find_personal_data, find_spans, luhn, mask_personal_data, masked, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    """The fixed-pattern kinds by plain regular expressions over the whole text."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(part) > 255 for part in match[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            found.append((kind, match.start(), match.end()))
    return found


def base_spans(text):
    return [span for span in find_spans(text) if span[0] in PATTERNS]


def test_fixed_patterns_equal_regular_expressions_on_random_strings():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@@", ".", "..", "+", "1", "25", "256", "007", " ", "-", "(", ")", "é", "😀", "\n", "4111 1111 1111 1111",
              "4111-1111-1111-1111", "10.0.0.1", "x@y.zz", "+1 (202) 555-0147", "%", "_", "0000000000000000"]
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert base_spans(text) == by_pattern(text), text


def test_cues_and_schemes():
    text = "tel:555-01234 IBAN DE89 3704 0044 0532 0130 00. password=b7db7aa4a5 token = \"a3a1b97e25\" Account no. 12345678 today"
    found = [(kind, text[start:end]) for kind, start, end in find_spans(text)]
    assert found == [
        ("contact", "tel:555-01234"),
        ("account", "DE89 3704 0044 0532 0130 00"),
        ("account", "12345678"),
        ("secret", "b7db7aa4a5"),
        ("secret", "a3a1b97e25"),
    ]


def test_plain_prose_about_accounts_and_tokens_is_left_alone():
    assert find_spans("On account of the weather, the token gesture was a secret. Password: ask. Tel: none. In 2024, 3.5 of 10.") == []


def test_very_long_texts_take_linear_time():
    start = time.monotonic()
    for text in ("a" * 2_000_000, "1" * 500_000, "1." * 500_000, "a@" * 300_000, "+1 " * 300_000, "password=" * 100_000, "account " * 100_000):
        find_spans(text)
    assert time.monotonic() - start < 30


def test_every_row_is_answered(spark):
    rows = [(1, "mail a.b@example.com"), (1, "mail a.b@example.com"), (2, None), (3, ""), (None, "+1 202 555 0147")]
    result = find_personal_data(docs(spark, rows, extra=True)).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in result) == [("1", 1), ("1", 1), ("2", 0), ("3", 0), ("None", 1)]
    assert find_personal_data(docs(spark, [])).count() == 0


def test_masking(spark):
    assert masked("to a@b.cc, or +1 202 555 0147!") == "to <email>, or <phone>!"
    assert masked("mailto:a@b.cc") == "<contact>"
    rows = mask_personal_data(docs(spark, [(1, "a@b.cc"), (2, None)])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["<email>", None]


def test_report_over_the_corpus(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    report = personal_data_report(spark, sf0001).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = by_pattern(texts[row.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(e[0] == kind for e in expected) for kind in PATTERNS]
        assert row.spans.startswith(joined)
