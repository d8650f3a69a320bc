import os
import random

from corpus import docs, prose

from kubecast.llm import token_counts as tc


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(6)
    return [
        None, "", " ", "\n\t", "It's <|endoftext|> and <|startoftext|>here", "é ́x ﬁ İ ΑΣ ß 10.5%!!",
        prose(rng, 5000), "é" * 3000 + " " + "x" * 5000, "no-break space wide " * 400,
        " ".join(rng.choice(["'s", "don't", "1234", "…", "<|endoftext|>", "\n\n", "a"]) for _ in range(3000)),
    ]


def test_counts_equal_the_whole_text_encoding(spark):
    tokenizer = tc.load_tokenizer(tokenizer_file())
    rows = list(enumerate(odd_texts())) + [(3, "repeated id"), (None, "null id")]
    want = sorted(((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows), key=str)
    for chunk, overlap in ((1 << 15, 512), (200, 20), (50, 3)):
        got = tc.count_tokens(docs(spark, rows, extra=True), tokenizer_file(), chunk, overlap).collect()
        assert sorted((tuple(r) for r in got), key=str) == want


def test_overlaps_widen_until_a_common_boundary_is_found():
    tokenizer = tc.load_tokenizer(tokenizer_file())
    text = "x" * 700 + " " + "y" * 900 + " end"
    assert tc.count_long_text(tokenizer, text, 100, 4) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_empty_table(spark):
    assert tc.count_tokens(docs(spark, []), tokenizer_file()).count() == 0
