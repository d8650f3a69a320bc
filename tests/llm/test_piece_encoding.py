import random

import sentencepiece
from corpus import docs, prose

from kubecast.llm import piece_encoding as pe


def odd_texts():
    rng = random.Random(12)
    return [
        None, "", " ", "  two  spaces ", "\n\tindented\r\n    more", "<s> </s> <0x41> <unk>", "ﬁ é é 日本語 🎉🎉", "x" * 700, "a▁b",
        "aaaaaaaaaaab" * 9, prose(rng, 40_000), "the then there theirs they thy " * 3, "1234567 3.14 http://a.b/c?d=e&f",
    ]


def test_ids_equal_the_library_and_decode_back(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=pe.model_path())
    rows = list(enumerate(odd_texts())) + [(3, "repeated id"), (None, "null id")]
    table = docs(spark, rows, extra=True)
    found = pe.encode_documents(table, pe.model_path())
    assert found.columns[: len(table.columns)] == table.columns
    got = sorted(((r.doc_id, r.text, list(r.piece_ids), r.restored) for r in found.collect()), key=str)
    want = sorted(((i, t, library.encode(t or ""), "▁" not in (t or "")) for i, t in rows), key=str)
    assert got == want
    decoded = found.select("piece_ids", pe.decode_pieces(found["piece_ids"], pe.model_path()).alias("back")).collect()
    assert all(r.back == library.decode(list(r.piece_ids)) for r in decoded)


def test_random_strings_follow_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=pe.model_path())
    rng = random.Random(13)
    texts = ["".join(rng.choices("aeinrstTh ▁.,-éß\n0", k=rng.randint(1, 40))) for _ in range(3000)]
    model = pe.load_pieces(pe.model_path())
    assert [ids.tolist() for ids in pe.encode_texts(model, texts)] == library.encode(texts)
    assert [t for part in pe.by_size(texts) for t in part] == texts


def test_empty_table(spark):
    assert pe.encode_documents(docs(spark, []), pe.model_path()).count() == 0
