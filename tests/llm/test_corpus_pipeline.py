import random

import corpus_pipeline
from corpus import docs, prose


def test_each_stage_drops_what_it_should_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = [(i, prose(rng, 150)) for i in range(300)]
    insult = lambda t: " ".join("grobnik" if k % 9 == 0 else w for k, w in enumerate(t.split()))  # a made-up abusive word
    toxic = [(i, insult(prose(rng, 150))) for i in range(300, 400)]
    copies = [(400 + i, clean[i][1]) for i in range(20)]
    near = [(500 + i, clean[50 + i][1].replace(" ", "  ", 5)) for i in range(20)]  # same words
    items = [(i, prose(rng, 25)) for i in range(5)]
    leaked = [(600 + i, f"{prose(rng, 60)} {text} {prose(rng, 60)}") for i, text in items]
    odd = [(700, None), (None, prose(rng, 90))]
    docs(spark, clean + toxic + copies + near + leaked + odd).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(300 <= i < 400)) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    want = {i for i, _ in clean[20:]} | {400 + i for i in range(20)} | {700, None}
    assert {r.doc_id for r in out} == want and len(out) == len(want)
    assert all(r.restored for r in out)
