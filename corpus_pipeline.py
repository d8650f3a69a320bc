"""Clean a document corpus for language-model training and encode what is left.

Each stage takes (spark, docs, tables_dir) and works on everything its predecessor kept.  A
stage's result is stored before the next one reads it, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kubecast.llm import benchmark_overlap, exact_duplicates, piece_encoding, simhash, toxicity
from kubecast.llm.texts import documents
from kubecast.session import job_dir
from kubecast.sources.tables import read_table


def keep_harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, judged by a classifier chain learned from the ``labels`` table."""
    chain = toxicity.fit_chain(docs, read_table(spark, tables_dir, "labels"), toxicity.CHAIN)
    return toxicity.drop_toxic(docs, chain)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids that a model is trained on."""
    return piece_encoding.encode_documents(docs, piece_encoding.model_path())


STAGES = [
    ("toxicity", keep_harmless),
    ("exact_dedup", keep_distinct),
    ("simhash_near_dedup", keep_dissimilar),
    ("benchmark_decontamination", keep_unseen),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored in the shared folder."""
    docs = documents(spark, tables_dir)
    folder = job_dir(spark, "corpus_pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
