"""What the corpus operators share: reading texts, splitting words, cutting lineage."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.session import checkpoint_dir
from kubecast.sources.tables import read_table

# A word is a run of bytes other than the ASCII space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def keyed_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (null as empty), plus the columns named in ``more``."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"), *more)


def word_blocks(text: str, step: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text with A-Z lowered, in lists that each cover about ``step`` bytes.

    Blocks end at white space, so joining the lists gives the words of the whole text while a
    very long text never has all its words in memory.
    """
    data = text.encode("utf-8", "replace").lower()
    start = 0
    while start < len(data):
        cut = SPACE.search(data, start + step)
        end = cut.end() if cut else len(data)
        yield WORD.findall(data, start, end)
        start = end


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` stored in the shared checkpoint folder, so lost executors lose nothing."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys`` from batches that are sorted by them.

    A run that crosses batches is joined; only the current run is held in memory.  Key columns
    must be free of nulls.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        first = tuple(batch.column(key)[0].as_py() for key in keys)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(starts, starts[1:]):
            if begin and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
        last = tuple(batch.column(key)[batch.num_rows - 1].as_py() for key in keys)
    if held:
        yield pa.Table.from_batches(held)
