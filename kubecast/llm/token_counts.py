"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A chunk's last tokens may differ from those of the whole text, because the cut hides what
follows.  The next chunk therefore starts inside the previous one.  Where both encodings start
a token right after white space, the tokenizer splits whatever surrounds it, so the tokens
before that place and after it are those of the whole text: the chunks are spliced there.  If
an overlap holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import documents, keyed_texts

BATCH_CHARS = 1 << 20


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation or padding; one per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_starts(tokenizer, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of ``text[begin:end]`` start, as positions in ``text``."""
    return [begin + start for start, _ in tokenizer.encode(text[begin:end], add_special_tokens=False).offsets]


def shared_edge(text: str, left: list[int], right: list[int], after: int) -> int | None:
    """The last position beyond ``after`` that starts a token in both encodings after white space."""
    return max((p for p in set(left).intersection(right) if p > after and text[p - 1].isspace()), default=None)


def count_long_text(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total = begin = 0
    size, width = chunk, overlap
    while len(text) - begin > size:
        end = begin + size
        left = token_starts(tokenizer, text, begin, end)
        first = max(begin, end - width)
        edge = shared_edge(text, left, token_starts(tokenizer, text, first, min(len(text), end + width)), first)
        if edge is None:  # no common boundary: look further back, in a longer chunk once all of it was searched
            size, width = (size, 2 * width) if first > begin else (2 * size, width)
            continue
        total += sum(start < edge for start in left)
        begin, size, width = edge, chunk, overlap
    return total + len(tokenizer.encode(text[begin:], add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = 1 << 15, overlap: int = 1 << 9) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, as the library counts them.

    No begin, end or other special tokens are added; their strings inside a text are read as
    the tokenizer does by default.  Null and empty texts have no tokens, repeated rows and null
    ids are counted like any other.  ``tokenizer_file`` must exist on every node.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            counts, short = [0] * batch.num_rows, []
            room = BATCH_CHARS
            texts = batch.column("text")
            for row in range(batch.num_rows):
                text = texts[row].as_py()
                if len(text) > chunk:
                    counts[row] = count_long_text(tokenizer, text, chunk, overlap)
                    continue
                short.append((row, text))
                room -= len(text)
                if room < 0 or row == batch.num_rows - 1:
                    _count_short(tokenizer, short, counts)
                    short, room = [], BATCH_CHARS
            _count_short(tokenizer, short, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = keyed_texts(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def _count_short(tokenizer, short: list[tuple[int, str]], counts: list[int]) -> None:
    encoded = tokenizer.encode_batch_fast([text for _, text in short], add_special_tokens=False)
    for (row, _), one in zip(short, encoded):
        counts[row] = len(one)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of the whole corpus, with the documents that exceed a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(documents(spark, tables_dir), path).withColumn("over_limit", F.col("n_tokens") > limit)
