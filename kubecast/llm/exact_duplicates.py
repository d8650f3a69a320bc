"""Exact duplicate removal with a two-pass Bloom filter, in DataFrame functions only.

The first pass hashes every text to one of 2^64 filter positions and keeps the positions that
more than one row hits.  These are folded into a bitmap of bounded size, which every task gets.
The second pass looks every row up: a row with an unmarked position is certainly the only one
with its text and passes straight through.  Only the others are shuffled and grouped by the
SHA-256 of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import documents

# One bitmap of Spark's bitmap functions covers this many positions in 4 KB.
BITMAP_BITS = 32768
# The folded filter has 16 positions a row, within these bounds; the largest takes 128 MB.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 20, 1 << 30

EXACT_DUPLICATE_GROUPS_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM hashed
"""


def filter_size(rows: int) -> int:
    """Positions of the folded filter for a table of this many rows."""
    return min(max(1 << (16 * rows).bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)


def _folded(position: Column, filter_bits: int, hashes: int) -> list[Column]:
    """Places from 1 to ``filter_bits`` that a first-pass position takes in the folded filter."""
    return [F.pmod(F.xxhash64(position, F.lit(i)), F.lit(filter_bits)) + 1 for i in range(hashes)]


def possibly_repeated(rows: DataFrame, text: str, filter_bits: int | None = None, hashes: int = 2) -> DataFrame:
    """``rows`` with a column ``repeated``: false only where no other row has the same ``text``.

    Only repeated texts fill the filter, so unique rows stay unmarked however many there are.
    What is broadcast takes ``filter_bits`` / 8 bytes at most (by default ``filter_size`` of the
    row count).  A fuller filter lets more unique rows through as possibly repeated and never
    misses a repeated one: at the largest default size, 3 % with a hundred million different
    repeated texts.
    """
    filter_bits = filter_bits or filter_size(rows.count())
    rows = rows.withColumn("first_position", F.xxhash64(text))
    hits = rows.groupBy("first_position").count().where("count > 1")
    shared = hits.select(F.explode(F.array(*_folded(F.col("first_position"), filter_bits, hashes))).alias("position"))
    bitmap = shared.groupBy(F.bitmap_bucket_number("position").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits")
    )
    out = rows.withColumn("repeated", F.lit(True))
    for position in _folded(F.col("first_position"), filter_bits, hashes):
        part = F.broadcast(bitmap.withColumnRenamed("bits", "found_bits").withColumnRenamed("bucket", "found_bucket"))
        offset = F.pmod(position - 1, F.lit(BITMAP_BITS)).cast("int")
        byte = F.conv(F.hex(F.substring("found_bits", F.floor(offset / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = F.coalesce(F.getbit(byte, F.pmod(offset, F.lit(8))) == 1, F.lit(False))
        out = (
            out.join(part, F.bitmap_bucket_number(position) == F.col("found_bucket"), "left")
            .withColumn("repeated", F.col("repeated") & marked)
            .drop("found_bits", "found_bucket")
        )
    return out.drop("first_position")


def exact_duplicate_groups(docs: DataFrame, filter_bits: int | None = None) -> DataFrame:
    """One row per document with the document that stays for its text.

    Of documents with identical text the one with the largest ``doc_id`` stays; a null text
    equals an empty one.  Rows that repeat both id and text count separately in
    ``group_size``, and only one of them is kept.  Null ids lose against any other id.

    Copies are counted by (text, id) before they are grouped by text, so a text that a large
    part of the corpus shares is spread over many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = possibly_repeated(rows, "text", filter_bits).select("doc_id", F.sha2("text", 256).alias("text_sha256"), "repeated")
    single = rows.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    copies = rows.where("repeated").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies"))
    groups = copies.groupBy(F.col("text_sha256").alias("sha")).agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    several = (
        copies.join(groups, F.col("text_sha256") == F.col("sha"))
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256",
        )
    )
    return single.unionByName(several)


def drop_exact_duplicates(docs: DataFrame, filter_bits: int | None = None) -> DataFrame:
    """The documents that stay, with all their columns: for each text the largest ``doc_id``.

    Texts that occur once pass through without a shuffle.  Of possibly repeated ones each task
    sends one row per text.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("text", F.coalesce("doc.text", F.lit("")))
    rows = possibly_repeated(rows, "text", filter_bits)
    best = (
        rows.where("repeated")
        .groupBy(F.sha2("text", 256).alias("sha"))
        .agg(F.max_by("doc", F.struct(F.col("doc.doc_id"))).alias("doc"))
    )
    return rows.where(~F.col("repeated")).select("doc.*").unionByName(best.select("doc.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the whole corpus by identical text and name the document that stays of each group."""
    return exact_duplicate_groups(documents(spark, tables_dir))
