"""The storage block catalog: listing, selection by time range, coverage, and export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kubecast.functions.times import block_file_name, block_name_end, block_name_start, ms_to_timestamp, timestamp_to_ms


def usable_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose metadata gives both times; editor checkpoints and deleted blocks drop out."""
    return blocks.filter(F.col("min_time").isNotNull() & F.col("max_time").isNotNull())


def read_block_catalog(blocks: DataFrame) -> DataFrame:
    """block_id, min_time, max_time, start_ts, end_ts (UTC, ms precision), compaction_level."""
    return usable_blocks(blocks).select(
        "block_id", "min_time", "max_time",
        ms_to_timestamp("min_time").alias("start_ts"),
        ms_to_timestamp("max_time").alias("end_ts"),
        "compaction_level",
    )


def select_blocks(blocks: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Blocks wholly inside [start_ms, end_ms], both ends inclusive; overlaps are dropped."""
    return blocks.filter((F.col("min_time") >= F.lit(start_ms)) & (F.col("max_time") <= F.lit(end_ms))).select(
        "block_id", "min_time", "max_time"
    )


def block_coverage(blocks: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """One row: the catalog range, the request and whether the request lies inside (gaps ignored)."""
    agg = usable_blocks(blocks).agg(F.min("min_time").alias("first_ms"), F.max("max_time").alias("last_ms"))
    s, e = F.lit(start_ms).cast("long"), F.lit(end_ms).cast("long")
    covered = F.coalesce((s >= F.col("first_ms")) & (e <= F.col("last_ms")), F.lit(False))
    return agg.select("first_ms", "last_ms", s.alias("start_ms"), e.alias("end_ms"), covered.alias("covered"))


def selected_block_files(blocks: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Selected usable blocks with the dump file name their range gives."""
    sel = select_blocks(usable_blocks(blocks), start_ms, end_ms)
    return sel.withColumn("file_name", block_file_name("min_time", "max_time"))


def records_per_block(selected: DataFrame, records: DataFrame) -> DataFrame:
    """Selected blocks with the number of series records of their file (0 when none).

    Records are counted per file name first (a partial aggregate), so the join sees one row
    per file.
    """
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    joined = selected.join(counts, "file_name", "left")
    return joined.select("block_id", "min_time", "max_time", "file_name",
                         F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def reconcile_exports(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Dump files beside the blocks that explain them, one row per file name of either side.

    ``outside`` counts samples that lie beyond the range in their file's name.  Records are
    counted inside their arrays and combined per file before the join.
    """
    listed = usable_blocks(blocks).groupBy(block_file_name("min_time", "max_time").alias("file_name")).agg(F.count(F.lit(1)).alias("blocks"))
    start, end = timestamp_to_ms(block_name_start("file_name")), timestamp_to_ms(block_name_end("file_name"))
    whole = F.size("timestamps") == F.size("values")
    sizes = records.select("file_name", "timestamps", "values", start.alias("start"), end.alias("end")).select(
        "file_name", F.when(whole, F.size("timestamps")).alias("samples"),
        F.when(whole, F.size(F.filter("timestamps", lambda t: (t < F.col("start")) | (t >= F.col("end"))))).alias("outside"))
    found = sizes.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), F.sum("samples").alias("samples"), F.sum("outside").alias("outside"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    status = F.when(F.col("blocks").isNull(), "unlisted").when(F.col("records").isNull(), "not_exported").otherwise("exported")
    return listed.join(found, "file_name", "full").select(
        "file_name", count("blocks").alias("blocks"), count("records").alias("records"), count("samples").alias("samples"),
        F.when(F.col("blocks").isNotNull(), count("outside")).alias("outside"), status.alias("status"))
