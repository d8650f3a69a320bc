"""Jobs over the storage block catalog: listing, selection, coverage and export."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.functions.times import utc_text_to_ms
from kubecast.session import job_dir
from kubecast.sources import blocks as blk
from kubecast.sources import tables
from kubecast.sources.storage import write_named_json

DEFAULT_START = "2024-03-06 14:00:00"
DEFAULT_END = "2024-03-07 02:00:00"


def read_block_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage blocks with their time ranges; folders without times are skipped."""
    return blk.read_block_catalog(tables.blocks(spark, tables_dir))


READ_BLOCK_CATALOG_SQL = """
SELECT block_id, min_time, max_time, epoch_ms(min_time) AS start_ts, epoch_ms(max_time) AS end_ts, compaction_level
FROM blocks WHERE min_time IS NOT NULL AND max_time IS NOT NULL
"""


def select_blocks(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Blocks lying wholly inside a requested UTC range, both ends inclusive."""
    return blk.select_blocks(tables.blocks(spark, tables_dir), utc_text_to_ms(start), utc_text_to_ms(end))


SELECT_BLOCKS_SQL = """
SELECT block_id, min_time, max_time FROM blocks
WHERE min_time >= epoch_ms(TIMESTAMP '2024-03-06 14:00:00') AND max_time <= epoch_ms(TIMESTAMP '2024-03-07 02:00:00')
"""


def block_coverage(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The catalog's overall range and whether a requested range lies within it."""
    return blk.block_coverage(tables.blocks(spark, tables_dir), utc_text_to_ms(start), utc_text_to_ms(end))


BLOCK_COVERAGE_SQL = """
WITH r AS (SELECT min(min_time) AS first_ms, max(max_time) AS last_ms FROM blocks
           WHERE min_time IS NOT NULL AND max_time IS NOT NULL),
q AS (SELECT epoch_ms(TIMESTAMP '2024-03-06 14:00:00') AS start_ms, epoch_ms(TIMESTAMP '2024-03-07 02:00:00') AS end_ms)
SELECT first_ms, last_ms, start_ms, end_ms, coalesce(start_ms >= first_ms AND end_ms <= last_ms, false) AS covered
FROM r, q
"""


class RangeNotCoveredError(ValueError):
    """The requested time range leaves the block catalog's range."""


def ingest_blocks(spark: SparkSession, tables_dir: str, start: str | None = DEFAULT_START,
                  end: str | None = DEFAULT_END, out_dir: str | None = None, files_per_block: int = 1) -> DataFrame:
    """Select the blocks wholly inside [start, end], check the range, export their records.

    ``start`` and ``end`` are UTC 'yyyy-MM-dd HH:mm:ss'; None stands for the catalog's own
    first or last instant.  The coverage check runs first (one aggregated row) and raises
    before anything is written.  Each selected block's series records become the JSON-lines
    file ``<out_dir>/<block range>.json``; a block without records gets an empty file, blocks
    with the same range share one, and a rerun replaces it.  A block is written by one task;
    for very large fleets ``files_per_block`` spreads it over more tasks and files.  Returns
    the selected blocks with their record counts.
    """
    catalog = tables.blocks(spark, tables_dir)
    if start is None or end is None:
        extent = blk.block_coverage(catalog, 0, 0).first()
        if extent["first_ms"] is None:
            raise RangeNotCoveredError("the block catalog has no usable block")
    start_ms = utc_text_to_ms(start) if start is not None else extent["first_ms"]
    end_ms = utc_text_to_ms(end) if end is not None else extent["last_ms"]
    cov = blk.block_coverage(catalog, start_ms, end_ms).first()
    if not cov["covered"]:
        raise RangeNotCoveredError(
            f"requested {start}..{end} leaves the catalog range {cov['first_ms']}..{cov['last_ms']} (epoch ms)")
    selected = blk.selected_block_files(catalog, start_ms, end_ms)
    records = tables.series_records(spark, tables_dir)
    out_dir = out_dir or job_dir(spark, "exported_blocks")
    # The catalog has one row per block folder and does not grow with the fleet.
    names = sorted(r["file_name"] for r in selected.select("file_name").distinct().collect())
    write_named_json(records.filter(F.col("file_name").isin(names)), "file_name", names, out_dir,
                     f"{out_dir}/_staging-{uuid.uuid4().hex}", files_per_block)
    return blk.records_per_block(selected, records)


INGEST_BLOCKS_SQL = """
WITH sel AS (
  SELECT block_id, min_time, max_time,
         strftime(epoch_ms((min_time // 1000) * 1000), '%Y%m%d %H%M%S') || '-' ||
         strftime(epoch_ms((max_time // 1000) * 1000), '%Y%m%d %H%M%S') || '.json' AS file_name
  FROM blocks
  WHERE min_time IS NOT NULL AND max_time IS NOT NULL
    AND min_time >= epoch_ms(TIMESTAMP '2024-03-06 14:00:00') AND max_time <= epoch_ms(TIMESTAMP '2024-03-07 02:00:00')
), c AS (SELECT file_name, count(*) AS records FROM series_records GROUP BY file_name)
SELECT block_id, min_time, max_time, sel.file_name, coalesce(c.records, 0) AS records
FROM sel LEFT JOIN c ON sel.file_name = c.file_name
"""


def reconcile_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported dump files against the block catalog, to run before training.

    Shows blocks that were never exported, files that no block explains, and samples outside
    their file's range.
    """
    return blk.reconcile_exports(tables.blocks(spark, tables_dir), tables.series_records(spark, tables_dir))


RECONCILE_EXPORTS_SQL = """
WITH b AS (
  SELECT strftime(epoch_ms((min_time // 1000) * 1000), '%Y%m%d %H%M%S') || '-' ||
         strftime(epoch_ms((max_time // 1000) * 1000), '%Y%m%d %H%M%S') || '.json' AS file_name, count(*) AS blocks
  FROM blocks WHERE min_time IS NOT NULL AND max_time IS NOT NULL GROUP BY 1
), r AS (
  SELECT file_name, count(*) AS records,
         sum(CASE WHEN len(timestamps) = len("values") THEN len(timestamps) ELSE 0 END) AS samples,
         sum(CASE WHEN len(timestamps) = len("values") THEN len(list_filter(timestamps, lambda t:
             t < epoch_ms(try_strptime(substr(file_name, 1, 15), '%Y%m%d %H%M%S'))
             OR t >= epoch_ms(try_strptime(substr(file_name, 17, 15), '%Y%m%d %H%M%S')))) ELSE 0 END) AS outside
  FROM series_records GROUP BY file_name
)
SELECT coalesce(b.file_name, r.file_name) AS file_name, coalesce(blocks, 0) AS blocks, coalesce(records, 0) AS records,
       coalesce(samples, 0)::BIGINT AS samples, CASE WHEN blocks IS NOT NULL THEN coalesce(outside, 0)::BIGINT END AS outside,
       CASE WHEN blocks IS NULL THEN 'unlisted' WHEN records IS NULL THEN 'not_exported' ELSE 'exported' END AS status
FROM b FULL JOIN r ON b.file_name = r.file_name
"""
