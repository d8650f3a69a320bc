"""Streaming ingestion, utilization report and duplicate-second tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.functions.labels import series_hash, series_text
from kubecast.operators import records as rec, samples as smp, series
from kubecast.plans.records import DEFAULT_CONTAINER, DEFAULT_METRIC, DEFAULT_NAMESPACE, DEFAULT_WORKLOAD
from kubecast.schema import LABEL_COLUMNS
from kubecast.session import job_dir
from kubecast.sources import dumps, tables
from kubecast.sources.storage import delete_folder

REPORT_SCHEMA = (", ".join(f"{c} string" for c in [*LABEL_COLUMNS, "series"])
                 + ", ts_ms long, ts timestamp_ntz, value double, utilization double, bucket int, day date")
SECONDS_SCHEMA = "ts timestamp_ntz, count long, day date"
SAMPLE_COLUMNS = ["file_name", *LABEL_COLUMNS, "ts_ms", "ts", "value"]


def _run(query) -> None:
    query.awaitTermination()


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start(path)


def ingest_records(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                   trigger_once: bool = True):
    """Stream series records into a sample table and a table of rejected (ragged) records.

    Returns the two running queries; with ``trigger_once`` they stop after the files present.
    """
    records = tables.read_stream(spark, source, "series_records", max_files_per_trigger)
    samples = smp.explode_samples(records).select(*SAMPLE_COLUMNS)
    rejected = smp.ragged(records).select("file_name", *LABEL_COLUMNS,
                                          F.size("timestamps").alias("n_timestamps"), F.size("values").alias("n_values"))
    q1 = _file_sink(samples, f"{out_dir}/samples", f"{out_dir}/_checkpoints/samples", trigger_once)
    q2 = _file_sink(rejected, f"{out_dir}/rejected", f"{out_dir}/_checkpoints/rejected", trigger_once)
    return q1, q2


def ingest_dump_lines(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                      trigger_once: bool = True):
    """Stream raw dump lines into parsed records and a quarantine of lines that failed."""
    lines = tables.read_stream(spark, source, "dump_lines", max_files_per_trigger)
    good, bad = dumps.parse_dump_lines(lines)
    q1 = _file_sink(good, f"{out_dir}/records", f"{out_dir}/_checkpoints/records", trigger_once)
    q2 = _file_sink(bad, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine", trigger_once)
    return q1, q2


def utilization_report(spark: SparkSession, source: str, out_dir: str, namespace: str = DEFAULT_NAMESPACE,
                       prefix: str = DEFAULT_WORKLOAD, container: str = DEFAULT_CONTAINER,
                       metric: str = DEFAULT_METRIC, buckets: int = 64, max_files_per_trigger: int | None = None,
                       trigger_once: bool = True):
    """Maintain the per-series CPU utilization report as records arrive, late ones included.

    Samples are stored by (series bucket, day), and an index holds one row per series with the
    days it has samples on.  For each series a batch touches, the rates are recomputed over
    the touched days and the next day holding that series (whose first rate may change), with
    the previous day holding it as context; every other report row is carried over.  A batch
    therefore reads a few days and index rows of the buckets it touches, however many batches
    came before, and a late sample still lands in time order and corrects the sample after it.
    All writes are keyed by batch id or overwrite whole partitions, so a replayed batch changes
    nothing.  What a batch stores in between is removed at its end.
    """
    records = tables.read_stream(spark, source, "series_records", max_files_per_trigger)
    r = rec.filter_metric(rec.filter_namespace(records, namespace), metric)
    r = rec.level_app(rec.filter_workload(r, prefix), container)
    keyed = r.withColumn("series", F.sha2(series_text(), 256)).withColumn(
        "bucket", F.pmod(series_hash(), F.lit(buckets)).cast("int"))
    samples = smp.explode_samples(keyed, keep=["file_name", *LABEL_COLUMNS, "series", "bucket"])
    samples = samples.withColumn("day", F.to_date("ts"))
    store, index, report = f"{out_dir}/samples", f"{out_dir}/series_days", f"{out_dir}/report"
    index_schema = "series string, days array<date>, bucket int"
    store_schema = ", ".join(f"{c} string" for c in ["file_name", *LABEL_COLUMNS, "series"]) + \
        ", ts_ms long, ts timestamp_ntz, value double, bucket int, day date, batch_id long"


    def upsert(batch: DataFrame, batch_id: int) -> None:
        session, scratch = batch.sparkSession, f"{out_dir}/_batches/{batch_id}"

        def stored_once(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{scratch}/{name}")
            return session.read.schema(df.schema).parquet(f"{scratch}/{name}")

        batch = stored_once(batch, "samples")
        if not batch.isEmpty():
            apply(session, batch, batch_id, stored_once)
        delete_folder(session, scratch)

    def apply(session: SparkSession, batch: DataFrame, batch_id: int, stored_once) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "day", "batch_id").parquet(store))
        touched = batch.select("series", "bucket", "day").distinct()
        buckets_in = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        known = session.read.schema(index_schema).parquet(index).filter(F.col("bucket").isin(buckets_in))
        days = known.unionByName(touched.select("series", F.array("day").alias("days"), "bucket")).groupBy("series", "bucket").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"))
        days = stored_once(days.select("series", "days", "bucket"), "series_days")
        (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(index))
        # Per touched (series, day): the previous and next days that hold samples of the series.
        day = F.col("day")
        around = stored_once(touched.join(days.select("series", "days"), "series").select(
            "series", "bucket", "day",
            F.array_max(F.filter("days", lambda d: d < day)).alias("prev_day"),
            F.array_min(F.filter("days", lambda d: d > day)).alias("next_day")), "around")
        write_days = around.select("series", "bucket", "day").unionByName(
            around.filter(F.col("next_day").isNotNull()).select("series", "bucket", F.col("next_day").alias("day"))).distinct()
        read_days = write_days.unionByName(
            around.filter(F.col("prev_day").isNotNull()).select("series", "bucket", F.col("prev_day").alias("day")))
        load = [(r["bucket"], r["day"]) for r in read_days.select("bucket", "day").distinct().collect()]
        written = [(r["bucket"], r["day"]) for r in write_days.select("bucket", "day").distinct().collect()]
        stored = session.read.schema(store_schema).parquet(store).filter(
            F.col("bucket").isin(sorted({b for b, _ in load})) & F.col("day").isin(sorted({d for _, d in load})))
        stored = stored.join(read_days.select("series", "bucket", "day").distinct(), ["series", "bucket", "day"], "left_semi")
        as_records = stored.select(*LABEL_COLUMNS, F.array("ts_ms").alias("timestamps"), F.array("value").alias("values"))
        fresh = series.container_utilization(as_records).withColumn("series", F.sha2(series_text(), 256))
        fresh = fresh.withColumn("bucket", F.pmod(series_hash(), F.lit(buckets)).cast("int")).withColumn("day", F.to_date("ts"))
        fresh = fresh.join(write_days, ["series", "bucket", "day"], "left_semi")
        old = session.read.schema(REPORT_SCHEMA).parquet(report)
        parts = F.col("bucket").isin(sorted({b for b, _ in written})) & F.col("day").isin(sorted({d for _, d in written}))
        written_parts = session.createDataFrame(written, "bucket int, day date")
        kept = old.filter(parts).join(written_parts, ["bucket", "day"], "left_semi").join(
            write_days, ["series", "bucket", "day"], "left_anti")
        columns = [c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")]
        result = stored_once(fresh.select(*columns).unionByName(kept.select(*columns)), "report")
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "day").parquet(report))

    # Both folders exist from the start (an empty append), so every batch can read them.
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").partitionBy("bucket", "day").parquet(report)
    spark.createDataFrame([], index_schema).write.mode("append").partitionBy("bucket").parquet(index)
    writer = samples.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out_dir}/_checkpoints/report")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_utilization_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current utilization report."""
    columns = [*LABEL_COLUMNS, "ts_ms", "ts", "value", "utilization"]
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/report").select(*columns)


def duplicate_seconds(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                      trigger_once: bool = True):
    """Maintain per-second sample counts in the state store and as a table.

    The table holds one row per second, partitioned by day.  A batch rewrites the days whose
    seconds it changed, so its work does not grow with the batches before it, and a replayed
    batch changes nothing.  Late records still update their seconds.
    """
    records = tables.read_stream(spark, source, "series_records", max_files_per_trigger)
    counts = smp.explode_samples(records.select("timestamps", "values")).groupBy("ts").agg(
        F.count(F.lit(1)).alias("count"))
    table = f"{out_dir}/seconds"

    def update(batch: DataFrame, batch_id: int) -> None:
        session, scratch = batch.sparkSession, f"{out_dir}/_seconds/{batch_id}"
        batch.select("ts", "count", F.to_date("ts").alias("day")).write.mode("overwrite").parquet(f"{scratch}/changed")
        changed = session.read.schema(SECONDS_SCHEMA).parquet(f"{scratch}/changed")
        days = [r["day"] for r in changed.select("day").distinct().collect()]
        others = session.read.schema(SECONDS_SCHEMA).parquet(table).filter(F.col("day").isin(days)).join(changed, "ts", "left_anti")
        others.select("ts", "count", "day").unionByName(changed).write.mode("overwrite").parquet(f"{scratch}/days")
        (session.read.schema(SECONDS_SCHEMA).parquet(f"{scratch}/days").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
        delete_folder(session, scratch)

    spark.createDataFrame([], SECONDS_SCHEMA).write.mode("append").partitionBy("day").parquet(table)
    writer = counts.writeStream.outputMode("update").foreachBatch(update).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/counts")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_duplicate_seconds(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current duplicate seconds: those with a count above one."""
    seconds = spark.read.schema(SECONDS_SCHEMA).parquet(f"{out_dir}/seconds")
    return seconds.filter(F.col("count") > 1).select("ts", "count", (F.col("count") - 1).alias("extra"))


def _fresh(spark, name, out_dir):
    return out_dir or job_dir(spark, name, fresh=True)


def stream_ingest_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Series records read as a stream into a sample table; returns that table once caught up."""
    out = _fresh(spark, "stream_ingest_records", out_dir)
    for q in ingest_records(spark, tables.stream_path(tables_dir, "series_records"), out):
        _run(q)
    return spark.read.parquet(f"{out}/samples").select(*SAMPLE_COLUMNS)


def stream_ingest_dump_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump text read as a stream into parsed records (plus a quarantine); returns the records."""
    out = _fresh(spark, "stream_ingest_dump_lines", out_dir)
    for q in ingest_dump_lines(spark, tables.stream_path(tables_dir, "dump_lines"), out):
        _run(q)
    return spark.read.parquet(f"{out}/records").select(*dumps.PARSED_COLUMNS)


def stream_container_utilization(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The container utilization report maintained from a stream of series records."""
    out = _fresh(spark, "stream_container_utilization", out_dir)
    _run(utilization_report(spark, tables.stream_path(tables_dir, "series_records"), out))
    return read_utilization_report(spark, out)


def stream_find_duplicates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seconds holding more than one sample, maintained over a stream of series records."""
    out = _fresh(spark, "stream_find_duplicates", out_dir)
    _run(duplicate_seconds(spark, tables.stream_path(tables_dir, "series_records"), out))
    return read_duplicate_seconds(spark, out)
