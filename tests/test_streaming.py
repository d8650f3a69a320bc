"""Streams resume after a stop without losing or repeating input, and equal the batch result."""

import os

from pyspark.sql import functions as F

from kubecast.operators import explore, samples as smp
from kubecast.schema import SERIES_RECORDS
from kubecast.streaming import jobs


def test_restart_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    records = spark.read.schema(SERIES_RECORDS).parquet(os.path.join(sf0001, "series_records.parquet"))
    landing = str(tmp_path / "landing")
    parts = records.withColumn("part", F.pmod(F.xxhash64("file_name", "metric_id"), F.lit(2)))
    parts.filter("part = 0").drop("part").write.parquet(landing + "/a")
    out = str(tmp_path / "out")
    for q in jobs.ingest_records(spark, landing + "/*", out):
        q.awaitTermination()
    dups_out = str(tmp_path / "dups")
    jobs.duplicate_seconds(spark, landing + "/*", dups_out).awaitTermination()
    # More files land after the stop; the same checkpoints resume from the committed batch.
    parts.filter("part = 1").drop("part").write.parquet(landing + "/b")
    for q in jobs.ingest_records(spark, landing + "/*", out):
        q.awaitTermination()
    jobs.duplicate_seconds(spark, landing + "/*", dups_out).awaitTermination()
    for q in jobs.ingest_records(spark, landing + "/*", out):
        q.awaitTermination()

    batch = smp.explode_samples(records)
    streamed = spark.read.parquet(out + "/samples")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert spark.read.parquet(out + "/rejected").count() == smp.ragged(records).count()
    expected = sorted(tuple(r) for r in explore.find_duplicates(batch).collect())
    got = sorted(tuple(r) for r in jobs.read_duplicate_seconds(spark, dups_out).collect())
    assert got == expected


def test_late_records_land_in_time_order(spark, sf001, tmp_path):
    from kubecast.plans import samples as sample_jobs
    from kubecast.schema import LABEL_COLUMNS
    records = spark.read.schema(SERIES_RECORDS).parquet(os.path.join(sf001, "series_records.parquet"))
    landing = str(tmp_path / "landing")
    # The later dump files arrive first; the earlier ones come late, in a second batch.
    cut = "20240317 140000-20240317 160000.json"
    records.filter(F.col("file_name") >= cut).write.parquet(landing + "/late_first")
    out = str(tmp_path / "report")
    jobs.utilization_report(spark, landing + "/*", out).awaitTermination()
    records.filter(F.col("file_name") < cut).write.parquet(landing + "/early_second")
    jobs.utilization_report(spark, landing + "/*", out).awaitTermination()
    cols = [*LABEL_COLUMNS, "ts_ms", "value", "utilization"]
    got = spark.read.parquet(out + "/report").select(*cols)
    want = sample_jobs.container_utilization_report(spark, sf001).select(*cols)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_stored_state_does_not_grow_with_the_number_of_batches(spark, tmp_path):
    import glob

    def record(i):  # one made-up sample per batch, all on one day
        return ("f.json", "container_cpu_usage_seconds_total", "corenet", "ngc-amf-a", "amf", "k8s_amf", "img", "/pods/a",
                None, "10.0.0.1:10250", "kubelet", "node", None, [1_709_510_400_000 + i * 30_000], [float(i)])

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    sizes = []
    for i in range(5):
        spark.createDataFrame([record(i), record(i)], SERIES_RECORDS).write.parquet(f"{landing}/b{i}")
        jobs.utilization_report(spark, landing + "/*", out).awaitTermination()
        jobs.duplicate_seconds(spark, landing + "/*", out + "/dups").awaitTermination()
        sizes.append((spark.read.parquet(out + "/series_days").count(), spark.read.parquet(out + "/dups/seconds").count() - i))
        assert not glob.glob(out + "/_batches/*") and not glob.glob(out + "/dups/_seconds/*")
    assert set(sizes) == {(1, 1)}
    assert jobs.read_duplicate_seconds(spark, out + "/dups").count() == 5
    assert jobs.read_utilization_report(spark, out).count() == 10


def test_report_of_an_absent_workload_is_empty(spark, sf0001, tmp_path):
    from kubecast.sources import tables
    out = str(tmp_path / "out")
    jobs.utilization_report(spark, tables.stream_path(sf0001, "series_records"), out, prefix="no-such").awaitTermination()
    assert jobs.read_utilization_report(spark, out).count() == 0


def test_streamed_dump_lines_equal_the_batch_result(spark, sf0001, tmp_path):
    from kubecast.plans import records as record_jobs
    streamed = jobs.stream_ingest_dump_lines(spark, sf0001, out_dir=str(tmp_path / "out"))
    batch = record_jobs.ingest_dump_files(spark, sf0001, quarantine_dir=str(tmp_path / "q"))
    assert streamed.count() == batch.count() > 0 and streamed.exceptAll(batch).count() == 0
    rejected = spark.read.parquet(str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).exceptAll(rejected).count() == 0 and rejected.count() > 0


def test_streamed_lines_with_text_after_the_object_are_quarantined(spark, tmp_path):
    from kubecast.schema import DUMP_LINES
    record = '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]}'  # made up for the test
    lines = [("dumps/a/f.json", "f.json", i, record + end) for i, end in enumerate(["", ",0]", ",0],["])]
    spark.createDataFrame(lines, DUMP_LINES).write.parquet(f"{tmp_path}/dump_lines.parquet")
    streamed = jobs.stream_ingest_dump_lines(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert [r["line_no"] for r in streamed.collect()] == [0]
    assert {r["reason"] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == {"unparsable"}
