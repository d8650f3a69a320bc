"""Small hand-made cases of jobs whose other check is their reference SQL."""

import math

from test_signals import START, record, write

from kubecast.plans import samples

MINUTE = 60_000
CPU, MEMORY = "container_cpu_usage_seconds_total", "container_memory_usage_bytes"


def changed(row, **labels):
    """A record with some labels replaced."""
    from kubecast.schema import RECORD_COLUMNS
    return tuple((dict(zip(RECORD_COLUMNS, row)) | labels).values())


def test_counter_resets_and_catalog(spark, tmp_path):
    times = [START + MINUTE * i for i in range(5)]
    rows = [record(CPU, [1, 5, 2, math.nan, 1], times), record("threads", [3, 2], times[:2]), record(CPU, [9], times[:2])]
    tables = write(spark, tmp_path, series_records=rows)
    assert [(r.samples, r.resets) for r in samples.counter_resets(spark, tables).collect()] == [(4, 2)]
    catalog = {r["metric___name__"]: r for r in samples.series_catalog(spark, tables).collect()}
    cpu = catalog[CPU]
    assert (cpu.records, cpu.samples, cpu.ragged, cpu.files, cpu.first_ms, cpu.last_ms) == (2, 5, 1, 1, times[0], times[-1])


def test_hourly_rollup_sees_through_a_reset(spark, tmp_path):
    hour = 60 * MINUTE
    row = record(CPU, [10, 14, 14, 3, 5], [START, START + MINUTE, START + MINUTE, START + 2 * MINUTE, START + hour])
    first, second = samples.rollup_hourly(spark, write(spark, tmp_path, series_records=[row, row])).orderBy("hour").collect()
    assert (first.samples, first.min_value, first.max_value, first.avg_value, first.last_value, first.increase) == (3, 3.0, 14.0, 9.0, 3.0, 7.0)
    assert (second.samples, second.increase) == (1, 2.0)


def test_sandbox_share_of_the_pod(spark, tmp_path):
    here = {"metric_namespace": "corenet", "metric_pod": "ngc-amf-1", "metric_container": None}
    sandbox = changed(record(MEMORY, [10, 20, 7], [START, START + 1000, START + MINUTE]), **here, metric_image="pause")
    pod = changed(record(MEMORY, [60, 0], [START, START + MINUTE]), **here)
    rows = samples.sandbox_share(spark, write(spark, tmp_path, series_records=[sandbox, pod])).orderBy("minute").collect()
    assert [(r.support_avg, r.pod_avg, r.share) for r in rows] == [(15.0, 60.0, 0.25), (7.0, 0.0, None)]


def test_chart_has_one_line_per_cgroup(spark, tmp_path):
    rows = [changed(record(CPU, [2, 1], [START + 1500, START]), metric_pod="ngc-amf-1", metric_id=f"/{i}", metric_name="k8s_amf_same") for i in "ab"]
    lines = samples.chart_by_cgroup(spark, write(spark, tmp_path, series_records=rows)).orderBy("line").collect()
    assert [(r.line, r.n, [p["values"] for p in r.points]) for r in lines] == [("/a", 2, [1.0, 2.0]), ("/b", 2, [1.0, 2.0])]
