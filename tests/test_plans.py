"""Physical plans: JVM-only work outside the model jobs, predicates in the scan, pruned reads."""

import importlib

import pytest

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
MODULES = ["records", "samples", "datasets", "blocks"]
WRITES = {"ingest_blocks", "ingest_dump_files"}
ONE_ROW_AGGREGATES = {"dataset_extent", "null_profile", "block_coverage"}


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"kubecast.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if job not in WRITES:
                    out.append((m, job))
    return out


@pytest.mark.parametrize("module,job", _jobs())
def test_no_python_outside_models(spark, sf0001, capsys, module, job):
    df = getattr(importlib.import_module(f"kubecast.plans.{module}"), job)(spark, sf0001)
    text = plan_text(df, capsys)
    assert not [n for n in PYTHON_NODES if n in text]
    # No step gathers all rows into one partition.  One-row results are the exception: their
    # final merge receives one partial aggregate per task.
    if "SinglePartition" in text:
        assert job in ONE_ROW_AGGREGATES and "Window (" not in text and "Sort (" not in text


def test_label_filters_reach_the_scan(spark, sf0001, capsys):
    from kubecast.plans import samples
    text = plan_text(samples.container_utilization_report(spark, sf0001), capsys)
    assert "PushedFilters: [" in text
    for pushed in ("EqualTo(metric_namespace,corenet)", "StringStartsWith(metric_pod,ngc-amf)",
                   "EqualTo(metric_container,amf)", "EqualTo(metric___name__,container_cpu_usage_seconds_total)"):
        assert pushed in text


def test_projection_prunes_the_scan(spark, sf0001, capsys):
    from kubecast.plans import records
    text = plan_text(records.distinct_labels(spark, sf0001), capsys)
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")][0]
    assert read == "ReadSchema: struct<metric___name__:string,metric_pod:string>"


def test_series_rates_shuffle_records_once(spark, sf0001, capsys):
    from kubecast.plans import samples
    text = plan_text(samples.container_utilization_report(spark, sf0001), capsys)
    # The formatted plan names each node in the tree as "<Node> (<id>)".
    assert text.count("Exchange (") == 1 and "Window (" not in text
