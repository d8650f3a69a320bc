"""File connectors read what the library and the usual producers write."""

import json
import os

import pandas as pd
import pytest

from kubecast.sources import blocks as blk
from kubecast.sources import files


def test_block_meta_folders(spark, tmp_path):
    # Made-up block folders for the test: two blocks, an editor checkpoint and a deleted block.
    root = tmp_path / "chunks"
    metas = {
        "01HAAAAAAAAAAAAAAAAAAAAAAA": {"ulid": "x", "minTime": 0, "maxTime": 7200000, "compaction": {"level": 1}},
        "01HBBBBBBBBBBBBBBBBBBBBBBB": {"ulid": "y", "minTime": 7200000, "maxTime": 14400000, "compaction": {"level": 1}},
        ".ipynb_checkpoints": {},
        "01HCCCCCCCCCCCCCCCCCCCCCCC.tmp-for-deletion": {"ulid": "z"},
    }
    for name, meta in metas.items():
        os.makedirs(root / name)
        (root / name / "meta.json").write_text(json.dumps(meta, indent=2))
    catalog = files.read_block_meta(spark, str(root))
    assert catalog.count() == 4
    listed = {r["block_id"] for r in blk.read_block_catalog(catalog).collect()}
    assert listed == {"01HAAAAAAAAAAAAAAAAAAAAAAA", "01HBBBBBBBBBBBBBBBBBBBBBBB"}


def test_series_json_lines_with_banner(spark, tmp_path):
    # A made-up dump file for the test.
    path = tmp_path / "20240304 000000-20240304 020000.json"
    lines = ['level=info msg="opening block"',
             json.dumps({"metric": {"__name__": "m", "pod": "p"}, "values": ["NaN", 2.5], "timestamps": [1, 2]}),
             json.dumps({"metric": {"__name__": "m"}, "values": [1.0], "timestamps": [1, 2]})]
    path.write_text("\n".join(lines) + "\n")
    good, bad = files.read_series_dump(spark, str(path))
    row = good.first()
    assert row["file_name"] == "20240304 000000-20240304 020000.json"
    assert row["metric_pod"] == "p" and row["values"][1] == 2.5 and row["values"][0] != row["values"][0]
    assert [r["reason"] for r in bad.collect()] == ["ragged"]


def test_nanosecond_sample_times_round_trip(spark, tmp_path):
    pdf = pd.DataFrame({"dataset_id": [1, 1], "date_col": pd.to_datetime(["2024-03-04 00:00:01", "2024-03-04 00:00:31"]),
                        "values": [1.0, 2.0], "container": ["c", "c"]})
    path = str(tmp_path / "samples.parquet")
    pdf.to_parquet(path, coerce_timestamps=None, allow_truncated_timestamps=False)
    import pyarrow.parquet as pq
    if str(pq.read_schema(path).field("date_col").type) != "timestamp[ns]":
        pytest.skip("this pyarrow writes microseconds")
    got = files.read_samples(spark, path, times="nanoseconds").orderBy("date_col").collect()
    assert [str(r["date_col"]) for r in got] == ["2024-03-04 00:00:01", "2024-03-04 00:00:31"]


def test_write_samples_replaces_only_its_partition(spark, tmp_path):
    path = str(tmp_path / "out")
    a = spark.createDataFrame([("m1", 1.0), ("m2", 2.0)], "metric string, v double")
    files.write_samples(a, path)
    files.write_samples(spark.createDataFrame([("m1", 9.0)], "metric string, v double"), path, compression="gzip")
    got = sorted((r["metric"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("m1", 9.0), ("m2", 2.0)]


def test_block_export_round_trip(spark, sf001, tmp_path):
    from kubecast.plans import blocks as block_jobs
    from kubecast.schema import RECORD_COLUMNS, SERIES_RECORDS
    out = str(tmp_path / "export")
    selected = block_jobs.ingest_blocks(spark, sf001, out_dir=out)
    names = [r["file_name"] for r in selected.collect()]
    back = files.read_series_json(spark, out).select(*RECORD_COLUMNS)
    records = spark.read.schema(SERIES_RECORDS).parquet(os.path.join(sf001, "series_records.parquet"))
    want = records.filter(records.file_name.isin(names))
    assert back.count() == want.count() > 0
    assert back.exceptAll(want).count() == 0
    assert {n for n in os.listdir(out) if not n.startswith(".")} == set(names)
    # A rerun replaces each block's file instead of appending to it, over any number of files.
    for parts in (1, 3):
        block_jobs.ingest_blocks(spark, sf001, out_dir=out, files_per_block=parts)
        assert files.read_series_json(spark, out).select(*RECORD_COLUMNS).exceptAll(want).count() == 0
        assert files.read_series_json(spark, out).count() == want.count()


def test_blocks_with_equal_ranges_or_without_records(spark, tmp_path):
    from kubecast.plans import blocks as block_jobs
    from kubecast.schema import BLOCKS, SERIES_RECORDS
    hour = 3_600_000
    blocks = [("a", 0, 2 * hour, 1), ("b", 0, 2 * hour, 1), ("c", 2 * hour, 4 * hour, 1), ("gone", None, None, 1)]
    spark.createDataFrame(blocks, BLOCKS).write.parquet(f"{tmp_path}/blocks.parquet")
    names = ["19700101 000000-19700101 020000.json", "19700101 020000-19700101 040000.json"]
    row = lambda name: (name, "m", *[None] * 11, [1], [1.0])
    out = f"{tmp_path}/out"
    for run, filled in enumerate(([0, 0, 1], [0])):  # the second block loses its records before the rerun
        tables = f"{tmp_path}/run{run}"
        spark.createDataFrame([row(names[i]) for i in filled], SERIES_RECORDS).write.parquet(f"{tables}/series_records.parquet")
        spark.read.parquet(f"{tmp_path}/blocks.parquet").write.parquet(f"{tables}/blocks.parquet")
        found = block_jobs.ingest_blocks(spark, tables, None, None, out_dir=out).collect()
        assert {(r["block_id"], r["records"]) for r in found} == {("a", filled.count(0)), ("b", filled.count(0)), ("c", filled.count(1))}
        assert files.read_series_json(spark, out).count() == len(filled)
        assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == names
