"""Every job that has a reference SQL statement returns exactly what DuckDB returns for it."""

import importlib

import duckdb
import pytest

from tests.conftest import canon_rows

TABLES = ["series_records", "soak_records", "limit_records", "dump_lines", "blocks", "prepared_samples", "datasets"]
MODULES = ["records", "samples", "datasets", "blocks", "jobs", "capacity", "signals"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"kubecast.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                out.append((m, name[:-4].lower(), name))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, sf001):
    import os
    return os.path.join(os.path.dirname(sf001), request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("module,job,const", _cases())
def test_job_matches_reference_sql(spark, tables_dir, duck, module, job, const):
    mod = importlib.import_module(f"kubecast.plans.{module}")
    result = getattr(mod, job)(spark, tables_dir)
    expected = duck.execute(getattr(mod, const))
    assert result.columns == [d[0] for d in expected.description]
    assert canon_rows(result.collect()) == canon_rows(expected.fetchall())
