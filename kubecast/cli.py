"""Command line: run one job over a tables folder and write or show its result.

    python -m kubecast <job> <tables_dir> [--out PATH] [--show N] [--param name=value ...]

Parameters are passed to the job as keyword arguments; values are read as JSON when they
parse (numbers, lists, null) and as text otherwise.
"""

import argparse
import json

from kubecast.plans import blocks, capacity, datasets, forecasting, jobs, records, samples, signals
from kubecast.session import build_session
from kubecast.streaming import jobs as streams

MODULES = (records, samples, datasets, blocks, forecasting, jobs, capacity, signals, streams)


def available_jobs() -> dict:
    """Every public job function, by name: functions whose first parameters are (spark, tables_dir)."""
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            code = getattr(fn, "__code__", None)
            if name.startswith("_") or code is None or getattr(fn, "__module__", "") != mod.__name__:
                continue
            if code.co_varnames[:2] == ("spark", "tables_dir"):
                out[name] = fn
    return out


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="kubecast", description="Run a kubecast job on Spark.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master; by default the session's own")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
