"""Run one job over a folder of tables and write its result.

    python -m lotledger list
    python -m lotledger run stock_report /warehouse/current /exports/stock_report [--format parquet|csv|json]

Under spark-submit the cluster supplies the master and ``spark.checkpoint.dir``.
The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import dispatch, forecast, lot_changes, movement, pastes, receipts, requests, stock, streams

MODULES = [stock, dispatch, pastes, receipts, requests, lot_changes, forecast, movement, streams]


def jobs() -> dict:
    """Every named job: public functions of the plan modules taking ``(spark, base)``."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "base"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotledger")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("base")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    from .session import build_session

    spark = build_session()
    df = registry[args.job](spark, args.base)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
