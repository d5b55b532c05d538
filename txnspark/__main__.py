"""Run one txnspark job from the command line and write its result.

    python -m txnspark list
    python -m txnspark run category_analysis /data/tables --out /data/out/categories
    python -m txnspark ingest-folder /data/uploads --out /data/out/statements
    spark-submit --py-files txnspark.zip -m txnspark run semantic_search /data/tables --out ...

Without ``--out`` the first rows are printed.  On a cluster the job uses the
session that ``spark-submit`` creates; locally a session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from txnspark.plans import (categories, dashboard, dashboard_refresh, encoded_search, ingest, ledger,
                            lines, recurring, reports, rollup, search, upsert)
from txnspark.streaming import files, questions
from txnspark.streaming import ledger as stream_ledger

MODULES = [ledger, categories, dashboard, dashboard_refresh, lines, recurring, ingest, search,
           encoded_search, reports, rollup, upsert, stream_ledger, files, questions]
# Building blocks with the job signature that are inputs to jobs, not jobs.
HELPERS = {"categorized", "encoder_of", "indexed", "ledger_frame", "loaded_frame", "parsed_files", "posting_dates"}


def jobs() -> dict:
    """Every public job ``(spark, tables_dir) -> DataFrame`` by name."""
    out = {}
    for m in MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if (name.startswith("_") or name in HELPERS or not callable(fn)
                    or getattr(fn, "__module__", "") != m.__name__):
                continue
            code = getattr(fn, "__code__", None)
            if code and code.co_varnames[:2] == ("spark", "tables_dir"):
                out[name] = fn
    for name in ("categorize_detailed", "categorize_standard", "categorize_basic"):
        out[name] = getattr(categories, name)
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txnspark", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    folder = sub.add_parser("ingest-folder", help="strict ingest of a folder of statement files")
    folder.add_argument("folder")
    folder.add_argument("--out", required=True,
                        help="folder for the transactions and per-file status tables")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    spark = SparkSession.getActiveSession()
    if spark is None:
        from txnspark.session import local_session
        spark = local_session()
    if args.command == "ingest-folder":
        ingest.ingest_folder(spark, args.folder, out_path=args.out)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m txnspark list'")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
