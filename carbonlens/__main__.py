"""Command line: prepare the market tables, or run one query over a data folder.

    python -m carbonlens prepare --projects P --credits C --out OUT [--labels L] [--as-of T]
    python -m carbonlens run exploration.latest_year_price_summary --data DIR [--show 20]
    python -m carbonlens run geography.co2_by_country --data DIR --write OUT

``run`` takes ``<module>.<function>`` from ``carbonlens.plans``; every such
function takes (spark, data_dir).
"""

from __future__ import annotations

import argparse
import importlib

from carbonlens.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carbonlens")
    parser.add_argument("--master", default=None)
    parser.add_argument("--profile", default="local", choices=["local", "cluster"])
    sub = parser.add_subparsers(dest="command", required=True)
    prep = sub.add_parser("prepare", help="clean, price, join and write the market tables")
    prep.add_argument("--projects", required=True)
    prep.add_argument("--credits", required=True)
    prep.add_argument("--out", required=True)
    prep.add_argument("--labels")
    prep.add_argument("--as-of", default="2025-01-01T00:00:00Z")
    prep.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run = sub.add_parser("run", help="run one query over a data folder")
    run.add_argument("query", help="<module>.<function> in carbonlens.plans")
    run.add_argument("--data", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--write", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session(args.master, profile=args.profile)
    if args.command == "prepare":
        from carbonlens.plans.market import prepare_market_tables_job
        run_id = prepare_market_tables_job(spark, args.projects, args.credits, args.out,
                                           args.labels, args.as_of, args.format)
        print(f"published run {run_id} under {args.out}")
        return
    module_name, _, func_name = args.query.rpartition(".")
    fn = getattr(importlib.import_module(f"carbonlens.plans.{module_name}"), func_name)
    result = fn(spark, args.data)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
