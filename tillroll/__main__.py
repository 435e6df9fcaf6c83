"""Command line: run one job over a folder of raw sources.

    python -m tillroll top_sales_months /data/retail/2024-03-04 --param k=10 --show 20
    python -m tillroll daily_revenue /data/retail/2024-03-04 --output /data/out/daily_revenue

Jobs are looked up by name in the modules of reports, marts, checks, profiles and streams.
"""

from __future__ import annotations

import argparse
import ast

from tillroll.plans import analytics, baskets, marts, profile, reports, review, star
from tillroll.session import build_session
from tillroll.streaming import jobs as streaming

MODULES = (reports, marts, baskets, analytics, review, profile, star, streaming)


def find_job(name: str):
    for module in MODULES:
        for candidate in (f"{name}_job", name):
            fn = getattr(module, candidate, None)
            if callable(fn) and not candidate.startswith("_"):
                return fn
    raise SystemExit(f"unknown job: {name}")


def parse_param(text: str):
    key, _, raw = text.partition("=")
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return key, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    params = dict(parse_param(p) for p in args.param)
    df = find_job(args.job)(spark, args.source_dir, **params)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
