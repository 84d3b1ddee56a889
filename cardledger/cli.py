"""Command line: run one named query over a folder of raw exports.

    python -m cardledger fraud_by_location /data/raw --out /data/reports/fraud_by_location

The query name is looked up among the job modules (reports, checks, ingest,
layout, rules, model and SQL names). Without --out the first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardledger.plans import ingest, layout, model, queries, rules, sql_api

MODULES = [queries, ingest, layout, rules, model]
ALIASES = {"register_sql_api": sql_api.sql_api_catalog}


def find_query(name: str):
    if name in ALIASES:
        return ALIASES[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def run(spark: SparkSession, name: str, raw_dir: str) -> DataFrame:
    return find_query(name)(spark, raw_dir)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cardledger", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, for example fraud_by_location")
    parser.add_argument("raw_dir", help="folder holding the raw exports as <table>.parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cardledger {args.query}").getOrCreate()
    df = run(spark, args.query, args.raw_dir)
    if args.out:
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(args.out)
    else:
        df.show(args.rows, truncate=False)
