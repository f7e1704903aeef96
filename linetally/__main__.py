"""Command-line entry point for the file-to-file jobs.

Run with ``python -m linetally JOB ...`` or through ``spark-submit``; the
session takes its master and settings from the environment or spark-submit.

    word-count IN OUT            text files -> word<TAB>count lines in byte order of the word
    top-articles IN OUT [--n N]  audience lines -> the N largest as count<TAB>payload, ties kept
    secondary-sort IN OUT        account<TAB>cost lines -> every record by account, then cost
    kv-put STORE UPDATES OUT     Parquet store and writes -> new store version saved at OUT
    kv-versions STORE UPDATES OUT  the store after each month's writes, saved as OUT/version=0, 1, ... and listed
    kv-get STORE KEYS OUT        Parquet store and keys -> key<TAB>value lines, an empty value where the key is absent
"""

from __future__ import annotations

import argparse
import sys


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="linetally", description="Text-record jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, help_text in (
        ("word-count", "count space-separated tokens"),
        ("secondary-sort", "order cost records by account, then cost"),
    ):
        job = jobs.add_parser(name, help=help_text)
        job.add_argument("input")
        job.add_argument("output")
    top = jobs.add_parser("top-articles", help="the audience lines with most users, ties kept")
    top.add_argument("input")
    top.add_argument("output")
    top.add_argument("--n", type=int, default=100)
    put = jobs.add_parser("kv-put", help="apply a batch of writes to a key-value store")
    put.add_argument("store")
    put.add_argument("updates")
    put.add_argument("output")
    get = jobs.add_parser("kv-get", help="look up a table of keys in a key-value store")
    get.add_argument("store")
    get.add_argument("keys")
    get.add_argument("output")
    versions = jobs.add_parser("kv-versions", help="save a key-value store after each month's writes and list the versions")
    versions.add_argument("store")
    versions.add_argument("updates")
    versions.add_argument("output")
    return parser.parse_args(argv)


def run(argv: list[str]) -> None:
    args = parse_args(argv)
    from linetally.operators.keyed import kv_get
    from linetally.plans import articles, costs, keyvalue, words
    from linetally.session import build_session
    from linetally.sinks import sink_kv_text

    spark = build_session(f"linetally-{args.job}")
    try:
        if args.job == "word-count":
            words.word_count_files(spark, args.input, args.output)
        elif args.job == "top-articles":
            articles.top_articles_files(spark, args.input, args.output, n=args.n)
        elif args.job == "secondary-sort":
            costs.secondary_sort_files(spark, args.input, args.output)
        elif args.job == "kv-put":
            store, updates = spark.read.parquet(args.store), spark.read.parquet(args.updates)
            keyvalue.save_store_version(store, updates, args.output)
        elif args.job == "kv-versions":
            keyvalue.save_monthly_versions(spark.read.parquet(args.store), spark.read.parquet(args.updates), args.output)
            keyvalue.saved_versions(spark, args.output).orderBy("version").show(1000, truncate=False)
        elif args.job == "kv-get":
            store, keys = spark.read.parquet(args.store), spark.read.parquet(args.keys)
            sink_kv_text(kv_get(keys.select("k"), store), "k", "v", args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    run(sys.argv[1:])
