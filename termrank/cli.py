"""Command line: count raw review files, or score them and write the term report.

    spark-submit termrank/cli.py count  --input reviews/ --out sizes/devset
    spark-submit termrank/cli.py report --input reviews/ --stopwords stopwords.txt \\
        --out reports/devset [--counting occurrence] [--k 75] [--full-precision] \\
        [--size-file sizes/devset] [--min-length 2] [--table]

(``python -m termrank ...`` does the same with a local session.)

``--input`` is raw JSON Lines (a malformed record fails the run before anything is written)
or, with ``--table``, a Parquet table with ``category`` and ``review_text`` columns.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from termrank.operators.corpus import project_corpus
from termrank.plans import jobs
from termrank.session import materialize
from termrank.sources.corpus_size import read_corpus_size
from termrank.sources.stop_lists import read_stop_file, stop_terms


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termrank", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    count = sub.add_parser("count", help="count the records of raw JSON Lines files")
    count.add_argument("--input", required=True)
    count.add_argument("--out", required=True)
    report = sub.add_parser("report", help="score categories and write the term report")
    report.add_argument("--input", required=True)
    report.add_argument("--stopwords", help="stop-word text file, one word per line")
    report.add_argument("--out", required=True)
    report.add_argument("--counting", choices=["document", "occurrence"], default="document")
    report.add_argument("--k", type=int, default=75)
    report.add_argument("--full-precision", action="store_true")
    report.add_argument("--size-file", help="use the corpus size saved in this file")
    report.add_argument("--min-length", type=int, default=1)
    report.add_argument("--table", action="store_true", help="input is a Parquet table")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"termrank-{args.command}").getOrCreate()
    if args.command == "count":
        n = jobs.run_corpus_size(spark, args.input, args.out).first()["n"]
        print(f"null\t{n}")
        return 0
    if args.stopwords:
        stop = stop_terms(read_stop_file(spark, args.stopwords))
    else:
        stop = spark.createDataFrame([], "term string")
    if args.table:
        corpus = project_corpus(spark.read.parquet(args.input))
    else:
        corpus = materialize(jobs.raw_records(spark, args.input).select("category", "text"), "raw_records")
    n = read_corpus_size(spark, args.size_file) if args.size_file else None
    jobs.run_term_report(
        spark,
        corpus,
        stop,
        args.out,
        counting=args.counting,
        k=args.k,
        decimals=None if args.full_precision else 2,
        n=n,
        min_length=args.min_length,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
