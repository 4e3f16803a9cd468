"""Command-line runs of the three report jobs over landed files.

    python -m pricemill interval-aggregate 01/01/1995 01/01/2000 avg low IN OUT
    python -m pricemill yearly-fluctuation IN OUT --stage STAGE
    python -m pricemill word-count 4 false OUT IN [IN ...] [--stop-words FILE]

(or ``python -m pricemill ...`` with a local Spark).  Inputs are files or
folders; outputs must not exist unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators.words import normalize_stop_list
from .plans import reports as P
from .sources.prices import read_price_lines
from .sources.text import scan_text_paths


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError("case_sensitive must be true or false")
    return text == "true"


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pricemill", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("interval-aggregate", help="avg/min/max of close/low/high per ticker between two dates")
    a.add_argument("start")
    a.add_argument("end")
    a.add_argument("op")
    a.add_argument("field")
    a.add_argument("input")
    a.add_argument("output")
    a.add_argument("--quarantine")
    a.add_argument("--overwrite", action="store_true")
    y = sub.add_parser("yearly-fluctuation", help="per year, the ticker with the widest yearly range")
    y.add_argument("input")
    y.add_argument("output")
    y.add_argument("--stage", required=True)
    y.add_argument("--quarantine")
    y.add_argument("--overwrite", action="store_true")
    w = sub.add_parser("word-count", help="word frequencies into a number of shard files")
    w.add_argument("shards", type=int)
    w.add_argument("case_sensitive", type=_flag)
    w.add_argument("output")
    w.add_argument("inputs", nargs="+")
    w.add_argument("--stop-words", help="text file with one stop word per line (default: Spark's English list)")
    w.add_argument("--overwrite", action="store_true")
    return p


def _lines(spark: SparkSession, path: str):
    # Landed files carry no line numbers of their own.
    return read_price_lines(spark, path).withColumn("line_no", F.lit(None).cast("long"))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"pricemill {args.job}").getOrCreate()
    if args.job == "interval-aggregate":
        P.interval_aggregate_report(
            _lines(spark, args.input), args.start, args.end, args.op, args.field, args.output,
            quarantine_path=args.quarantine, overwrite=args.overwrite,
        )
    elif args.job == "yearly-fluctuation":
        P.yearly_fluctuation_report(
            _lines(spark, args.input), stage_path=args.stage, output_path=args.output,
            quarantine_path=args.quarantine, overwrite=args.overwrite,
        )
    else:
        if args.stop_words:
            stop = spark.read.text(args.stop_words).select(F.col("value").alias("word"))
        else:
            words = StopWordsRemover.loadDefaultStopWords("english")
            stop = spark.createDataFrame([(w,) for w in words], "word string")
        lines = scan_text_paths(spark, ",".join(args.inputs), with_path=True)
        P.word_count_report(lines, normalize_stop_list(stop), args.case_sensitive, args.shards, args.output, args.overwrite)
    return 0


if __name__ == "__main__":
    sys.exit(main())
