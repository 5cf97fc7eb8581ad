"""Command line: run the staged model build or finish stopped runs.

    python -m nextword build --input hdfs:///corpus/3gram --format sequence \\
        --output hdfs:///models/run-42 --alphabet hebrew --estimator compat
    python -m nextword resume --tables hdfs:///delivery --output hdfs:///models/resumed

On a cluster, ship the package with ``spark-submit --py-files nextword.zip
nextword/__main__.py build ...``.

``build`` reads SequenceFiles, text files (key = byte offset of each line) or a
Parquet table of ``(record_id, line)``, writes step1 to step3 and the ordered model
under ``--output`` and prints the number of model rows. A rerun with the same output
folder reuses the stages that already finished. ``resume`` finishes every run of the
``runs`` table from its stored stage lines.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from nextword.plans.model import ModelSettings, build_model
from nextword.plans.stages import resume_stopped_runs
from nextword.sources.sequence import read_sequence_lines
from nextword.sources.tables import read_table
from nextword.sources.text import read_text_lines


def _lines(spark: SparkSession, path: str, kind: str):
    if kind == "sequence":
        return read_sequence_lines(spark, path)
    if kind == "text":
        return read_text_lines(spark, path)
    return spark.read.parquet(path).select("record_id", "line")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the command and print the number of model rows."""
    parser = argparse.ArgumentParser(prog="nextword", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="staged model build")
    build.add_argument("--input", required=True)
    build.add_argument("--format", choices=["sequence", "text", "parquet"], default="sequence")
    build.add_argument("--output", required=True)
    build.add_argument("--alphabet", default="hebrew", help="hebrew, latin, or character ranges such as a-z")
    build.add_argument("--min-length", type=int, default=2)
    build.add_argument("--estimator", choices=["compat", "deleted"], default="compat")
    build.add_argument("--exact", action="store_true", help="keep exact scores instead of 1 - (1 - p)")
    resume = commands.add_parser("resume", help="finish stopped runs")
    resume.add_argument("--tables", required=True, help="folder with runs.parquet and stage_lines.parquet")
    resume.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"nextword-{args.command}").getOrCreate()
    if args.command == "build":
        settings = ModelSettings(args.alphabet, args.min_length, args.estimator, not args.exact)
        model = build_model(spark, _lines(spark, args.input, args.format), args.output, settings)
    else:
        runs = read_table(spark, args.tables, "runs")
        model = resume_stopped_runs(spark, runs, read_table(spark, args.tables, "stage_lines"), args.output)
    print(model.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
