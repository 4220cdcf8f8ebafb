"""Run one of the batch jobs: ``python -m seqstats JOB INPUT_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from seqstats.plans.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seqstats", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of text files (read recursively)")
    parser.add_argument("output", help="output folder for the sorted text lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"seqstats-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
