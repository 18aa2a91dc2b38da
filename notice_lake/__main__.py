"""Command line: run the batch job over a folder of input tables and write its outputs.

    python -m notice_lake INPUT_FOLDER OUTPUT_FOLDER [--feed FEED] [--master local[*]]

INPUT_FOLDER holds ``raw_pages``, ``runs`` and ``sites`` as Parquet. Without ``--feed`` all
nine feeds run; with it, only that feed's runs (``board`` for the HTML boards). Outputs
are ``notices``, ``rejects`` and ``run_summary`` per run, and ``feed_health`` for the whole
job. They are read back with :func:`notice_lake.plans.outputs.published`; a rerun replaces only
its runs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .plans.boards import collect_boards
from .plans.collect import collect_feed
from .plans.outputs import publish_runs
from .plans.pipeline import build_notices, write_outputs
from .schemas import API_FEEDS
from .sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="notice_lake", description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--feed", choices=API_FEEDS + ["board"])
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("notice_lake")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    raw = read_table(spark, args.input, "raw_pages")
    runs = read_table(spark, args.input, "runs")
    sites = read_table(spark, args.input, "sites")
    if args.feed is None:
        write_outputs(build_notices(raw, runs, sites), runs, args.output)
        return
    found = collect_boards(raw, runs, sites) if args.feed == "board" else collect_feed(raw, runs, args.feed)
    publish_runs(args.output, runs.where(F.col("feed") == args.feed), found)


if __name__ == "__main__":
    main()
