"""Command line.

``python -m linkrank rank INPUT_DIR OUTPUT_DIR``
    Rank the ``part-*`` adjacency files in INPUT_DIR and write
    ``num_nodes``, ``states/iter0..8`` and ``iter1.out``/``iter8.out``
    under OUTPUT_DIR, which must not exist.

``python -m linkrank job NAME DATA_DIR [OUT_DIR]``
    Run a named job over the Parquet tables in DATA_DIR and show its
    result, or write it as Parquet to OUT_DIR.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank")
    sub = parser.add_subparsers(dest="cmd", required=True)
    rank = sub.add_parser("rank", help="rank adjacency part files")
    rank.add_argument("input_dir")
    rank.add_argument("output_dir")
    job = sub.add_parser("job", help="run a named job over a folder of tables")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("out_dir", nargs="?")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    if args.cmd == "rank":
        from linkrank.plans.pipeline import rank_part_files

        result = rank_part_files(spark, args.input_dir, args.output_dir)
        print(f"N = {result.n}; outputs under {result.output}")
    else:
        from linkrank.jobs import JOBS

        df = JOBS[args.name](spark, args.data_dir)
        if args.out_dir:
            df.write.mode("errorifexists").parquet(args.out_dir)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
