"""Command line: run the whole ranking job.

    python -m linkrank --dumps <folder of dump files> --out <folder>
    python -m linkrank --records <parquet of page records> --out <folder>

Options: --damping 0.85 --iterations 8 --report-at 1,8 --factor 5. Rerunning with
the same --out resumes after the last completed iteration.
"""

from __future__ import annotations

import argparse

from linkrank.session import build_session
from linkrank.plans.pipeline import run_from_records
from linkrank.sources.records import frame_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--dumps", help="folder of XML dump files (plain or compressed)")
    source.add_argument("--records", help="parquet table of framed page records (an xml column)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--damping", type=float, default=0.85)
    parser.add_argument("--iterations", type=int, default=8)
    parser.add_argument("--report-at", default="1,8", help="comma-separated iterations to report")
    parser.add_argument("--factor", type=float, default=5.0, help="report ranks >= factor / N")
    parser.add_argument("--show", type=int, default=20, help="report rows to print")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.dumps:
        records = frame_files(spark, args.dumps).withColumnRenamed("start", "byte_offset")
    else:
        records = spark.read.parquet(args.records)
    at = tuple(int(k) for k in args.report_at.split(","))
    reported = run_from_records(records, args.out, damping=args.damping, iterations=args.iterations,
                                at=at, factor=args.factor)
    reported.orderBy("iteration", "position").show(args.show, truncate=False)


if __name__ == "__main__":
    main()
