"""Run one job by name: ``python -m salesmart <job> <data_dir> [--show N] [--master local[8]]``."""

from __future__ import annotations

import argparse
import time

from .catalog import QUERIES
from .session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("data_dir", help="folder holding the raw extracts and change records")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master when not submitted to a cluster")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args()
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    start = time.perf_counter()
    df = QUERIES[args.job](spark, args.data_dir)
    df.show(args.show, truncate=False)
    print(f"{args.job}: {df.count()} rows in {time.perf_counter() - start:.1f} s")


if __name__ == "__main__":
    main()
