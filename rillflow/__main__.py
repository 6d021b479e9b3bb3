"""Run one job by name: ``python -m rillflow JOB DATA_DIR [--out PATH] [--show N]``.

``DATA_DIR`` holds the tables as ``<table>.parquet``. Without ``--out`` the first rows
are printed; with it the result is written as parquet.
"""

from __future__ import annotations

import argparse

from rillflow.plans.catalog import JOBS
from rillflow.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="rillflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(f"rillflow-{args.job}", args.master)
    df = JOBS[args.job].run(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
