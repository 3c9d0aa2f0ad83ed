"""Run one job from the command line.

    python -m cataloglab JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name from ``cataloglab.plans`` (for example
top_movies_with_most_episodes, listing_to_tables or model_training_run);
DATA_DIR is the folder holding the catalog's tables. The result is shown,
or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import sys

from cataloglab.plans import (catalog, cleaning, end_to_end, exports, features, ingest, listing, model,
                              model_versions, profiling, quality, reports, suites)
from cataloglab.session import build_session, ship_package

MODULES = (catalog, reports, quality, cleaning, features, listing, ingest, suites, profiling, model,
           model_versions, exports, end_to_end)


def find_job(name: str):
    """The job function of that name, taking (spark, data_dir)."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cataloglab", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"cataloglab {args.job}")
    ship_package(spark)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
