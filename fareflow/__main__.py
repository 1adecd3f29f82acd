"""Run one job over a data folder from the command line.

    python -m fareflow list
    python -m fareflow <job> --data DIR [--out DIR] [--show N]

``<job>`` is the name of any ``*_job`` function in ``fareflow.plans`` (without the
suffix). With ``--out`` the result is written there as Parquet (the folder must not exist yet);
otherwise the first rows are shown. A job that returns quality checks ends with status 1 if one
failed, after its report has been written or shown.
"""

import argparse
import importlib
import inspect
import pkgutil
import sys

import fareflow.plans
from fareflow.operators.quality import QualityCheckFailed, raise_on_failures

CHECKED_JOBS = {"quality_report", "daily_run"}


def available_jobs() -> dict:
    """Every ``*_job(spark, data_dir)`` function of the plans modules, by job name."""
    jobs = {}
    for info in pkgutil.iter_modules(fareflow.plans.__path__):
        module = importlib.import_module(f"fareflow.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[:-len("_job")]] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            fn = jobs[name]
            twin = getattr(sys.modules[fn.__module__], name, None)
            doc = (inspect.getdoc(fn) or inspect.getdoc(twin) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.data:
        parser.error("give a job from 'list' and --data")
    from fareflow.session import build_session
    spark = build_session()
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job in CHECKED_JOBS:
        try:
            raise_on_failures(spark.read.parquet(args.out) if args.out else result)
        except QualityCheckFailed as failed:
            print(failed, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
