"""Run one job from the command line.

    spark-submit --py-files rowtide.zip rowtide/__main__.py current_state /data/cdc --out /data/out/state
    python -m rowtide table_activity /data/cdc --out /data/out/activity --format json
    python -m rowtide --list

The job reads its tables from the folder and its result is written to
``--out`` (which must not exist yet) in the chosen format.  Jobs that need
a webhook sender are run from code instead (``plans.alerting``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rowtide.plans import alerting, feed, streams, tables, upserts
from rowtide.session import build_session

MODULES = (feed, tables, upserts, alerting, streams)


def jobs() -> dict[str, object]:
    """Every job taking (spark, folder) with all other parameters optional."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if len(params) < 2 or [p.name for p in params[:2]] != ["spark", "folder"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="output folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder or not args.out:
        parser.error("give a listed job, the input folder and --out")
    spark = build_session(f"rowtide-{args.job}", args.master)
    result = available[args.job](spark, args.folder)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
