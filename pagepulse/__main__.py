"""Run one job from the command line:

    python -m pagepulse hourly_activity /data/pages --output /data/out/hourly
    spark-submit --py-files pagepulse.zip pagepulse/__main__.py hourly_activity /data/pages --output ...

The job's result is written as Parquet to ``--output`` (replacing it), or its
first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from pagepulse.plans import batch, ingest, jobs, service, streams, tables
from pagepulse.session import build_session

_INPUTS = {"page_creations", "page_history", "topic_records", "feed_frames", "api_requests"}


def available_jobs() -> dict:
    """Job name to function; a job that writes its table wins over its transform."""
    found = {}
    for module in (jobs, streams, batch, ingest, service, tables):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_") or name in _INPUTS:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="pagepulse", description="Run a page-event analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = build_session()
    result = known[args.job](spark, args.base)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
