"""Run one job from the command line and print its rows.

    python -m shoplytics page_flow_conversion --data /path/to/tables \
        --params params.json --show 50

``--params`` is a JSON document with startDate, endDate and targetPageFlow
(jobs that take them).  All rows are printed unless ``--show`` names a
number; with ``--out`` they are written as Parquet to that folder, and
printed only if ``--show`` asks for it.  Each run stores its results under
a task id of its own unless the parameters name one.
"""

from __future__ import annotations

import argparse
import inspect

from shoplytics.plans import batch
from shoplytics.operators.categories import new_task_id
from shoplytics.session import build_session
from shoplytics.sinks.console import print_rows
from shoplytics.sources.params import load_params


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(batch, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == batch.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
            and "out" not in inspect.signature(fn).parameters}


def main(argv=None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="shoplytics")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding the shop's Parquet tables")
    parser.add_argument("--params", help="JSON job-parameter document or a path to one")
    parser.add_argument("--show", type=int, default=0, help="print this many rows only")
    parser.add_argument("--out", help="write the rows as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.job == "typed_user_actions" and args.out:
        rejects = batch.typed_user_actions_with_rejects(spark, args.data, args.out)
        print(f"typed actions written to {args.out}; rejects (invalid action_time): {rejects}")
        return
    fn = jobs[args.job]
    kwargs = {}
    if args.params and "params" in inspect.signature(fn).parameters:
        kwargs["params"] = args.params
    if "task_id" in inspect.signature(fn).parameters:
        kwargs["task_id"] = load_params(args.params).task_id or new_task_id()
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        print_rows(result, args.show or None)


if __name__ == "__main__":
    main()
