"""Run one job from the command line and show or store its result.

    python -m berth JOB BASE [--checkpoint-dir DIR] [--show N] [--output PATH]

JOB is the name of a job function in ``berth.plans`` or ``berth.streaming.jobs``
(for example ``test_accuracy``); BASE is the folder holding ``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["profiling", "preparation", "evaluation", "tracking", "ingest", "workspace", "modeling", "serving",
           "workflows", "monitoring"]


def find_job(name: str):
    candidates = [f"berth.plans.{m}" for m in MODULES] + ["berth.streaming.jobs"]
    for module_name in candidates:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m berth", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("base")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored tables and checkpoints, "
                                                 "used only when the session names none")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; by default the launcher's")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args()

    from berth.session import build_session, ensure_checkpoint_dir
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    result = find_job(args.job)(spark, args.base)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
