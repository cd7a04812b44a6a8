"""Run one job from the command line.

    python -m rarefind exploration.table_profile /data/fraud --show 40
    python -m rarefind training.train_models /data/fraud --checkpoint-dir /shared/ckpt
    python -m rarefind score_evaluation.leaderboard /data/fraud --output /shared/reports/leaderboard

A job is ``<module>.<function>`` of :mod:`rarefind.plans`, or ``streaming.requests.<function>``.
Without ``--output`` the first rows are printed; with it the whole result is written
as Parquet to that new folder.
"""

from __future__ import annotations

import argparse
import importlib

from rarefind.session import local_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    package = "rarefind" if module.startswith("streaming.") else "rarefind.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), func)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rarefind", description="Run one rarefind job.")
    parser.add_argument("job", help="module.function, for example exploration.table_profile")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored state (when the cluster sets none)")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no master is configured")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores, checkpoint_dir=args.checkpoint_dir)
    result = resolve(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
