"""Run one job from the command line.

    python -m quarry.cli catalogue.titles_by_words /data/tables --param query="silent harbor"
    python -m quarry.cli movies.top_tags_of_title /data/tables --output /data/out/top_tags

``JOB`` is ``<plan module>.<function>`` under ``quarry.plans`` (or
``streaming.feeds.<function>``). Parameters are passed as ``name=value``;
values that read as integers or decimals are passed as numbers. Without
``--output`` the first rows are shown; with it the result is written as
Parquet.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def resolve(job: str):
    """The job function named ``module.function``."""
    module, _, name = job.rpartition(".")
    package = "quarry." + module if module.startswith("streaming") else "quarry.plans." + module
    fn = getattr(importlib.import_module(package), name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job.")
    parser.add_argument("job", help="module.function, e.g. catalogue.titles_by_words")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    from quarry.session import tuned_builder

    spark = tuned_builder("quarry-cli").getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = resolve(args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
