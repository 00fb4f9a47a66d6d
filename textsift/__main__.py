"""Command line: run one job over a folder of tables.

    python -m textsift spam_classifier_report /data/sms --seed 42
    python -m textsift batch_score_inbound /data/sms --arg model_id=sms-lr-2026-06
    python -m textsift corpus_ingest /data/sms --out /shared/corpus --format parquet

Without ``--out`` the result is printed; with it, the result is written there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ["cars", "ranges", "corpus", "filters", "inbound", "features", "training", "streams"]


def jobs() -> dict:
    """Every public job in textsift.plans that takes (spark, root), by name."""
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"textsift.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "'DataFrame'") or getattr(
                sig.return_annotation, "__name__", ""
            ) == "DataFrame"
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "root"] and returns_frame and not name.startswith("_"):
                found.setdefault(name, fn)
    return found


def main(argv=None) -> None:
    """Parse the command line, run the job and print or write its result."""
    registry = jobs()
    parser = argparse.ArgumentParser(prog="textsift", description="Run a textsift job over a folder of tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--seed", type=int, help="seed for jobs that learn")
    parser.add_argument("--arg", action="append", default=[], help="extra job parameter as name=value")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.seed is not None and "seed" in params:
        kwargs["seed"] = args.seed
    for item in args.arg:
        key, _, value = item.partition("=")
        default = params[key].default if key in params else None
        kwargs[key] = type(default)(value) if isinstance(default, (int, float)) and not isinstance(default, bool) else value

    spark = SparkSession.builder.appName(f"textsift-{args.job}").getOrCreate()
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
