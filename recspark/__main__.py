"""Run one job over a folder of input tables and write its result.

    python -m recspark JOB BASE OUT [--partitions N] [--list]
    spark-submit --py-files recspark.zip -m recspark top_voted_titles /data/in /data/out/top

JOB is the name of any ``(spark, base)`` job in ``recspark.plans``; the
result is written to OUT as Parquet (overwriting OUT).  To start from plain
text files, name them with --ratings, --movies or --text: they are first
stored in BASE as the tables that jobs read.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from recspark.plans import answers, approx, catalog, ratings, recommender, saved_model, tables, text, trained

MODULES = (ratings, catalog, answers, text, approx, saved_model, trained, tables, recommender)


def jobs() -> dict:
    """Every public function of the plan modules taking ``(spark, base)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    parser.add_argument("--ratings", help="text files of rating lines to store in BASE first")
    parser.add_argument("--movies", help="text files of catalogue lines to store in BASE first")
    parser.add_argument("--text", help="other text files to store in BASE first")
    parser.add_argument("--encoding", default="UTF-8", help="encoding of these text files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.base or not args.out:
        parser.error(f"need a known JOB, BASE and OUT (see --list); got {args.job!r}")
    from recspark.session import build_session
    from recspark.sources.tables import store_text_files

    spark = build_session(shuffle_partitions=args.partitions)
    store_text_files(spark, args.base, args.ratings, args.movies, args.text, args.encoding)
    registry[args.job](spark, args.base).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
