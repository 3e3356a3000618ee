"""Run one named job from the command line and show or save its result.

    python -m tourlake popular_tours /data/agency --show 20
    python -m tourlake ingest_tourists /data/agency --out /data/out/tourists.parquet
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tourlake.plans import documents, exports, facets, graph, monitoring, popularity, text, vectors
from tourlake.streaming import jobs as streams

JOB_MODULES = (documents, exports, facets, graph, monitoring, popularity, text, vectors, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``name(spark, tables_dir)`` of the plan and streaming modules."""
    found = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                code = getattr(value, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = value
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tourlake", description="Run a tourlake job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tourlake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
