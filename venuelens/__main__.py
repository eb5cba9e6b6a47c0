"""Command line: build the stored tables, run a named query, or keep the tables current from a stream.

    python -m venuelens build  --inputs /data/restaurants
    python -m venuelens query  --inputs /data/restaurants correlation_report --out /reports/corr
    python -m venuelens stream --inputs /data/restaurants --reviews /incoming/reviews --state /state/reviews

``--inputs`` holds the six tables as ``<table>.parquet``. Session settings are
sized from the input volume (see ``venuelens.session``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from venuelens.plans import exports, modeling, queries
from venuelens.session import apply_conf, recommended_conf
from venuelens.sources.readers import SourcePaths
from venuelens.sources.storage import input_sizes
from venuelens.streaming.streams import review_stream


def query_functions() -> dict:
    """Every named query of the library, by name."""
    found = {}
    for module in (queries, exports, modeling):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def _input_bytes(spark: SparkSession, paths: SourcePaths) -> int:
    """Bytes of the two inputs that grow with the data: businesses and reviews."""
    return sum(max(size, 0) for _, size, _, _ in input_sizes(spark, paths.businesses, paths.reviews))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="venuelens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "query", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--inputs", required=True, help="folder holding <table>.parquet inputs")
    sub.choices["query"].add_argument("name", help="query to run")
    sub.choices["query"].add_argument("--out", help="write the result here as Parquet instead of printing it")
    sub.choices["stream"].add_argument("--reviews", required=True, help="folder new review files arrive in")
    sub.choices["stream"].add_argument("--state", required=True, help="shared folder for the stream's state and tables")
    sub.choices["stream"].add_argument("--every", default="1 minute", help="micro-batch interval, e.g. '5 minutes'")
    sub.choices["stream"].add_argument("--max-files", type=int, default=None, help="most new files per micro-batch")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"venuelens-{args.command}").getOrCreate()
    paths = SourcePaths.under(args.inputs)
    apply_conf(spark, recommended_conf(_input_bytes(spark, paths), spark.sparkContext.defaultParallelism))

    if args.command == "build":
        exports.build_all_tables(spark, args.inputs).show(truncate=False)
    elif args.command == "query":
        functions = query_functions()
        if args.name not in functions:
            print(f"unknown query {args.name}; known: {', '.join(sorted(functions))}", file=sys.stderr)
            return 2
        result = functions[args.name](spark, args.inputs)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(50, truncate=False)
    else:
        query, _ = review_stream(
            spark,
            args.reviews,
            args.state,
            paths=paths,
            outputs=("summary", "fact", "area"),
            max_files_per_trigger=args.max_files,
            available_now=False,
            trigger_interval=args.every,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
