"""Command line: run one analysis over a folder of tables and write its result as parquet.

    python -m pollpulse --list
    python -m pollpulse approval_by_population --tables /data/tables --output /data/out/by_population

An analysis is any public function ``(spark, tables_dir, ...)`` of the ``pollpulse.plans``
modules whose other parameters have defaults. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pollpulse.plans import batch, classifier, compare, levels, office, polls, posts, reports, sentiment, storage, topics

MODULES = (polls, posts, sentiment, compare, reports, storage, classifier, batch, levels, office, topics)


def analyses() -> dict[str, object]:
    """Public ``(spark, tables_dir, ...)`` functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and optional_rest:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pollpulse", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?", help="name of the analysis to run")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    found = analyses()
    if args.list or not args.analysis:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return
    if args.analysis not in found or not args.tables or not args.output:
        parser.error("give a known analysis, --tables and --output")
    from pollpulse.session import build_session
    spark = build_session(f"pollpulse-{args.analysis}")
    found[args.analysis](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
