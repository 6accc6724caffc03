"""Command-line entry for the whole jobs, for use with spark-submit.

    spark-submit --py-files linewise.zip linewise/__main__.py log-report IN OUT
    python -m linewise sales-report IN OUT
    python -m linewise log-text-report LOG_FOLDER OUT
    python -m linewise strict-sales-report SALES_FOLDER OUT
    python -m linewise word-count   TEXT_FOLDER OUT
    python -m linewise passing-marks IN OUT
    python -m linewise query NAME TABLES_DIR OUT

``query`` runs one of the table queries of ``linewise.jobs`` by its function
name (for example ``top_ips`` or ``sales_by_city``) over a folder of raw
tables and writes the result as Parquet.  The session comes from the
environment (master, checkpoint folder and the rest are spark-submit's
business).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from linewise.jobs import marks, sales, weblog, words
from linewise.sources import sinks

JOBS = {
    "log-report": weblog.run_log_report,
    "log-text-report": weblog.run_text_report,
    "ingest-logs": weblog.ingest_access_log,
    "quarantine-logs": weblog.quarantine_access_log,
    "sales-report": sales.run_city_report,
    "strict-sales-report": sales.run_strict_report,
    "ingest-sales": sales.ingest_sales,
    "export-city-totals": sales.export_city_totals,
    "word-count": words.run_word_count,
    "passing-marks": marks.run_passing_report,
    "term-results": marks.run_term_results,
}


def _table_queries() -> dict:
    found = {}
    for module in (weblog, sales, words, marks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linewise", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        p = sub.add_parser(name, help=(job.__doc__ or "").strip().split("\n")[0])
        p.add_argument("input")
        p.add_argument("output")
    q = sub.add_parser("query", help="run a table query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"linewise {args.command}").getOrCreate()
    if args.command == "query":
        queries = _table_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; known: {', '.join(sorted(queries))}")
        sinks.write_table(queries[args.name](spark, args.tables_dir), args.output)
    else:
        result = JOBS[args.command](spark, args.input, args.output)
        if result is not None:
            result.unpersist()
    return 0


if __name__ == "__main__":
    sys.exit(main())
