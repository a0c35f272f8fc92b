"""Run one job on a snapshot folder and write its result.

    python -m crmscope touch_timeline /data/export/2026-03-25 /data/out/timeline
    python -m crmscope --list

The output folder must not exist yet; the result is written there as Parquet
(or CSV with a header, ``--format csv``) by the executors. Before the job runs,
tables and columns that the export lacks are reported on standard error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crmscope.operators.quality import schema_contract
from crmscope.plans import jobs
from crmscope.session import build_session
from crmscope.sources.csv_export import write_csv
from crmscope.streaming import jobs as streams, overdue

STREAM_JOBS = {
    "touch_counts_stream": streams.touch_counts_stream_job,
    "field_change_stream": streams.field_change_stream_job,
    "email_sends_stream": streams.email_sends_stream_job,
    "contact_engagement_stream": streams.contact_engagement_stream_job,
    "overdue_callbacks_stream": overdue.overdue_callbacks_stream_job,
}


def available() -> dict:
    found = {name: getattr(jobs, name) for name in jobs.__all__}
    found.update(STREAM_JOBS)
    return found


def missing_columns(spark: SparkSession, snapshot: str) -> list[str]:
    """Expected columns that the export lacks, as table.column."""
    lacking = schema_contract(spark, snapshot).where("expected and not present").orderBy("table_name", "column_name")
    return [f"{r.table_name}.{r.column_name}" for r in lacking.collect()]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crmscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("snapshot", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if not (args.job and args.snapshot and args.output):
        parser.error("job, snapshot and output are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session()
    for column in missing_columns(spark, args.snapshot):
        print(f"missing in the export: {column}", file=sys.stderr)
    result = table[args.job](spark, args.snapshot)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
