"""Command line: run the streaming ingest or a backfill.

    python -m quayside ingest --table-name shipping.parcel_east_events \\
        --file-path '/landing/parcel_east/*/*/*/*.csv*' \\
        --error-dir /errors/parcel_east/ --checkpoint /checkpoints/parcel_east

``--once`` processes what has landed and stops instead of polling every five
minutes.  ``backfill`` loads everything already landed in one batch.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from quayside.operators.sink_checks import LOADED
from quayside.plans.classified import classify
from quayside.session import build_session
from quayside.plans.jobs import run_name
from quayside.sinks.table import append_table, record_schema
from quayside.sinks.text import pane_name, write_windowed_text
from quayside.sources.streams import scan_text_files, watch_text_files
from quayside.streaming.ingest import POLL_TRIGGER, start_ingest


def _args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=("ingest", "backfill"))
    parser.add_argument("--table-name", required=True, help="existing destination table")
    parser.add_argument("--file-path", required=True, help="glob of the landing files")
    parser.add_argument("--error-dir", required=True, help="folder for dead-letter files")
    parser.add_argument("--checkpoint", help="checkpoint folder of the stream (ingest)")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--poll", default=POLL_TRIGGER, help="interval between listings")
    parser.add_argument("--error-shards", type=int, default=1, help="files per error pane")
    parser.add_argument("--run-id", help="names the error files of a backfill; a retry passes it again")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = _args(argv)
    spark = build_session()
    if args.command == "ingest":
        if not args.checkpoint:
            raise SystemExit("--checkpoint is required for ingest")
        lines = watch_text_files(spark, args.file_path)
        query = start_ingest(lines, args.table_name, args.error_dir, args.checkpoint,
                             processing_time=None if args.once else args.poll, available_now=args.once,
                             error_shards=args.error_shards)
        query.awaitTermination()
    else:
        lines = scan_text_files(spark, args.file_path).withColumn("arrival", F.current_timestamp())
        classified = classify(lines, schema=record_schema(spark, args.table_name)).select("outcome", "typed", "error_line", "arrival").persist()
        try:
            append_table(classified.filter(F.col("outcome") == LOADED).select("typed.*"), args.table_name)
            errors = classified.filter(F.col("error_line").isNotNull()).select(
                F.col("error_line").alias("line"), "arrival", pane_name(F.lit(run_name("backfill", args.run_id)), F.lit(0)).alias("pane"))
            write_windowed_text(errors, args.error_dir, "arrival", ("pane",), shards=args.error_shards)
        finally:
            classified.unpersist()


if __name__ == "__main__":
    main()
