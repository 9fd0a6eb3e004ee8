"""Command line for the daily jobs and reports, for ``spark-submit`` or ``python -m tapline``.

    python -m tapline extract --url https://listing.example/breweries --out hdfs:///extraction
    python -m tapline daily --date 2026-03-31 --pages hdfs:///landed \\
        --silver hdfs:///silver --gold-table gold_breweries --gold-location hdfs:///gold
    python -m tapline backfill --tables hdfs:///tables --gold-table gold_breweries --gold-location hdfs:///gold
    python -m tapline report agg_by_type --tables hdfs:///tables --out hdfs:///reports/agg_by_type
    python -m tapline gold-report quality_score --gold-table gold_breweries --date 2026-03-31
    python -m tapline stream ledger --source hdfs:///reports --out hdfs:///tables \\
        --checkpoint hdfs:///checkpoints/ledger --lateness "10 minutes"

``stream ledger`` keeps ``page_events.parquet`` and ``completions.parquet`` beside the
folder's ``extraction_runs.parquet``, where the ledger reports read them.

The session comes from ``spark-submit`` settings; jobs that write need
``spark.checkpoint.dir`` or ``spark.tapline.store`` on shared storage.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tapline.functions import parse_strict_date
from tapline.operators import measures, reports
from tapline.plans import catalog, changes, extract, landing, ledger, loads, quality, views
from tapline.sources import landed, listing, stores, tables
from tapline.streaming import landing as landing_stream
from tapline.streaming import ledger as ledger_stream

REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (views, ["agg_by_type", "agg_by_state", "agg_by_country", "agg_by_city", "agg_by_type_per_day",
                 "agg_by_state_and_type", "daily_coverage", "approx_agg_by_state",
                 "approx_unique_breweries_per_day"]),
        (quality, ["load_check", "snapshot_stats", "null_profile", "quality_score", "quality_warning",
                   "type_distribution", "top_states", "processing_history", "daily_quality_report",
                   "top_states_each_day", "table_row_count", "load_audit_by_day", "null_id_report",
                   "repeated_ids_by_day", "late_landings", "conflicting_duplicates", "state_mismatch_report",
                   "coordinate_anomalies", "type_variants"]),
        (ledger, ["current_run_events", "page_status", "run_progress", "first_completion", "missing_pages",
                  "page_failure_summary", "run_duration", "orphan_page_events", "page_plan"]),
        (landing, ["bronze_records", "bronze_manifest", "bronze_schema_drift", "duplicate_page_files",
                   "stale_page_files"]),
        (changes, ["new_breweries_by_day", "dropped_breweries_by_day", "type_changes", "daily_change_summary",
                   "snapshot_diff", "brewery_presence", "contact_clusters"]),
    ]
    for name in names
}


# Reports that run directly on gold rows (standard column names).
SINGLE_DATE = ["load_check", "snapshot_stats", "null_profile", "quality_score", "quality_warning",
               "type_distribution", "top_states", "processing_history"]
GOLD_REPORTS = SINGLE_DATE + ["agg_by_type", "agg_by_state", "daily_quality_report", "daily_coverage",
                              "top_states_each_day", "table_row_count"]


SHOWN = 50  # rows of a report that are printed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tapline")
    sub = p.add_subparsers(dest="command", required=True)
    e = sub.add_parser("extract", help="fetch all pages of a day from the listing service")
    e.add_argument("--url", required=True)
    e.add_argument("--out", required=True, help="folder for runs, page_reports and landed pages of all days")
    e.add_argument("--date", help="yyyy-MM-dd of the run; default today in UTC")
    e.add_argument("--parallelism", type=int, help="pages fetched at once")
    e.add_argument("--retries", type=int, default=1, help="how often failed pages are fetched again")
    d = sub.add_parser("daily", help="landed pages of one date -> silver day -> gold partition")
    d.add_argument("--date", required=True)
    source = d.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages", help="folder of DATE/page_N.json files")
    source.add_argument("--extraction", help="the extract command's folder; reads the day's last complete run")
    d.add_argument("--silver", required=True)
    d.add_argument("--gold-table", required=True)
    d.add_argument("--gold-location", required=True)
    d.add_argument("--quarantine")
    b = sub.add_parser("backfill", help="rebuild the gold table from brewery_snapshots")
    b.add_argument("--tables", required=True)
    b.add_argument("--gold-table", required=True)
    b.add_argument("--gold-location", required=True)
    r = sub.add_parser("report", help="run one report over a tables folder")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", help="write Parquet here instead of printing")
    st_ = sub.add_parser("stream", help="run a stream until stopped (or once over what has arrived)")
    st_.add_argument("kind", choices=["ledger", "landing"])
    st_.add_argument("--source", required=True, help="folder where report or page-row Parquet files arrive")
    st_.add_argument("--out", required=True, help="ledger: the folder holding extraction_runs.parquet")
    st_.add_argument("--checkpoint", required=True, help="fixed checkpoint folder on shared storage")
    st_.add_argument("--lateness", default="10 minutes", help="ledger: how long late reports are waited for")
    st_.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    g = sub.add_parser("gold-report", help="run one report over the gold table instead of raw snapshots")
    g.add_argument("name", choices=sorted(GOLD_REPORTS))
    g.add_argument("--gold-table", required=True)
    g.add_argument("--date", help="yyyy-MM-dd for single-date reports; default the latest date")
    g.add_argument("--out", help="write Parquet here instead of printing")
    return p


def _gold_report(spark: SparkSession, name: str, table: str, date: str | None):
    """Run a report on the gold table: no deduplication, and date filters prune partitions."""
    gold = stores.read_gold(spark, table)
    if name in SINGLE_DATE:
        d = parse_strict_date(date) if date else spark.sql(f"SELECT max(source_date) FROM {table}").first()[0]
        return getattr(reports, name)(gold, d)
    if name in ("agg_by_type", "agg_by_state"):
        return getattr(measures, name)(gold)
    return getattr(reports, name)(gold)


def _run_stream(spark: SparkSession, args) -> None:
    """Start one of the streams with a fixed checkpoint, so a restart resumes it."""
    once = args.once
    if args.kind == "landing":
        pages = landing_stream.page_stream(spark, args.source)
        q = landing_stream.start(spark, pages, args.out, args.checkpoint, once=once)
    else:
        log, out = tables.table_path(args.out, "page_events"), tables.table_path(args.out, "completions")

        def settle() -> None:  # with the runs known by now
            ledger_stream.settle(spark, log, tables.extraction_runs(spark, args.out), out, args.lateness)

        q = ledger_stream.follow(ledger_stream.event_stream(spark, args.source), log, args.checkpoint, settle, once=once)
    q.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"tapline-{args.command}").getOrCreate()
    if args.command == "extract":
        day = parse_strict_date(args.date or _dt.datetime.now(_dt.timezone.utc).date())
        extract.extract_day(spark, listing.HttpListingFetcher(args.url), args.out, day, args.parallelism, args.retries)
        done = extract.extraction_summary(spark, args.out).where(F.col("run_date") == F.lit(day)).first()
        print(json.dumps(done.asDict(), default=str))
        return 0 if done.is_complete else 1
    elif args.command == "daily":
        day = parse_strict_date(args.date)
        catalog.declare_gold(spark, args.gold_table, args.gold_location)
        silver, gold = loads.daily_snapshot(
            spark, extract.current_pages(spark, args.extraction, [day]) if args.extraction else landed.read_day_files(spark, args.pages, day),
            args.silver, args.gold_table, day, quarantine_root=args.quarantine,
        )
        print(json.dumps({"date": args.date, "rows_loaded": silver.rows_loaded, "rows_kept": silver.rows_kept,
                          "duplicates_removed": silver.duplicates_removed, "invalid_files": silver.invalid_files,
                          "gold_rows": gold.rows_kept, "null_ids": gold.null_ids}))
    elif args.command == "backfill":
        catalog.declare_gold(spark, args.gold_table, args.gold_location)
        rep = loads.backfill_gold(spark, tables.snapshots(spark, args.tables), args.gold_table)
        print(json.dumps({"gold_rows": rep.rows_kept, "null_ids": rep.null_ids}))
    elif args.command == "stream":
        _run_stream(spark, args)
    else:
        if args.command == "gold-report":
            df = _gold_report(spark, args.name, args.gold_table, args.date)
        else:
            df = REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            rows = df.count()
            df.show(SHOWN, truncate=False)
            if rows > SHOWN:
                print(f"{SHOWN} of {rows} rows; --out writes them all")
    return 0


if __name__ == "__main__":
    sys.exit(main())
