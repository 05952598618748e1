"""Command line: ``python -m encore <command> ...``.

Commands:

* ``report``   -- the batch analysis: six result folders of headered CSV.
* ``charts``   -- the four chart-data tables, rebuilding loyalty from saved favourites.
* ``clean``    -- split the log into valid plays and a quarantine table.
* ``generate`` -- write a synthetic play log and catalog as headered CSV.
* ``stream``   -- keep one analysis current from plays landing as Parquet files.

Inputs are Parquet by default (``--format csv`` reads headered CSV).  The
session comes from ``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from encore.params import AnalysisParams
from encore.plans import analysis_report, chart_data_report, clean_listens
from encore import streaming as st
from encore.sources import read_saved_parts, read_table, schemas, write_csv
from encore.sources.synthetic import generate_plays, generate_songs


# Streaming jobs by command-line name.
STREAM_JOBS = {
    "ingest": st.start_clean_listens,
    "taste": st.start_genre_taste,
    "night-counts": st.start_night_play_counts,
    "night-profile": st.start_user_night_profile,
    "alerts": st.start_night_owl_alerts,
    "song-stats": st.start_song_stats,
    "hourly-windows": st.start_hourly_window_counts,
    "hourly-histogram": st.start_hourly_histogram,
    "report": st.start_incremental_report,
}
NEEDS_CATALOG = {"taste", "report"}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="write the six analysis result folders")
    report.add_argument("--listens", required=True)
    report.add_argument("--tracks", required=True)
    report.add_argument("--out", required=True)

    charts = sub.add_parser("charts", help="write the four chart-data tables")
    charts.add_argument("--listens", required=True)
    charts.add_argument(
        "--favorites", required=True, help="saved favourites, any column naming: Parquet, or a folder of CSV parts"
    )
    charts.add_argument("--loyalty", help="saved loyalty scores to use instead of rebuilding them (CSV parts)")
    charts.add_argument("--out", required=True)

    clean = sub.add_parser("clean", help="split the log into valid plays and quarantine")
    clean.add_argument("--listens", required=True)
    clean.add_argument("--out", required=True)

    for command in (report, charts, clean):
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        command.add_argument("--night-start", type=int, default=0)
        command.add_argument("--night-end", type=int, default=4)
        command.add_argument("--night-count-min", type=int, default=10)
        command.add_argument("--night-share-min", type=float, default=0.20)
        command.add_argument("--loyalty-min", type=float, default=0.8)

    stream = sub.add_parser("stream", help="keep an analysis current from plays landing as files")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--landing", required=True, help="folder where plays arrive as Parquet files")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--tracks", help="catalog (Parquet), for taste and report")
    stream.add_argument("--catalog-table", help="bucketed catalog table to create or reuse")
    stream.add_argument("--files-per-batch", type=int, default=10)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--every", default="1 minute", help="trigger interval when running continuously")

    generate = sub.add_parser("generate", help="write a synthetic log and catalog")
    generate.add_argument("--out", required=True)
    generate.add_argument("--plays", type=int, default=5000)
    generate.add_argument("--users", type=int, default=100)
    generate.add_argument("--songs", type=int, default=50)
    generate.add_argument("--seed", type=int, default=0)
    return parser


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    plays = st.read_play_stream(spark, args.landing, args.files_per_batch)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    start = STREAM_JOBS[args.job]
    if args.job in NEEDS_CATALOG:
        if not args.tracks:
            raise SystemExit(f"stream {args.job} needs --tracks")
        tracks = read_table(spark, args.tracks, schemas.TRACKS)
        query = start(plays, tracks, args.out, args.checkpoint, trigger, catalog_table=args.catalog_table)
    else:
        query = start(plays, args.out, args.checkpoint, trigger)
    query.awaitTermination()
    return 0 if query.exception() is None else 1


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"encore-{args.command}").getOrCreate()
    if args.command == "stream":
        return _stream(spark, args)
    if args.command == "generate":
        write_csv(generate_plays(spark, args.plays, args.users, args.songs, seed=args.seed), f"{args.out}/listening_logs")
        write_csv(generate_songs(spark, args.songs, seed=args.seed), f"{args.out}/songs_metadata")
        return 0
    params = AnalysisParams(
        night_start=args.night_start,
        night_end=args.night_end,
        night_count_min=args.night_count_min,
        night_share_min=args.night_share_min,
        loyalty_min=args.loyalty_min,
    )
    if args.command == "report":
        result = analysis_report(spark, args.listens, args.tracks, args.out, params, args.format)
    elif args.command == "charts":
        if args.format == "csv":
            favorites = read_saved_parts(spark, args.favorites)
        else:
            favorites = spark.read.parquet(args.favorites)
        loyalty = read_saved_parts(spark, args.loyalty) if args.loyalty else None
        result = chart_data_report(spark, args.listens, favorites, args.out, params, args.format, loyalty)
    else:
        result = clean_listens(spark, args.listens, args.out, params, args.format)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
