"""Command-line interface. Run `python -m laplake --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import laplake
from laplake.frames import queries as frame_queries
from laplake.frames.gold import DEFAULT_TRACK_M
from laplake.history import queries as history_queries
from laplake.laps import queries as lap_queries
from laplake.models import queries as model_queries
from laplake.models.features import select_examples, is_held_out
from laplake.models.linear import fit_linear
from laplake.packets import queries as packet_queries
from laplake.plans import history, migration, stored, telemetry
from laplake.plans import queries as plan_queries
from laplake.session import start_session
from laplake.sources.capture import stream_capture
from laplake.sources.lake import Lake
from laplake.streaming.bronze import BronzeIngest
from laplake.streaming.frames import LapTimeScoring, SilverStream
from laplake.streaming.rigs import PacketRate, RigActivity
from laplake.streaming.sessions import LapTargets, SessionState

QUERY_MODULES = (
    packet_queries,
    frame_queries,
    lap_queries,
    model_queries,
    history_queries,
    plan_queries,
)

STREAM_JOBS = {
    "bronze": BronzeIngest,
    "silver": SilverStream,
    "scoring": LapTimeScoring,
    "lap-targets": LapTargets,
    "session-state": SessionState,
    "packet-rate": PacketRate,
    "rig-activity": RigActivity,
}

STORED_VIEWS = {
    "laps": stored.lap_overview,
    "laps-per-session": stored.laps_per_session,
    "compact": stored.compact_features,
    "timeline": stored.timeline,
    "samples-per-second": stored.samples_per_second,
    "lap": stored.lap_slice,
}


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "stream" and (args.job == "scoring") != bool(args.model):
        parser.error("--model is required for the scoring job, and only for it")
    if args.command == "explore" and (args.view == "lap") == (args.lap is None):
        parser.error("--lap is required for the view lap, and only for it")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("laplake").setLevel(logging.INFO)
    args.run(start_session(args.master), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = telemetry.refresh(
        spark,
        args.capture,
        args.root,
        args.format,
        args.database,
        args.track_m,
        args.strict,
        locations=dict(args.location),
    )
    telemetry.reconcile(lake).orderBy("bronze_packets", ascending=False).show(
        truncate=False
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, *_get_lake_settings(args))
    history.refresh_history(lake, args.exports, not args.single_line).show(
        truncate=False
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = stored.open_lake(spark, *_get_lake_settings(args))
    lap_args = [] if args.lap is None else [args.lap]
    _write_or_show(STORED_VIEWS[args.view](lake, *lap_args, args.session), args.output)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    source_lake = stored.open_lake(spark, *_get_lake_settings(args))
    locations = {layer: getattr(args, layer) for layer in migration.LAYERS}
    target_lake = migration.migrate(source_lake, locations, args.to_format)
    migration.compare_lakes(source_lake, target_lake).groupBy("layer").sum().show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    gold_df = Lake(spark, *_get_lake_settings(args)).attach(telemetry.GOLD)
    fit_linear(select_examples(gold_df).where(~is_held_out())).save(spark, args.model)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    model_args = filter(None, [args.model])
    job = STREAM_JOBS[args.job](spark, args.root, *model_args, fmt=args.format)
    capture_df = stream_capture(
        spark, args.capture, files_per_batch=args.files_per_batch, strict=args.strict
    )
    if args.every:
        job.start(capture_df, args.every).awaitTermination()
    else:
        job.catch_up(capture_df)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_lake_settings(args: argparse.Namespace) -> tuple:
    return args.root, args.format, args.database, dict(args.location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("laplake", description=laplake.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one set by spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("root", help="the lake's root folder")
    lake_parser.add_argument(
        "--format", default="parquet", help="storage format of the tables"
    )
    lake_parser.add_argument(
        "--database", help="database of the tables; by default named after the root"
    )
    lake_parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("LAYER", "FOLDER"),
        help="keep bronze, silver or gold outside the root",
    )

    refresh_parser = add_command(
        "refresh", _refresh, "build bronze, silver and gold from a capture", lake_parser
    )
    refresh_parser.add_argument("capture", help="folder or glob of JSON-lines files")
    refresh_parser.add_argument(
        "--track-m", type=float, default=DEFAULT_TRACK_M, help="track length"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad packet"
    )

    history_parser = add_command(
        "history", _history, "build the history tables and their reports", lake_parser
    )
    history_parser.add_argument(
        "exports", help="folder with one <table>.csv per history table"
    )
    history_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no value has a line break, so split large files",
    )

    explore_parser = add_command(
        "explore", _explore, "look at a stored lake without rebuilding it", lake_parser
    )
    explore_parser.add_argument("view", choices=STORED_VIEWS)
    explore_parser.add_argument("--session", help="only this session")
    explore_parser.add_argument(
        "--lap", type=int, help="the lap number for the view lap"
    )
    explore_parser.add_argument("--output", help="new folder to write the result to")

    migrate_parser = add_command(
        "migrate", _migrate, "copy a lake to a location per layer", lake_parser
    )
    for layer in migration.LAYERS:
        migrate_parser.add_argument(layer, help=f"new location of {layer}")
    migrate_parser.add_argument(
        "--to-format", default="parquet", help="storage format of the copy"
    )

    train_parser = add_command(
        "train",
        _train,
        "fit the linear lap-time model on a lake's gold table",
        lake_parser,
    )
    train_parser.add_argument("model", help="file to store the model in")

    stream_parser = add_command(
        "stream", _stream, "run a streaming job over arriving capture files"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("root", help="folder for the job's table and checkpoint")
    stream_parser.add_argument(
        "capture", help="folder in which JSON-lines files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with this trigger interval"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    stream_parser.add_argument(
        "--format", default="parquet", help="storage format of the tables"
    )
    stream_parser.add_argument(
        "--strict", action="store_true", help="fail on a line that isn't JSON"
    )
    stream_parser.add_argument("--model", help="stored model for the scoring job")

    query_parser = add_command(
        "query", _query, "run a ready-made query over a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )

    add_command("list", None, "list the ready-made queries")
    return parser
