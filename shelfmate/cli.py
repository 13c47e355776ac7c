"""Book recommendations from ratings, on Apache Spark."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from shelfmate.jobs.consolidate import consolidate
from shelfmate.jobs.ingest import BadRatingFiles, ingest_files, validate_files
from shelfmate.jobs.merge import CurrentRatings
from shelfmate.jobs.publish import ListPublisher
from shelfmate.jobs.purge import PurgeableStore
from shelfmate.jobs.rebuild import RebuildJob
from shelfmate.jobs.recommend import Options, run_item_based, run_user_based
from shelfmate.plans.catalogue import all_queries
from shelfmate.plans.inputs import load_ratings
from shelfmate.sources.filesystem import require_absent
from shelfmate.sources.lines import stream_lines
from shelfmate.sources.sinks import FORMATS, write_table
from shelfmate.sources.tables import read_table, stream_table
from shelfmate.streaming.book_means import BookMeans
from shelfmate.streaming.conversions import RequestConversions
from shelfmate.streaming.ingest import StreamingIngest
from shelfmate.streaming.item_cosine import StreamingItemCosine
from shelfmate.streaming.monitor import ErrorMonitor
from shelfmate.streaming.refresh import RecommendationRefresher
from shelfmate.streaming.serving import RequestServer
from shelfmate.streaming.sessions import RatingSessions
from shelfmate.streaming.trending import TrendingBooks

_FILES_HELP = "a rating file, or a folder or glob of them"
_TABLES_HELP = "the folder that holds the site's tables"

_PLAIN_STREAMS = {
    "book-means": BookMeans,
    "trending": TrendingBooks,
    "sessions": RatingSessions,
    "conversions": RequestConversions,
}
_MODEL_STREAMS = {
    "item-cosine": lambda spark, path, model: StreamingItemCosine(
        spark, path
    ).start_from(model.cells),
    "refresh": RecommendationRefresher,
    "serve": lambda spark, path, model: RequestServer(spark, path, model.cells),
    "monitor": ErrorMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code. Spark config comes from ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and args.name in _MODEL_STREAMS and args.model is None:
        parser.error(f"the {args.name} stream needs --model")
    try:
        args.run(args)
    except (FileExistsError, FileNotFoundError, BadRatingFiles) as exc:
        print(f"shelfmate: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        input_help: str,
        choices: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="name", help="%(choices)s"
            )
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="the folder to write to")
        return command

    for name, job in (("item-based", run_item_based), ("user-based", run_user_based)):
        command = add_command(
            name,
            _recommend,
            f"write {name} lists and their hold-out error",
            _FILES_HELP,
        )
        command.set_defaults(job=job)
        _add_options(command)

    add_command(
        "validate", _validate, "report on the lines of each rating file", _FILES_HELP
    )
    command = add_command(
        "ingest", _ingest, "load rating files into a cleaned table", _FILES_HELP
    )
    command.add_argument("--strict", action="store_true", help="fail on any bad line")
    add_command(
        "consolidate",
        _consolidate,
        "keep one trusted rating per account and work",
        _TABLES_HELP,
    )

    command = add_command(
        "rebuild", _rebuild, "publish lists of unrated books", "a cleaned rating table"
    )
    command.add_argument(
        "--build", type=int, required=True, help="rising number, such as 20250303"
    )
    add_command(
        "merge",
        _merge,
        "merge rating_feed into the stored current ratings",
        _TABLES_HELP,
    )
    add_command(
        "publish",
        _publish,
        "merge rating_feed and update the lists by their changes",
        _TABLES_HELP,
    )
    add_command(
        "purge",
        _purge,
        "erase the users who aren't in readers from the stored model",
        _TABLES_HELP,
    )

    watch_command = add_command(
        "watch", _watch, "load rating files as they land", "the folder where they land"
    )
    stream_command = add_command(
        "stream",
        _stream,
        "run a streaming job",
        "the folder in whose subfolders rating_feed and page_requests new files land",
        [*_PLAIN_STREAMS, *_MODEL_STREAMS],
    )
    stream_command.add_argument(
        "--model", help=f"output of rebuild, for {', '.join(_MODEL_STREAMS)}"
    )
    for command in (watch_command, stream_command):
        command.add_argument(
            "--interval", help="such as '5 minutes'; else catch up and stop"
        )

    add_command(
        "query", _query, "run a ready-made query", _TABLES_HELP, list(all_queries())
    )
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--pairs", choices=("all", "first"), help="co-ratings that count"
    )
    command.add_argument("--top", dest="n", type=int, help="entries per list")
    command.add_argument(
        "--exclude-seen", action="store_true", help="leave out rated books"
    )
    command.add_argument(
        "--min-ratings", type=int, help="ratings that a list's owner must have"
    )
    command.add_argument(
        "--no-error", dest="evaluate", action="store_false", help="lists only"
    )
    command.add_argument("--strict", action="store_true", help="fail on any bad line")
    command.add_argument(
        "--train-percent", type=int, help="share of the ratings to train on"
    )
    command.add_argument("--seed", type=int, help="seed of the split")
    command.add_argument(
        "--split", choices=("hash", "random"), help="by user and book, or by row"
    )
    command.add_argument(
        "--page-size", type=int, help="cut longer lists into several records"
    )
    command.add_argument(
        "--format", dest="file_format", choices=FORMATS, help="output format"
    )
    command.set_defaults(**{field.name: field.default for field in fields(Options)})


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.builder.appName(f"shelfmate {args.command}").getOrCreate()


def _recommend(args: argparse.Namespace) -> None:
    options = Options(
        **{field.name: getattr(args, field.name) for field in fields(Options)}
    )
    outputs = args.job(_get_spark_session(args), args.input, args.output, options)
    if outputs.error is not None:
        mae, n_matched = outputs.error.first()
        print(f"mean absolute error {mae:.6f} over {n_matched} held-out ratings")


def _validate(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    require_absent(spark, args.output)
    write_table(validate_files(spark, args.input), args.output, file_format="json")


def _ingest(args: argparse.Namespace) -> None:
    ingest_files(_get_spark_session(args), args.input, args.output, args.strict)


def _consolidate(args: argparse.Namespace) -> None:
    ledger = consolidate(_get_spark_session(args), args.input, args.output).ledger
    for outcome, count in sorted(ledger.groupBy("fate").count().collect()):
        print(f"{count} rows {outcome}")


def _rebuild(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    RebuildJob(spark, args.output).run(spark.read.parquet(args.input), args.build)


def _merge(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    table = CurrentRatings(spark, args.output)
    table.start_from(load_ratings(spark, args.input))
    table.merge(read_table(spark, args.input, "rating_feed"))


def _publish(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    publisher = ListPublisher(spark, args.output)
    publisher.start_from(load_ratings(spark, args.input))
    changes = publisher.update(read_table(spark, args.input, "rating_feed"))
    print(f"{changes.count()} list entries changed")


def _purge(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    store = PurgeableStore(spark, args.output)
    store.start_from(load_ratings(spark, args.input))
    changes = store.purge(read_table(spark, args.input, "readers"))
    print(f"{changes.count()} book pairs changed")
    for folder in store.obsolete_folders():
        print(f"still holds erased data and can be dropped: {folder}")


def _watch(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    StreamingIngest(spark, args.output).run(
        stream_lines(spark, args.input), args.interval
    )


def _stream(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    if args.name in _PLAIN_STREAMS:
        job = _PLAIN_STREAMS[args.name](spark, args.output)
    else:
        model = RebuildJob(spark, args.model).published_model()
        job = _MODEL_STREAMS[args.name](spark, args.output, model)
    streams = (
        stream_table(spark, f"{args.input}/{table}", table) for table in job.inputs
    )
    job.start(*streams, interval=args.interval).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    require_absent(spark, args.output)
    write_table(all_queries()[args.name](spark, args.input), args.output)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<34}{query.__doc__.splitlines()[0]}")
