"""Command-line interface with one subcommand per job. All jobs operate on a workspace folder."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dateline.functions.places import MapView
from dateline.jobs import articles, end_to_end, ingest, training
from dateline.models.features import NUM_BUCKETS, TextFeatures
from dateline.models.naive_bayes import SMOOTHING
from dateline.models.scoring import Classifier
from dateline.models.store import ModelNotFoundError
from dateline.operators.corpus import combine_training_corpora
from dateline.plans.catalogue import all_queries
from dateline.session import build_session
from dateline.sources import corpora, http
from dateline.sources.folders import FILES_PER_TRIGGER
from dateline.sources.landing import stream_landing_folder
from dateline.sources.search_index import SearchIndex, index_mapping
from dateline.sources.staging import StagedFiles, StagingFolder
from dateline.sources.tables import Tables
from dateline.sources.topics import MESSAGES_PER_TRIGGER, KafkaTopic, Topic
from dateline.sources.web import LiveWeb, RecordedWeb, Web
from dateline.sources.workspace import Workspace
from dateline.streaming import feed, serving, summaries
from dateline.streaming.runner import FLUSH_INTERVAL, POLL_INTERVAL, await_all_queries

Arguments = argparse.Namespace

_OPTIONS = {
    "--labelled": {"help": "the labelled corpus: JSON Lines or a .parquet table"},
    "--war": {"help": "the one-topic corpus: CSV with a header or a .parquet table"},
    "--deliveries": {"help": "a folder of further .json and .csv corpus files"},
    "--stop-words": {
        "help": "one word per line or a .parquet table (default: English)"
    },
    "--vocabulary": {
        "action": "store_true",
        "help": "keep the terms instead of hashing them",
    },
    "--smoothing": {"type": float, "default": SMOOTHING},
    "--manifest": {"help": "the URL or the path of the feed's master list"},
    "--last-update": {"help": "the URL of the feed's last-update file"},
    "--recorded": {"help": "a folder of input tables to use instead of the web"},
    "--period": {
        "help": "text that the export URLs contain, such as 202307 (default: today)"
    },
    "--landing": {"help": "the folder into which export files are dropped"},
    "--staging": {"help": "a staging folder to follow instead of the workspace's own"},
    "--kafka": {"help": "Kafka servers to use instead of the workspace's topic folder"},
    "--keep-repeats": {
        "action": "store_true",
        "help": "append all messages instead of merging",
    },
    "--summary": {"choices": ["hourly", "delays", "leaders"]},
    "--once": {"action": "store_true", "help": "stop when the waiting input is done"},
    "--files-per-trigger": {
        "type": int,
        "default": FILES_PER_TRIGGER,
        "help": "others wait",
    },
    "--messages-per-trigger": {
        "type": int,
        "default": MESSAGES_PER_TRIGGER,
        "help": "for Kafka",
    },
    "--archives-per-commit": {
        "type": int,
        "help": f"by default {ingest.ARCHIVES_PER_COMMIT}, or more for a long recorded feed",
    },
    "--save": {"help": "a new folder for the whole result as Parquet"},
    "--nodes": {"help": "Elasticsearch nodes"},
    "--index": {"help": "the Elasticsearch index"},
}

# Parsers for query parameter values. Parameters not listed here are numeric.
_PARAMETER_PARSERS = {
    "period": str,
    "category": str,
    "model_dir": str,
    "output_dir": str,
    "words": lambda text: text.split(","),
    "view": lambda text: MapView(*map(float, text.split(","))),
    "start": datetime.fromisoformat,
    "end": datetime.fromisoformat,
    "bucket": lambda seconds: timedelta(seconds=int(seconds)),
    "first_day": date.fromisoformat,
    "last_day": date.fromisoformat,
}


def train(out: Workspace, args: Arguments) -> None:
    """Train the topic model, save it, and report its classes and held-out accuracy."""
    training_df = _load_training_set(out, args)
    features = _build_text_features(out, args)
    training.train_and_evaluate(training_df, features, out.model_dir, args.smoothing)


def retrain(out: Workspace, args: Arguments) -> None:
    """Retrain on the corpora plus newly delivered files, and replace the saved model."""
    deliveries = corpora.read_delivered_files(out.spark, args.deliveries)
    quarantine = out.quarantine("corpus_lines")
    predictions = training.retrain(
        _load_training_set(out, args), deliveries, out.model_dir, quarantine
    )
    predictions.selectExpr(
        "avg(int(predicted_before = category)) AS accuracy_before",
        "avg(int(predicted_after = category)) AS accuracy_after",
    ).show()


def backfill(out: Workspace, args: Arguments) -> None:
    """Stage a period of the feed, overwriting a completed run or resuming an interrupted one."""
    manifest = _read_manifest(out, args)
    web = _create_web_client(out, args)
    ingest.backfill(manifest, web, out.staging, args.period, args.archives_per_commit)


def follow(out: Workspace, args: Arguments) -> None:
    """Poll the feed and stage each new export."""
    polls = _read_poll_stream(out, args)
    checkpoint = out.checkpoint("polls")
    interval = _get_poll_interval(args)
    await_all_queries(
        feed.follow_polls(
            polls, _create_web_client(out, args), out.staging, checkpoint, interval
        )
    )


def catch_up(out: Workspace, args: Arguments) -> None:
    """Backfill a period's missing batches and stage new exports as they are published."""
    sources = (
        _read_manifest(out, args),
        _read_poll_stream(out, args),
        _create_web_client(out, args),
    )
    options = args.period, _get_poll_interval(args), args.archives_per_commit
    await_all_queries(
        feed.backfill_and_follow(
            *sources, out.staging, out.checkpoint("polls"), *options
        )
    )


def watch(out: Workspace, args: Arguments) -> None:
    """Watch a landing folder, and scrape and stage the articles in each export file."""
    lines = stream_landing_folder(out.spark, args.landing, args.files_per_trigger)
    web = _create_web_client(out, args)
    checkpoint = out.checkpoint("landing")
    await_all_queries(
        feed.follow_landed_files(
            lines, web, out.staging, checkpoint, _get_flush_interval(args)
        )
    )


def forward(out: Workspace, args: Arguments) -> None:
    """Publish every staged line as a message."""
    lines = _stream_staged_files(out, args)
    topic = _topic(out, args)
    await_all_queries(
        *serving.forward(
            lines, topic, out.checkpoint("serving/forwarder"), _get_flush_interval(args)
        )
    )


def score(out: Workspace, args: Arguments) -> None:
    """Classify the published messages and write them to the article table."""
    write_articles = (
        serving.append_articles if args.keep_repeats else serving.merge_articles
    )
    messages = _topic(out, args).stream(out.spark)
    checkpoint = out.checkpoint("serving/scorer")
    await_all_queries(
        write_articles(
            messages, out.model_dir, out.articles, checkpoint, _get_flush_interval(args)
        )
    )


def serve(out: Workspace, args: Arguments) -> None:
    """Run the forward and score jobs together."""
    pipeline_args = (
        _stream_staged_files(out, args),
        _topic(out, args),
        out.model_dir,
        out.articles,
    )
    await_all_queries(
        *serving.serve(
            *pipeline_args, out.checkpoint("serving"), _get_flush_interval(args)
        )
    )


def summarise(out: Workspace, args: Arguments) -> None:
    """Continuously update a stored summary of the published messages."""
    summary = {
        "hourly": summaries.hourly_country_counts,
        "delays": summaries.batch_delays,
        "leaders": lambda: summaries.country_leaders(
            Classifier.load(out.spark, out.model_dir)
        ),
    }[args.summary]()
    await_all_queries(
        summary.keep_current(
            _topic(out, args).stream(out.spark), out, _get_flush_interval(args)
        )
    )


def run(out: Workspace, args: Arguments) -> None:
    """Train if no model exists, stage and classify a period, and show the top topic per country."""
    can_train = args.labelled and args.war
    training_args = (
        (_load_training_set(out, args), _build_text_features(out, args))
        if can_train
        else ()
    )
    manifest = _read_manifest(out, args)
    web = _create_web_client(out, args)
    top_categories = end_to_end.run_end_to_end(
        manifest,
        web,
        out,
        args.period,
        *training_args,
        archives_per_commit=args.archives_per_commit,
    )
    _save_or_show(
        top_categories.orderBy("country_total", ascending=False),
        args.save,
        max_rows=None,
    )


def reclassify(out: Workspace, args: Arguments) -> None:
    """Score all stored articles with the current model."""
    articles.reclassify(out.articles, out.model_dir)


def purge(out: Workspace, args: Arguments) -> None:
    """Delete failed scrapes from the article table."""
    articles.purge_failed_scrapes(out.articles)


def compact(out: Workspace, args: Arguments) -> None:
    """Compact the small files created by streaming writes to the article table."""
    out.articles.compact()


def export(out: Workspace, args: Arguments) -> None:
    """Write the article table to an Elasticsearch index."""
    _create_search_index(out, args).write(out.articles.read())


def index(out: Workspace, args: Arguments) -> None:
    """Classify the published messages and write them directly to an Elasticsearch index."""
    messages = _topic(out, args).stream(out.spark)
    search_index = _create_search_index(out, args)
    checkpoint = out.checkpoint("serving/index")
    await_all_queries(
        serving.index_articles(
            messages, out.model_dir, search_index, checkpoint, _get_flush_interval(args)
        )
    )


_STREAM_OPTIONS = "--once --files-per-trigger"
_TOPIC_OPTIONS = f"{_STREAM_OPTIONS} --kafka --messages-per-trigger"
_PERIOD_OPTIONS = "--manifest --recorded --period --archives-per-commit"

# Each entry is (job, required flags, optional flags).
_JOBS: list[tuple[Callable[[Workspace, Arguments], None], str, str]] = [
    (train, "--labelled --war", "--stop-words --vocabulary --smoothing"),
    (retrain, "--labelled --war --deliveries", ""),
    (backfill, "", _PERIOD_OPTIONS),
    (follow, "", f"--last-update --recorded {_STREAM_OPTIONS}"),
    (catch_up, "", f"{_PERIOD_OPTIONS} --last-update {_STREAM_OPTIONS}"),
    (watch, "--landing", f"--recorded {_STREAM_OPTIONS}"),
    (forward, "", f"--staging {_TOPIC_OPTIONS}"),
    (score, "", f"--keep-repeats {_TOPIC_OPTIONS}"),
    (serve, "", f"--staging {_TOPIC_OPTIONS}"),
    (summarise, "--summary", _TOPIC_OPTIONS),
    (run, "", f"{_PERIOD_OPTIONS} --labelled --war --stop-words --vocabulary --save"),
    (reclassify, "", ""),
    (purge, "", ""),
    (compact, "", ""),
    (export, "--nodes --index", ""),
    (index, "--nodes --index", _TOPIC_OPTIONS),
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="dateline")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    subparsers.add_parser(
        "mapping", help="Print the mapping with which a search index is created."
    )
    query_parser = subparsers.add_parser(
        "query", help="Show or save the result of a ready-made query."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="the input tables; for dashboard queries also a workspace"
    )
    query_parser.add_argument("parameters", nargs="*", metavar="parameter=value")
    query_parser.add_argument("--save", **_OPTIONS["--save"])
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    for job, required, optional in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("workspace", help="the folder that holds all output")
        job_parser.add_argument(
            "--model", help="the model's folder, if not inside the workspace"
        )
        for option in f"{required} {optional}".split():
            job_parser.add_argument(
                option, required=option in required.split(), **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return
    if args.command == "mapping":
        print(json.dumps(index_mapping(), indent=2))
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dateline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"dateline {args.command}")
    if args.command == "query":
        _run_query(spark, args)
        return
    try:
        args.job(Workspace(spark, args.workspace, args.model), args)
    except ModelNotFoundError as error:
        raise SystemExit(str(error)) from error


def _run_query(spark: SparkSession, args: Arguments) -> None:
    pairs = (parameter.split("=", 1) for parameter in args.parameters)
    parameters = {
        name: _PARAMETER_PARSERS.get(name, json.loads)(text) for name, text in pairs
    }
    result = all_queries()[args.name](spark, args.data_dir, **parameters)
    _save_or_show(result, args.save, args.rows)


def _save_or_show(
    result: DataFrame, output_path: str | None, max_rows: int | None
) -> None:
    """Write the result as Parquet, or show it with a notice if rows were omitted."""
    if output_path:
        result.write.parquet(output_path)
        return
    n_rows = result.count()
    n_shown = n_rows if max_rows is None else min(n_rows, max_rows)
    result.show(n_shown, truncate=60)
    if n_shown < n_rows:
        print(
            f"These are {n_shown} of {n_rows} rows. Use --rows to see more, or --save for all."
        )


def _load_training_set(out: Workspace, args: Arguments) -> DataFrame:
    labelled_df = corpora.read_labelled_corpus(
        out.spark, args.labelled, out.quarantine("corpus_lines")
    )
    return combine_training_corpora(
        labelled_df, corpora.read_war_corpus(out.spark, args.war)
    )


def _build_text_features(out: Workspace, args: Arguments) -> TextFeatures:
    stop_words = corpora.read_stop_words(out.spark, args.stop_words)
    return TextFeatures(stop_words, None if args.vocabulary else NUM_BUCKETS)


def _create_web_client(out: Workspace, args: Arguments) -> Web:
    if args.recorded:
        return RecordedWeb(Tables(out.spark, args.recorded))
    return LiveWeb(out / "crawl")


def _read_manifest(out: Workspace, args: Arguments) -> DataFrame:
    if args.recorded:
        return Tables(out.spark, args.recorded).read("feed_manifest")
    if not args.manifest:
        raise SystemExit("Give --manifest or --recorded.")
    if args.manifest.startswith(("http://", "https://")):
        return LiveWeb(out / "crawl").manifest(out.spark, args.manifest)
    return out.spark.read.text(args.manifest).toDF("line")


def _read_poll_stream(out: Workspace, args: Arguments) -> DataFrame:
    if args.recorded:
        return Tables(out.spark, args.recorded).stream(
            "feed_polls", False, args.files_per_trigger
        )
    if not args.last_update:
        raise SystemExit("Give --last-update or --recorded.")
    return http.read_poll_stream(out.spark, args.last_update)


def _stream_staged_files(out: Workspace, args: Arguments) -> StagedFiles:
    staging = StagingFolder(out.spark, args.staging) if args.staging else out.staging
    return staging.follow(args.files_per_trigger)


def _topic(out: Workspace, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, messages_per_trigger=args.messages_per_trigger)
    return replace(out.topic, files_per_trigger=args.files_per_trigger)


def _create_search_index(out: Workspace, args: Arguments) -> SearchIndex:
    return SearchIndex(args.nodes, args.index, out.quarantine("search_index"))


def _get_flush_interval(args: Arguments) -> str | None:
    return None if args.once else FLUSH_INTERVAL


def _get_poll_interval(args: Arguments) -> str | None:
    return None if args.once else POLL_INTERVAL
