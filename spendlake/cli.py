"""Command-line interface. Exits with a non-zero status on failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlake.classify.encoders import OnnxSentenceEncoder, SentenceTransformerEncoder
from spendlake.classify.encoding import choose_classifier
from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from spendlake.layers.bronze import RECORDS_PER_FILE
from spendlake.layers.export import read_star
from spendlake.layers.lake import STAGES, Lake
from spendlake.operators.star import Classifier
from spendlake.plans.catalog import JOBS, STAR_REPORTS
from spendlake.session import build_session, object_store_settings
from spendlake.sources.csv_files import read_csv_folder
from spendlake.sources.scratch import scratch_scope
from spendlake.sources.topics import FolderTopic, KafkaTopic, Topic


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendlake").setLevel(logging.INFO)
    settings = object_store_settings(args.s3_endpoint, region=args.s3_region) | dict(
        args.conf
    )
    spark = build_session(args.master, settings)
    with scratch_scope(spark):
        args.action(spark, args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    records = read_csv_folder(spark, args.csv) if args.csv else None
    report = _build_lake(spark, args).run(records, args.stages).get("report")
    if report:
        for size in report.sizes:
            print(f"{size.table_name}: {size.problem or f'{size.row_count} rows'}")
            for row in report.previews:
                if row.table_name == size.table_name:
                    print(f"  {row.row_json}")


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_lake(spark, args).follow(args.max_wait).awaitTermination()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(Lake(spark, args.lake).adopt(args.bronze), args.result)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    lake.full_refresh()
    lake.export()


def _relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    lake.relabel().groupBy("action").count().show()
    lake.export()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    star = (
        read_star(spark, args.gold)
        if args.gold
        else Lake(spark, args.lake).warehouse.star()
    )
    _write_or_show(STAR_REPORTS[args.name](star), args.result)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Lake(spark, args.lake).unused_folders():
        print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Lake(spark, args.lake).warehouse.register_views()
    _write_or_show(spark.sql(args.statement), args.result)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} stores no tables; use --result to save what it returns"
        )
    options = {"output": args.output} if args.output else {}
    _write_or_show(job(spark, args.tables, **options), args.result)


def _write_or_show(rows: DataFrame, result: str | None) -> None:
    if result:
        rows.write.parquet(result)
    else:
        rows.show(truncate=120)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    classifier = _build_classifier(spark, args)
    return Lake(
        spark, args.lake, classifier, _build_topic(spark, args), args.records_per_file
    )


def _build_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if not args.kafka_servers:
        return FolderTopic(spark, f"{args.lake.rstrip('/')}/topic", args.max_messages)
    options = dict(args.kafka_option)
    return KafkaTopic(
        spark, args.kafka_servers, args.kafka_topic, options, args.max_messages
    )


def _build_classifier(spark: SparkSession, args: argparse.Namespace) -> Classifier:
    taxonomy = DEFAULT_TAXONOMY
    if args.taxonomy:
        taxonomy = Taxonomy.from_table(spark.read.parquet(args.taxonomy))
    if args.model_dir:
        load_encoder = partial(OnnxSentenceEncoder, args.model_dir)
    elif args.model:
        load_encoder = partial(SentenceTransformerEncoder, args.model)
    else:
        return KeywordClassifier(taxonomy)
    return choose_classifier(spark, taxonomy, load_encoder, strict=args.strict_model)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="Spark master, unless spark-submit sets it")
    session.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    session.add_argument(
        "--s3-endpoint", help="an S3-compatible endpoint for s3a:// paths"
    )
    session.add_argument("--s3-region")

    location = argparse.ArgumentParser(add_help=False, parents=[session])
    location.add_argument("--lake", required=True, help="the lake's root URI")

    lake = argparse.ArgumentParser(add_help=False, parents=[location])
    lake.add_argument(
        "--taxonomy", help="a Parquet taxonomy, in place of the built-in one"
    )
    model = lake.add_mutually_exclusive_group()
    model.add_argument(
        "--model", help="the name of a sentence-transformers model to label with"
    )
    model.add_argument(
        "--model-dir", help="the folder of an ONNX sentence model to label with"
    )
    lake.add_argument(
        "--strict-model", action="store_true", help="never fall back to keywords"
    )
    lake.add_argument(
        "--kafka-servers", help="use Kafka, in place of a topic folder in the lake"
    )
    lake.add_argument("--kafka-topic", default="transactions")
    lake.add_argument(
        "--kafka-option",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    lake.add_argument(
        "--max-messages", type=int, help="the most that one micro-batch takes"
    )
    lake.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--result", help="write the rows to this new folder, and do not show them"
    )

    parser = argparse.ArgumentParser(
        "spendlake", description="A lake for payment transactions."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", parents=[lake], help="carry all new data through the lake"
    )
    run.add_argument("--csv", help="a CSV file, or a folder of them, to publish first")
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.set_defaults(action=_run)

    follow = commands.add_parser(
        "follow", parents=[lake], help="keep loading until stopped"
    )
    follow.add_argument(
        "--max-wait", type=float, default=30, help="seconds between flushes"
    )
    follow.set_defaults(action=_follow)

    adopt = commands.add_parser(
        "adopt",
        parents=[location, result],
        help="clean bronze files of another tool; list bad ones",
    )
    adopt.add_argument("--bronze", required=True, help="a folder of Parquet files")
    adopt.set_defaults(action=_adopt)

    refresh = commands.add_parser(
        "refresh", parents=[lake], help="rebuild gold from silver"
    )
    refresh.set_defaults(action=_refresh)

    relabel = commands.add_parser(
        "relabel", parents=[lake], help="label all history anew"
    )
    relabel.set_defaults(action=_relabel)

    report = commands.add_parser(
        "report", parents=[session, result], help="report on gold tables"
    )
    report.add_argument("name", choices=STAR_REPORTS)
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--lake", help="the lake's root URI")
    source.add_argument(
        "--gold", help="a gold export, or a folder with each <table>.parquet"
    )
    report.set_defaults(action=_report)

    unused = commands.add_parser(
        "unused", parents=[location], help="list folders no table needs"
    )
    unused.set_defaults(action=_list_unused_folders)

    sql = commands.add_parser(
        "sql", parents=[location, result], help="query the gold tables"
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_sql)

    job = commands.add_parser(
        "job", parents=[session, result], help="run a ready-made job"
    )
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("--tables", required=True, help="the folder of input tables")
    job.add_argument("--output", help="where the job keeps the tables that it stores")
    job.set_defaults(action=_run_job)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser
