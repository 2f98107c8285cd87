"""Command-line interface for enriching keys, cleaning a result CSV and running named queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firmframe.jobs import cleaning, enrichment
from firmframe.plans.catalog import named_queries
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.session import build_session
from firmframe.sources import key_files
from firmframe.sources.folders import replace_table
from firmframe.sources.tables import read_pages
from firmframe.streaming.keys import IncrementalEnrichment


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("firmframe").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.resume:
        key_lines = key_files.read_key_lines(spark, options.input)
        captures = read_pages(spark, options.captures)
        enrichment.resume_enrichment(
            key_lines, captures, options.output, _rules(options)
        )
    else:
        paths = (options.input, options.captures, options.output)
        enrichment.enrich_companies(spark, *paths, options.run_name, _rules(options))
    if options.clean:
        cleaning.clean_results(spark, options.output)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    captures = read_pages(spark, options.captures)
    job = IncrementalEnrichment(
        captures, options.output, key_files.ORIGIN_SCHEMA, _rules(options)
    )
    job.start(
        key_files.stream_key_lines(spark, options.input), every=options.every
    ).awaitTermination()


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    cleaning.clean_results(spark, options.path)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = named_queries()[options.name](spark, options.data_dir)
    if options.output:
        replace_table(result, options.output)
    else:
        result.show()


def _rules(options: argparse.Namespace) -> SiteRules:
    denied_words = tuple(word.lower() for word in options.deny)
    return SiteRules(
        search_prefix=options.search_prefix, denied_email_words=denied_words
    )


def _build_parser() -> argparse.ArgumentParser:
    lookup = argparse.ArgumentParser(add_help=False)
    lookup.add_argument("--input", required=True, help="key file, or a folder of them")
    lookup.add_argument(
        "--captures", required=True, help="Parquet table of captured pages"
    )
    lookup.add_argument(
        "--search-prefix",
        default=DEFAULT_RULES.search_prefix,
        help="search address up to the key",
    )
    lookup.add_argument(
        "--deny",
        nargs="*",
        default=DEFAULT_RULES.denied_email_words,
        help="words that bar an email",
    )

    parser = argparse.ArgumentParser(prog="firmframe")
    subparsers = parser.add_subparsers(dest="command", required=True)

    enrich = subparsers.add_parser(
        "enrich", parents=[lookup], help="look up keys and append their records"
    )
    enrich.add_argument("--output", required=True, help="result CSV to append to")
    rerun_group = enrich.add_mutually_exclusive_group()
    rerun_group.add_argument(
        "--run-name", help="a run with a name is never appended twice"
    )
    rerun_group.add_argument(
        "--resume", action="store_true", help="skip keys that have a record"
    )
    enrich.add_argument(
        "--clean", action="store_true", help="clean the result CSV afterwards"
    )
    enrich.set_defaults(run=_enrich)

    watch = subparsers.add_parser(
        "watch", parents=[lookup], help="look up the key files not seen before"
    )
    watch.add_argument(
        "--output", required=True, help="folder for the records and the checkpoint"
    )
    watch.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    watch.set_defaults(run=_watch)

    clean = subparsers.add_parser("clean", help="audit and clean a result CSV in place")
    clean.add_argument("path")
    clean.set_defaults(run=_clean)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of tables"
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="Parquet table to write; otherwise the first rows are shown"
    )
    query.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the named queries")
    return parser
