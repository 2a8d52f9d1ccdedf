"""Search a news corpus, or run a job over a folder of tables."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from broadsheet import plans
from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import COMPAT, SCORING_MODES
from broadsheet.functions.text import LEAD_PARAGRAPHS
from broadsheet.functions.titles import DEFAULT_DISTANCE_THRESHOLD
from broadsheet.operators.diversity import PAGE_SIZE
from broadsheet.plans.file_search import search_files_to_reports


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs in ``broadsheet.plans``, keyed by name."""
    packages = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]
    return {
        name: job
        for package in packages
        for name, job in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if job.__module__ == package and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    search_parser = subparsers.add_parser(
        "search",
        help="rank a JSON-lines corpus for a file of queries and write reports",
    )
    search_parser.add_argument(
        "queries", help="text file, or folder of them, with one query per line"
    )
    search_parser.add_argument(
        "corpus", help="JSON-lines file, or folder of them, with one article per line"
    )
    search_parser.add_argument(
        "output", help="folder in which each run gets a new folder"
    )
    search_parser.add_argument(
        "--results", type=int, default=PAGE_SIZE, help="hits per query"
    )
    search_parser.add_argument(
        "--paragraphs",
        type=int,
        default=LEAD_PARAGRAPHS,
        help="paragraphs searched per article",
    )
    search_parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_DISTANCE_THRESHOLD,
        help="titles closer than this are repeats",
    )
    search_parser.add_argument(
        "--mode", choices=SCORING_MODES, default=COMPAT, help="scoring mode"
    )
    search_parser.add_argument(
        "--stop-words",
        help="text file with one word per line; by default Spark's English list",
    )
    search_parser.set_defaults(command=_search)

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job",
        choices=sorted(jobs()),
        metavar="job",
        help="a name from the jobs command",
    )
    run_parser.add_argument("tables", help="the folder of tables")
    run_parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--out",
        help="where a job that stores an index, a model or stream state keeps it",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def _create_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("broadsheet")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _search(arguments: argparse.Namespace) -> None:
    spark = _create_spark_session()
    analyzer = (
        Analyzer.from_table(spark.read.text(arguments.stop_words).toDF("word"))
        if arguments.stop_words
        else None
    )
    settings = (
        arguments.results,
        arguments.paragraphs,
        arguments.threshold,
        arguments.mode,
        analyzer,
    )
    run = search_files_to_reports(
        spark, arguments.queries, arguments.corpus, arguments.output, *settings
    )
    stats = run.corpus_stats().first()
    print(
        f"{stats.n_docs} articles, {stats.total_terms} terms, mean length {stats.avgdl_exact}"
    )
    print(f"reports and term counts: {run.folder}")


def _run(arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.job]
    if arguments.out and "out" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} stores nothing, so it takes no --out")
    result_df = job(
        _create_spark_session(),
        arguments.tables,
        **({"out": arguments.out} if arguments.out else {}),
    )
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
