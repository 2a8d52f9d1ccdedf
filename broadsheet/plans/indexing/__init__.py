"""Jobs that build and maintain the inverted index and process the request log."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.relevance import EXACT, score_bound
from broadsheet.operators import phrases, requests, spelling
from broadsheet.operators.completions import query_completions
from broadsheet.operators.index import InvertedIndex
from broadsheet.operators.skew import lookup_join, tiered_join
from broadsheet.plans.common import resolve_output_folder, new_run_folder
from broadsheet.sources.tables import Tables
from broadsheet.staging import checkpoint_and_measure


def build_inverted_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build an inverted index of the archive at ``out`` and return its postings joined with term statistics."""
    tables = Tables(spark, folder)
    index = InvertedIndex.build(
        tables.articles, tables.analyzer, resolve_output_folder(spark, out, "index")
    )
    postings_df = tiered_join(
        index.postings(), checkpoint_and_measure(index.terms()), ["term"], "df"
    )
    return postings_df.selectExpr(
        "term", "docid", "tf", "positions", "dl", "df", "occurrences AS cf"
    )


def update_index_from_feed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Apply the feed to the index at ``out``, building the index first if needed, and return per-term changes."""
    tables = Tables(spark, folder)
    index = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, resolve_output_folder(spark, out, "index")
    )
    index.update(tables.feed)
    return index.term_changes()


def search_from_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the default search against the index at ``out``, building the index first if needed."""
    tables = Tables(spark, folder)
    index = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, resolve_output_folder(spark, out, "index")
    )
    return index.search(tables.queries).top()


def index_score_bounds(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return each posting block in the index at ``out`` with an upper bound on its exact DPH scores."""
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, out, "index")
    corpus = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, path, positions=False
    ).corpus()
    blocks_df = lookup_join(
        corpus.extents, checkpoint_and_measure(corpus.term_stats), ["term"]
    )
    return blocks_df.select(
        *corpus.extents.columns, score_bound(EXACT).alias("score_bound")
    )


def search_skipping_blocks(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the exact search against the index at ``out``, reading and scoring only blocks that can reach the top k."""
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, out, "index")
    index = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, path, positions=False
    )
    return index.search(tables.queries).top(EXACT, skip_blocks=True)


def phrase_search_from_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run each query as a phrase query against the index at ``out``.

    Term positions are compared only for articles that can reach the top k.
    """
    tables = Tables(spark, folder)
    index = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, resolve_output_folder(spark, out, "index")
    )
    batch = phrases.analyze_phrases(tables.queries, index.analyzer)
    return phrases.phrase_search(index.corpus(batch), batch, skip_blocks=True)


def answer_requests_from_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run each distinct query in the request log against ``<out>/index`` and write results to ``<out>/answers``.

    Rerun with the same ``out`` to resume after an interruption.
    """
    tables = Tables(spark, folder)
    out = resolve_output_folder(spark, out, "request-log")
    index = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, f"{out}/index", positions=False
    )
    return requests.answer_request_log(index, tables.requests, f"{out}/answers")


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests per day that return no results or less than a full page."""
    tables = Tables(spark, folder)
    return requests.unanswered_requests(
        tables.articles, tables.requests, tables.analyzer
    )


def article_retrievability(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the logged requests would return each article, to find articles that are never retrieved."""
    tables = Tables(spark, folder)
    return requests.article_retrievability(
        tables.articles, tables.requests, tables.analyzer
    )


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest word in the archive for each out-of-vocabulary word in the request log."""
    tables = Tables(spark, folder)
    return spelling.spelling_suggestions(
        tables.articles, tables.requests, tables.analyzer
    )


def suggest_query_completions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each prefix's most requested completions that have results to ``<out>/<run>``, and return them."""
    tables = Tables(spark, folder)
    path = new_run_folder(resolve_output_folder(spark, out, "completions"))
    query_completions(tables.articles, tables.requests, tables.analyzer).write.parquet(
        path
    )
    return spark.read.parquet(path)
