"""Build a search autocomplete table with the most requested completions for each query prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.operators.corpus import Corpus, QueryBatch
from broadsheet.operators.requests import SharedQueries, count_requests
from broadsheet.operators.skew import top_n_per_group, lookup_join, spread
from broadsheet.staging import checkpoint_and_measure


def query_completions(
    articles: DataFrame, requests: DataFrame, analyzer: Analyzer, k: int = 10
) -> DataFrame:
    """Return the ``k`` most requested completions for each prefix as ``typed, rank, completion, n_requests``.

    A request's completion is its lowercased tokens joined by spaces. It is included only if it has at least one term
    and a single article contains all of its terms.
    """
    normalized_query = F.lower(
        F.array_join(F.regexp_extract_all("query", F.lit(analyzer.pattern), 0), " ")
    )
    grouped_requests = (
        count_requests(requests)
        .where("query IS NOT NULL")
        .groupBy(normalized_query.alias("query"))
    )
    shared_queries = SharedQueries.analyze(
        grouped_requests.agg(F.sum("n_requests").alias("n_requests")), analyzer
    )
    corpus = Corpus.analyze(articles, analyzer, only=shared_queries.batch.vocabulary)
    answerable = checkpoint_and_measure(
        _filter_answerable_queries(shared_queries.batch, corpus).toDF("signature")
    )

    completions = spread(
        lookup_join(shared_queries.texts, answerable, ["signature"], "left_semi"),
        "query",
    )
    prefix_lengths = completions.selectExpr(
        "query AS completion",
        "n_requests",
        "explode(sequence(1, length(query))) AS end",
    )
    prefixes = prefix_lengths.withColumn("typed", F.left("completion", "end"))
    ranked = top_n_per_group(
        prefixes, ["typed"], [F.desc("n_requests"), F.col("completion")], k, "rank"
    )
    return ranked.select("typed", "rank", "completion", "n_requests")


def _filter_answerable_queries(batch: QueryBatch, corpus: Corpus) -> DataFrame:
    """Return queries whose terms all occur in a single article, checking only articles with the query's rarest term."""
    term_doc_freqs = lookup_join(
        batch.terms.table,
        checkpoint_and_measure(corpus.term_stats.select("term", "df")),
        ["term"],
        "left",
    )
    query_terms = term_doc_freqs.groupBy("query").agg(
        F.min(F.struct("df", "term"))["term"].alias("term"), F.collect_list("term")
    )
    doc_terms = corpus.documents.selectExpr("docid", "counts.term AS held")
    candidates = lookup_join(
        spread(corpus.postings, "docid"),
        checkpoint_and_measure(query_terms.toDF("query", "term", "terms")),
        ["term"],
    )
    matches = candidates.join(doc_terms, "docid").where(
        "forall(terms, term -> array_contains(held, term))"
    )
    return matches.select("query").distinct()
