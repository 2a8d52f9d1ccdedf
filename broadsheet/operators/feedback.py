"""Query expansion by pseudo-relevance feedback, and related-article search.

Both require a corpus analysed over its full vocabulary and use exact scoring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.relevance import EXACT, bo1_weight, level, term_score
from broadsheet.operators.corpus import Corpus, QueryBatch
from broadsheet.operators.diversity import diverse_top_k
from broadsheet.operators.search import Search
from broadsheet.operators.skew import top_n_per_group, lookup_join, spread
from broadsheet.staging import checkpoint_and_measure


def feedback_terms(search: Search, n_articles: int = 3, n_terms: int = 10) -> DataFrame:
    """Select the top ``n_terms`` terms by Bo1 weight from each query's top ``n_articles`` results.

    Returns ``query, term_rank, term, weight``.
    """
    top_results = checkpoint_and_measure(
        search.top(EXACT, n_articles).select("query", "docid")
    )
    term_counts = (
        lookup_join(search.corpus.postings, top_results, ["docid"])
        .groupBy("query", "term")
        .agg(F.sum("tf").alias("tf"))
    )
    candidates = term_counts.join(search.corpus.term_stats, "term").select(
        "query", "term", bo1_weight("tf").alias("weight")
    )
    top_terms = top_n_per_group(
        candidates,
        ["query"],
        [level("weight").desc(), F.col("term").asc()],
        n_terms,
        "term_rank",
    )
    return top_terms.select("query", "term_rank", "term", "weight")


def expand_queries(batch: QueryBatch, feedback: DataFrame) -> QueryBatch:
    """Expand each query with its ``feedback_terms``, dropping queries that have none.

    A term's ``qtf`` becomes its count plus its feedback weight, each normalised by the maximum for the query.
    """
    original_terms = batch.terms.table.selectExpr(
        "query", "term", "double(qtf) AS count", "0D AS weight"
    )
    terms = original_terms.union(
        feedback.selectExpr("query", "term", "0D", "weight")
    ).repartition("query")
    terms = terms.groupBy("query", "term").agg(
        F.sum("count").alias("count"), F.sum("weight").alias("weight")
    )
    query_window = "OVER (PARTITION BY query)"
    weighted_terms = terms.selectExpr(
        "query",
        "term",
        f"count / max(count) {query_window} + try_divide(weight, max(weight) {query_window}) AS qtf",
    )
    expanded = weighted_terms.where("qtf IS NOT NULL").selectExpr(
        "*", f"sum(qtf) {query_window} AS n_terms", "1L AS n_lines"
    )
    return QueryBatch(checkpoint_and_measure(expanded))


def expanded_search(search: Search) -> DataFrame:
    """Search, expand each query with terms from its top results, and search again."""
    return Search(
        search.corpus, expand_queries(search.batch, feedback_terms(search))
    ).top(EXACT)


def related_articles(corpus: Corpus, k: int = 5, max_df: int = 50) -> DataFrame:
    """For each article, find the top ``k`` others that share its rare terms, excluding near-duplicate titles.

    A term is rare if its document frequency is between 2 and ``max_df``, so each posting is paired with at most
    ``max_df`` others and the cost grows linearly with the archive. Returns ``docid, rank, related_docid, score``.
    """
    rare_terms = checkpoint_and_measure(
        corpus.term_stats.where(F.col("df").between(2, max_df))
    )
    postings = lookup_join(corpus.postings, rare_terms, ["term"])
    posting_list_agg = F.collect_list(
        F.struct("docid", term_score(EXACT).alias("part"))
    ).alias("holders")
    posting_lists = checkpoint_and_measure(
        postings.groupBy("term").agg(posting_list_agg).drop("term")
    ).table
    query_postings = posting_lists.selectExpr(
        "explode(holders.docid) AS query", "holders"
    )

    def score_pairs(query_postings: DataFrame) -> DataFrame:
        """Score article pairs. Self-matches score infinity, so they rank first and suppress near-duplicate titles."""
        terms = spread(query_postings, "query").selectExpr(
            "*", "count(*) OVER (PARTITION BY query) AS n_terms"
        )
        pairs = terms.selectExpr("query", "n_terms", "inline(holders)")
        score = F.expr(
            "if(docid = query, double('inf'), sum(part) / max(n_terms)) AS score"
        )
        return pairs.groupBy("query", "docid").agg(score).where("score > 0")

    ranked = diverse_top_k(
        score_pairs(query_postings),
        corpus.titles,
        k + 1,
        window=4 * (k + 1),
        scores_of=lambda query_keys: score_pairs(
            lookup_join(query_postings, query_keys, ["query"], "left_semi")
        ),
    )
    return ranked.where("rank > 1").selectExpr(
        "query AS docid", "rank - 1 AS rank", "docid AS related_docid", "score"
    )
