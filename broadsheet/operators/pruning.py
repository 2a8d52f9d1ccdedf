"""Static index pruning (Carmel et al., 2001): keep only the highest-scoring postings for each term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.relevance import EXACT, hit_sort_order, term_score
from broadsheet.operators.corpus import Corpus, build_postings
from broadsheet.operators.diversity import PAGE_SIZE
from broadsheet.operators.ranking import rank_results
from broadsheet.operators.scoring import query_matches_by_article, query_scores
from broadsheet.operators.search import Search
from broadsheet.operators.skew import lookup_join, with_row_number
from broadsheet.sources.commits import CommitStore
from broadsheet.staging import checkpoint_and_measure


class PrunedIndex:
    """A pruned index of ``term, docid`` pairs stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        store = CommitStore(spark, path)
        self.settings = store.facts()
        self.postings = store.read("postings", "term string, docid string")

    @classmethod
    def build(
        cls, corpus: Corpus, path: str, one_in: int = 5, at_least: int = 100
    ) -> "PrunedIndex":
        """Build an index of each term's top ``1 / one_in`` of postings or top ``at_least``, whichever is larger."""
        spark = corpus.postings.sparkSession
        frequent_terms = checkpoint_and_measure(
            corpus.term_stats.where(F.col("df") > at_least)
        )
        scored = lookup_join(corpus.postings, frequent_terms, ["term"]).withColumn(
            "score", term_score(EXACT)
        )
        ranked = with_row_number(
            scored.select("term", "docid", "df", "score"),
            ["term"],
            hit_sort_order(),
            "place",
        )
        top_postings = ranked.where(
            f"place <= greatest({at_least:d}, df div {one_in:d})"
        ).select("term", "docid")
        rare_postings = lookup_join(
            corpus.postings, frequent_terms.select("term"), ["term"], "left_anti"
        ).select("term", "docid")
        with CommitStore(spark, path).commit(0) as commit:
            commit.write("postings", top_postings.union(rare_postings))
            commit.facts = {"one_in": one_in, "at_least": at_least}
        return cls(spark, path)

    def top_hits(self, search: Search, k: int = PAGE_SIZE) -> DataFrame:
        """Return ``query, docid, rank, score`` for the top ``k`` articles indexed under each query's terms.

        Only the candidates' term counts are read from the corpus, which must have been analysed from articles.
        Candidates get their full exact score, including terms whose postings were pruned.
        """
        matched_postings = lookup_join(
            self.postings, search.weights.select("term"), ["term"], "left_semi"
        )
        candidates = checkpoint_and_measure(
            matched_postings.groupBy("docid").agg(
                F.collect_list("term").alias("listed")
            )
        )
        candidate_postings = build_postings(
            search.corpus.documents.join(candidates.hinted, "docid"), "listed"
        )
        postings = candidate_postings.withColumn(
            "listed", F.expr("array_contains(listed, term)")
        )
        scores = query_scores(
            query_matches_by_article(postings, search.weights),
            EXACT,
            also=[F.expr("any(listed) listed")],
        )
        return rank_results(scores.where("listed"), k=k).select(
            "query", "docid", "rank", "score"
        )
