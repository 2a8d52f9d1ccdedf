"""Jobs that train and apply models."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.relevance import EXACT
from broadsheet.functions.text import section
from broadsheet.learning import reranking, semantic, shards, subtopics
from broadsheet.learning.calibration import Calibration
from broadsheet.learning.sections import SectionModel
from broadsheet.learning.topics import Topics
from broadsheet.operators.corpus import Corpus, count_terms
from broadsheet.operators.evaluation import relevance_labels
from broadsheet.plans.common import (
    build_archive_search,
    resolve_output_folder,
    build_full_vocabulary_search,
)
from broadsheet.sources.tables import Tables
from broadsheet.staging import stage


def learn_to_rank(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rerank each query's top 50 exact-mode hits with a model trained on the other queries' judgments.

    The model is saved to ``out``.
    """
    tables = Tables(spark, folder)
    candidates_df = reranking.candidates(
        build_archive_search(tables, carry=reranking.article_fields())
    )
    model = reranking.Reranker.fit(candidates_df, relevance_labels(tables.judgments))
    model.save(spark, resolve_output_folder(spark, out, "reranker"))
    return model.rerank(candidates_df)


def calibrate_scores(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate the relevance probability of each exact-mode result, and save the calibration model to ``out``."""
    tables = Tables(spark, folder)
    search = build_archive_search(tables)
    model = Calibration.fit(search.scores(EXACT), relevance_labels(tables.judgments))
    model.save(spark, resolve_output_folder(spark, out, "calibration"))
    return search.top(EXACT).select(
        "query", "rank", "docid", model.probability().alias("probability")
    )


def classify_sections(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return a held-out prediction of each article's section from its terms, and save the model to ``out``."""
    tables = Tables(spark, folder)
    docs_df = stage(
        count_terms(
            tables.articles, tables.analyzer, carry=[section().alias("section")]
        ),
        "documents",
    )
    model = SectionModel.fit(
        docs_df, tables.analyzer, resolve_output_folder(spark, out, "sections")
    )
    return model.predict_held_out(docs_df)


def learn_topical_shards(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Assign each article to one of 16 topical shards, and save the model to ``out`` for assigning new articles."""
    tables = Tables(spark, folder)
    topics = Topics.fit(
        Corpus.analyze(tables.articles, tables.analyzer),
        shards.NUM_SHARDS * shards.TOPICS_PER_SHARD,
    )
    model = shards.ShardModel.fit(topics, tables.analyzer)
    model.save(spark, resolve_output_folder(spark, out, "shards"))
    return model.assign_by_topic(topics.articles)


def semantic_search(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return each query's top 10 articles by semantic similarity, with the number of query terms each contains.

    The topic model is saved to ``out`` and reused until the archive changes.
    """
    search = build_full_vocabulary_search(Tables(spark, folder))
    num_topics = semantic.default_topic_count(search.corpus.n_docs)
    path = resolve_output_folder(spark, out, "meanings")
    return semantic.semantic_search(
        search, Topics.load_or_fit(search.corpus, num_topics, path)
    )


def discover_result_subtopics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each query's exact-mode hits into at most five subtopics, labeled with their distinctive terms."""
    return subtopics.cluster_search_results(
        build_full_vocabulary_search(Tables(spark, folder))
    )
