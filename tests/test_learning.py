"""Tests for the learned models, evaluated on held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet import Analyzer, Corpus, QueryBatch, Search
from broadsheet.functions.text import section
from broadsheet.learning import reranking, subtopics
from broadsheet.learning.calibration import Calibration
from broadsheet.learning.sections import SectionModel
from broadsheet.learning.semantic import embed_queries, semantic_search
from broadsheet.learning.shards import ShardModel
from broadsheet.learning.subtopics import cluster_search_results
from broadsheet.learning.topics import Topics
from broadsheet.operators.corpus import count_terms
from broadsheet.operators.evaluation import relevance_labels
from broadsheet.plans import models
from broadsheet.plans.common import build_archive_search, build_full_vocabulary_search
from broadsheet.sources.tables import Tables
from tests.support.brute_force import greedy_page
from tests.support.rows import article, articles, queries, collect_sorted_rows, table

TOPIC_WORDS = {
    "cars": "engine wheel brake road fuel".split(),
    "cats": "jungle prey claw fur cub".split(),
}


def get_relevance_labels(oracle):
    return {
        (row["query"], row["docid"]): row["label"]
        for row in oracle.rows("relevance_labels")
    }


def mean_ndcg(ranks, labels):
    dcg, query_grades = Counter(), defaultdict(list)
    for (query, docid), label in labels.items():
        query_grades[query].append(label)
        if ranks.get((query, docid), 11) <= 10:
            dcg[query] += (2**label - 1) / math.log2(ranks[query, docid] + 1)
    top_grades = {
        query: sorted(grades, reverse=True)[:10]
        for query, grades in query_grades.items()
        if any(grades)
    }
    idcg = {
        query: sum((2**g - 1) / math.log2(i + 2) for i, g in enumerate(top))
        for query, top in top_grades.items()
    }
    return np.mean([dcg[query] / idcg[query] for query in idcg])


@pytest.fixture(scope="module")
def two_subjects(spark):
    """Return a search and topic model over two subjects with forty generated articles each.

    Some articles in both subjects mention "jaguar", and only one article mentions "sedan".
    """
    rng = random.Random(9)
    rows = [
        article(
            f"{subject}{n}",
            None,
            " ".join(rng.choices(words, k=12)),
            "jaguar" if n % 10 < len(subject) else "",
        )
        for subject, words in TOPIC_WORDS.items()
        for n in range(40)
    ]
    rows += [
        article("cars-rare", None, "sedan engine wheel brake road"),
        article("blank", None),
    ]
    corpus = Corpus.analyze(articles(spark, *rows), Analyzer(stemmed=False))
    batch = QueryBatch.analyze(
        queries(spark, "jaguar", "sedan", "unheard"), Analyzer(stemmed=False)
    )
    return Search(corpus, batch), Topics.fit(corpus, 6)


def test_reranker_does_not_leak_labels_of_scored_query(spark, tables, oracle, tmp_path):
    hits = reranking.candidates(
        build_archive_search(tables, carry=reranking.article_fields())
    )
    labels = relevance_labels(tables.judgments)
    query = min(get_relevance_labels(oracle))[0]
    flipped_label = F.when(F.col("query") == query, 2 - labels.label).otherwise(
        labels.label
    )
    reranking.Reranker.fit(hits, labels).save(spark, tmp_path)
    before = reranking.Reranker.load(spark, tmp_path).rerank(hits)
    after = reranking.Reranker.fit(
        hits, labels.withColumn("label", flipped_label)
    ).rerank(hits)
    changed_queries = {row.query for row in before.subtract(after).collect()}
    assert changed_queries and query not in changed_queries
    assert (
        reranking.Reranker.fit(hits, labels.limit(0))
        .rerank(hits)
        .where("rank != original_rank")
        .isEmpty()
    )


def test_calibration_handles_empty_and_separable_training_data(spark):
    scores = table(
        spark,
        "query string, docid string, score double",
        [("q", str(n), 10.0 * n) for n in range(100)],
    )
    labels = scores.selectExpr("query", "docid", "int(score > 500) AS label")
    assert Calibration.fit(scores, labels.limit(0)) == Calibration(0, 0)
    assert Calibration.fit(scores, labels).slope > 0


def test_predicts_sections_for_held_out_and_unlabelled_articles(
    spark, folder, tables, tmp_path
):
    predictions = models.classify_sections(spark, folder, out=tmp_path).collect()
    labelled = [row for row in predictions if row.section is not None]
    assert len(predictions) == tables.articles.count()
    assert {row.predicted_section for row in predictions} <= {
        row.section for row in labelled
    }
    assert np.mean([row.section == row.predicted_section for row in labelled]) >= 0.7
    reloaded = dict(
        SectionModel.load(spark, tmp_path)
        .predict(tables.articles.where(section().isNull()))
        .collect()
    )
    assert reloaded == {
        row.docid: row.predicted_section for row in predictions if row.section is None
    }


def test_classifies_thousands_of_sections_by_rare_terms(spark, tmp_path):
    common_terms = "array_join(transform(sequence(0, 34), i -> concat('c', pmod(xxhash64(id, i), 42000))), ' ')"
    title = f"concat('rare', id div 3, ' also', id div 3, ' ', {common_terms}) AS title"
    synthetic_df = spark.range(6000).selectExpr("string(id) AS id", title)
    archive = articles(spark).unionByName(synthetic_df, allowMissingColumns=True)
    documents = count_terms(
        archive, Analyzer(), carry=[F.expr("string(bigint(id) div 3) AS section")]
    ).checkpoint()
    model = SectionModel.fit(documents, Analyzer(), tmp_path)
    assert (
        model.sizes.count() == 2000
        and model.counts.select("term").distinct().count() > 44_000
    )
    assert (
        model.predict_held_out(documents).where("section = predicted_section").count()
        >= 0.7 * 6000
    )


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ({"a": "A"}, [None, "A", "A", "A"]),
        ({"a": "A", "b": "B", "c": "B"}, ["B", "B", "B", "B"]),
    ],
)
def test_held_out_prediction_excludes_own_label(spark, tmp_path, labelled, expected):
    titles = {"a": "unique words", "b": "shared text", "c": "shared story", "d": None}
    rows = [
        article(d, title, contents=[{"type": "kicker", "content": labelled.get(d)}])
        for d, title in titles.items()
    ]
    documents = count_terms(
        articles(spark, *rows), Analyzer(), carry=[section().alias("section")]
    ).checkpoint()
    predictions = SectionModel.fit(documents, Analyzer(), tmp_path).predict_held_out(
        documents
    )
    assert [
        predicted for _, _, predicted in collect_sorted_rows(predictions)
    ] == expected


def test_duplicate_articles_do_not_skew_shard_sizes(spark):
    rows = [
        article(str(n), "same old story" if n % 2 else f"w{n % 40} v{n % 28}")
        for n in range(600)
    ]
    topics = Topics.fit(Corpus.analyze(articles(spark, *rows), Analyzer()), 20)
    sizes = (
        ShardModel.fit(topics, Analyzer())
        .assign_by_topic(topics.articles)
        .groupBy("shard")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(sizes)) <= 150


def test_semantic_search_finds_articles_without_query_term(two_subjects):
    results = semantic_search(*two_subjects).where("query != 'jaguar'").collect()
    assert len(results) == 10 and all(
        row.query == "sedan" and row.docid.startswith("cars") for row in results
    )
    assert sum(row.shared_terms == 0 for row in results) == 9


def test_semantic_search_matches_brute_force(spark, small_folder):
    search = build_full_vocabulary_search(Tables(spark, small_folder))
    topics = Topics.fit(search.corpus, 30)
    titles = dict(search.corpus.titles.collect())
    vectors = {
        row.docid: np.array(row.vector)
        for row in topics.articles.collect()
        if row.vector
    }
    expected = []
    for query, query_vector in embed_queries(search, topics).collect():
        hits = [
            (docid, vector @ query_vector, titles[docid])
            for docid, vector in vectors.items()
        ]
        expected += [
            (query, rank, docid) for rank, docid in enumerate(greedy_page(hits, 2), 1)
        ]
    results = semantic_search(search, topics, k=2)
    assert collect_sorted_rows(results, "query", "rank", "docid") == sorted(expected)


def test_semantic_hits_without_shared_terms_match_query_section(
    spark, folder, tables, oracle
):
    """The model is never trained on sections, so they can serve as held-out ground truth."""
    sections = dict(tables.articles.select("id", section()).collect())
    votes = defaultdict(Counter)
    for (query, docid), label in get_relevance_labels(oracle).items():
        if label and sections[docid]:
            votes[query][sections[docid]] += 1
    semantic_only_hits = (
        models.semantic_search(spark, folder).where("shared_terms = 0").collect()
    )
    eval_hits = [
        row for row in semantic_only_hits if row.query in votes and sections[row.docid]
    ]
    assert len(eval_hits) > 100
    assert (
        np.mean(
            [
                sections[row.docid] == votes[row.query].most_common(1)[0][0]
                for row in eval_hits
            ]
        )
        >= 0.6
    )


@pytest.mark.parametrize("block_hits", [500, 12])
def test_subtopics_separate_word_senses(two_subjects, monkeypatch, block_hits):
    monkeypatch.setattr(subtopics, "BLOCK_HITS", block_hits)
    results = (
        cluster_search_results(two_subjects[0], groups=2)
        .where("query = 'jaguar'")
        .collect()
    )
    assert (
        len(results) == 32
        and len({(row.docid[:4], row.subtopic) for row in results}) == 2
    )
    assert {(row.subtopic, row.subtopic_size) for row in results} == {(1, 16), (2, 16)}
    assert all(
        row.label and set(row.label) <= set(TOPIC_WORDS[row.docid[:4]])
        for row in results
    )


def test_subtopics_separate_word_senses_within_broad_topic(spark, tables):
    rng = random.Random(3)
    broad_terms = [f"sport{n}" for n in range(30)]
    senses = {
        "ball": "wicket over inning bowler".split(),
        "wing": "mascot cave night costume".split(),
    }
    rows = [article(f"sport{n}", None, *rng.sample(broad_terms, 5)) for n in range(150)]
    for sense, words in senses.items():
        texts = (
            " ".join(rng.sample(broad_terms, 8) + rng.sample(words, 3))
            for _ in range(10)
        )
        rows += [article(f"{sense}{n}", "zbat", text) for n, text in enumerate(texts)]
    corpus = Corpus.analyze(tables.articles.union(articles(spark, *rows)), Analyzer())
    results = cluster_search_results(
        Search(corpus, QueryBatch.analyze(queries(spark, "zbat"), Analyzer())), groups=2
    ).collect()
    assert (
        len(results) == 20
        and len({(row.docid[:4], row.subtopic, row.subtopic_size) for row in results})
        == 2
    )
    assert {row.subtopic for row in results} == {1, 2}


def test_saved_topics_are_reused_only_for_same_corpus(spark, two_subjects, tmp_path):
    corpus = two_subjects[0].corpus
    other_corpus = Corpus.analyze(articles(spark, article("a", "unique")), Analyzer())
    fitted, reloaded = (Topics.load_or_fit(corpus, 3, tmp_path) for _ in range(2))
    assert (
        collect_sorted_rows(fitted.articles) == collect_sorted_rows(reloaded.articles)
        and len(list(tmp_path.iterdir())) == 1
    )
    assert collect_sorted_rows(
        Topics.load_or_fit(other_corpus, 3, tmp_path).articles, "docid"
    ) == [("a",)]


def test_assigns_topics_when_vocabulary_exceeds_feature_slots(spark):
    rng = random.Random(5)
    rows = [
        article(
            f"{n % 4}-{n}",
            " ".join(f"s{n % 4}w{w}" for w in rng.sample(range(150), 30)),
        )
        for n in range(200)
    ]
    topics = Topics.fit(
        Corpus.analyze(articles(spark, *rows, article("4-", "unique")), Analyzer()),
        12,
        slots=256,
    )
    assignments = topics.articles.collect()
    counts = Counter((row.topic, row.docid[0]) for row in assignments)
    purity = sum(
        max(counts[topic, subject] for subject in "0123") for topic in range(12)
    ) / len(rows)
    assert all(row.vector for row in assignments) and purity >= 0.95
