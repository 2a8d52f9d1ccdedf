"""Naive Bayes classifier that predicts an article's section from its terms.

Training is a single aggregation that computes document frequency per term and section. The model remains a DataFrame,
so it can be any size, and is applied with a join. Subtracting a labelled article's own counts gives exact leave-one-out
predictions without retraining.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.operators.corpus import count_terms, build_postings
from broadsheet.operators.skew import lookup_join, tiered_join
from broadsheet.sources.commits import CommitStore
from broadsheet.staging import checkpoint_and_measure, stage

_TERM_COUNTS_SCHEMA = "term string, section string, holders bigint"
_SECTION_SIZES_SCHEMA = "section string, articles bigint, postings bigint"


@dataclass(frozen=True)
class SectionModel:
    """Naive Bayes section classifier.

    ``counts`` has ``term, section, holders``, where ``holders`` is the term's document frequency in the section.
    ``sizes`` has the number of ``articles`` and ``postings`` per section.
    """

    analyzer: Analyzer
    counts: DataFrame
    sizes: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, analyzer: Analyzer, path: str) -> "SectionModel":
        """Train on the rows of a ``count_terms`` table with a non-null ``section``, and save the model to ``path``."""
        labelled = documents.where("section IS NOT NULL")
        size_aggs = F.count("*").alias("articles"), F.sum(F.size("counts")).alias(
            "postings"
        )
        doc_freqs = (
            build_postings(labelled, "section")
            .groupBy("term", "section")
            .agg(F.count("*").alias("holders"))
        )
        with CommitStore(documents.sparkSession, path).commit() as commit:
            commit.write("sizes", labelled.groupBy("section").agg(*size_aggs))
            commit.write("counts", doc_freqs)
            commit.facts = {"analyzer": analyzer.to_settings()}
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SectionModel":
        store = CommitStore(spark, path)
        analyzer = Analyzer.from_settings(store.facts()["analyzer"])
        return cls(
            analyzer,
            store.read_latest("counts", _TERM_COUNTS_SCHEMA),
            store.read_latest("sizes", _SECTION_SIZES_SCHEMA),
        )

    def predict(self, articles: DataFrame) -> DataFrame:
        """Return ``docid, predicted_section`` for articles outside the training set."""
        documents = count_terms(
            articles, self.analyzer, carry=[F.expr("string(NULL) AS section")]
        )
        return self.predict_held_out(stage(documents, "documents")).drop("section")

    def predict_held_out(self, documents: DataFrame) -> DataFrame:
        """Return leave-one-out predictions (``docid, section, predicted_section``) for the table passed to ``fit``.

        Each section's term distribution is smoothed by a 50/50 interpolation with the overall distribution. A term
        absent from a section then adds nothing to its score, so the only candidates are the largest sections and those
        that share a term with the article. The prediction is null if there is no other labelled article to train on.
        """
        total_postings = self.sizes.agg(F.sum("postings")).first()[0] or 0
        # An empty sentinel term is added to every article, so the two largest sections are always candidates.
        largest_sections = (
            self.sizes.orderBy(F.desc("articles"), "section")
            .limit(2)
            .selectExpr("''", "section", "0L")
        )
        counts = self.counts.union(largest_sections)
        term_totals = checkpoint_and_measure(
            counts.groupBy("term").agg(F.sum("holders").alias("all_holders"))
        )
        model = lookup_join(
            lookup_join(counts, term_totals, ["term"]),
            checkpoint_and_measure(self.sizes),
            ["section"],
        )
        model = checkpoint_and_measure(model.withColumnRenamed("section", "candidate"))

        terms = documents.select("docid", "section", "counts.term").selectExpr(
            "docid",
            "section",
            "size(term) AS n_terms",
            "explode(array_append(term, '')) AS term",
        )
        is_own_section = "int(candidate <=> section)"
        is_labelled = "int(section IS NOT NULL)"
        ratio = f"(holders - {is_own_section}) / (postings - {is_own_section} * n_terms) / (all_holders - {is_labelled})"
        term_score = f"if(holders > {is_own_section}, log1p({ratio} * ({total_postings:d}L - {is_labelled} * n_terms)), 0)"
        # Common terms match every section, so their scores are aggregated map-side, before any shuffle.
        matches = tiered_join(
            terms,
            model,
            ["term"],
            f"if(term = '', {total_postings:d}L, all_holders)",
            "left",
        )
        section_scores = matches.groupBy("docid", "section", "candidate").agg(
            F.expr(
                f"round(ln(max(articles - {is_own_section})) + sum({term_score}), 9) AS support"
            )
        )
        argmax_sql = (
            "min(struct(-support, candidate)) FILTER (WHERE support IS NOT NULL)"
        )
        return section_scores.groupBy("docid", "section").agg(
            F.expr(argmax_sql)["candidate"].alias("predicted_section")
        )
