"""Latent semantic space and topic clusters learned from the archive.

The space comes from latent semantic analysis (Deerwester et al., 1990), computed by subspace iteration over the
articles (Halko, Martinsson and Tropp, 2011). The topics are k-means clusters. No terms are pruned: the vocabulary stays
in a DataFrame that maps terms to a fixed number of slots, and only the matrix over those slots is sent to the tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.vectors import (
    make_cluster_sum_mapper,
    make_gram_product_mapper,
    nearest,
    project_sparse_vector,
    weighted_vector_sum,
)
from broadsheet.operators.corpus import Corpus
from broadsheet.operators.skew import with_row_number, spread, tiered_join
from broadsheet.sources.commits import Commit, CommitStore
from broadsheet.staging import Pinned, checkpoint_and_measure, stage

DIMENSIONS = 48
NUM_SLOTS = 1 << 15
SEED = 7

# IDF, downweighted for very rare terms, which carry little co-occurrence information, and for very common terms,
# which co-occur with everything.
TERM_WEIGHT_SQL = (
    "ln((n_docs + 1) / df) / (1 + pow(4 / df, 2)) / (1 + pow(10 * df / n_docs, 2))"
)

_TERMS_SCHEMA = "term string, slot int, weight float, df bigint, place bigint"
_ARTICLES_SCHEMA = "docid string, vector array<float>, topic int, angle double"


def assign_term_slots(corpus: Corpus, slots: int) -> Pinned:
    """Map terms to feature slots, returning ``term, slot, weight, df`` and ``place``, the rank by descending ``df``.

    Terms collide only once every slot is in use, and pseudo-random signs keep colliding weights from accumulating.
    """
    ranked = with_row_number(
        corpus.term_stats, ["n_docs"], [F.desc("df"), F.col("term")], "place"
    )
    weight = f"float({TERM_WEIGHT_SQL} * if(xxhash64(term) < 0, -1, 1)) AS weight"
    return checkpoint_and_measure(
        ranked.selectExpr(
            "term", f"int((place - 1) % {slots:d}) AS slot", weight, "df", "place"
        )
    )


def build_sparse_vectors(
    documents: DataFrame, terms: Pinned, *also: Column
) -> DataFrame:
    """Return ``docid, entries`` for a ``count_terms`` table, with a ``slot`` and ``weight`` per term found in ``terms``.

    ``also`` gives additional aggregate expressions over each article's matching rows in ``terms``.
    """
    doc_terms = spread(documents.select("docid", "counts.term"), "docid").selectExpr(
        "docid", "explode_outer(term) AS term"
    )
    entries = F.expr(
        "sort_array(collect_list(struct(slot, weight)) FILTER (WHERE slot IS NOT NULL)) AS entries"
    )
    return (
        tiered_join(doc_terms, terms, ["term"], "df", "left")
        .groupBy("docid")
        .agg(entries, *also)
    )


@dataclass(frozen=True)
class TermSpace:
    """Latent semantic space for embedding articles.

    ``terms`` is the output of ``assign_term_slots``, ``basis`` has one row per dimension and one column per slot, and
    ``origin`` is the projection of the mean article vector.
    """

    terms: Pinned
    basis: np.ndarray
    origin: np.ndarray

    @classmethod
    def fit(
        cls,
        terms: Pinned,
        vectors: DataFrame,
        n_docs: int,
        tolerance: float,
        max_passes: int,
    ) -> "TermSpace":
        """Find the principal components of the ``build_sparse_vectors`` output, with one aggregation per pass.

        Iteration stops once the relative change in explained variance is within ``tolerance``.
        """
        num_slots = terms.table.agg(F.max("slot") + 1).first()[0]
        if not num_slots:
            return cls(terms, np.zeros((1, 1), np.float32), np.zeros(1))
        basis = np.random.default_rng(SEED).standard_normal(
            (DIMENSIONS, num_slots), np.float32
        )
        explained_variance = 0.0
        for _ in range(max_passes):
            partial_sums = vectors.select("entries").mapInArrow(
                make_gram_product_mapper(basis), "slot int, vector array<float>"
            )
            totals = (
                partial_sums.groupBy("slot")
                .agg(weighted_vector_sum("vector", "1", len(basis) + 1).alias("vector"))
                .toArrow()
            )
            sums = np.zeros((num_slots, len(basis) + 1))
            sums[totals["slot"].to_numpy()] = as_matrix(totals["vector"])
            mean = sums[:, -1] / n_docs
            components, singular_values, _ = np.linalg.svd(
                sums[:, :-1] - np.outer(sums[:, -1], basis @ mean), False
            )
            basis = np.ascontiguousarray(components.T, np.float32)
            if (
                abs(singular_values.sum() - explained_variance)
                <= tolerance * explained_variance
            ):
                break
            explained_variance = singular_values.sum()
        # Weight components by singular value, capped so that one large set of duplicates cannot dominate all topics.
        basis *= singular_values.clip(max=3 * np.median(singular_values))[:, None]
        return cls(terms, basis, basis @ mean)

    @classmethod
    def read(cls, store: CommitStore) -> "TermSpace":
        rows = store.read_latest(
            "basis", "dimension bigint, origin double, vector array<float>"
        ).toArrow()
        rows = rows.sort_by("dimension")
        return cls(
            checkpoint_and_measure(store.read_latest("terms", _TERMS_SCHEMA)),
            as_matrix(rows["vector"]),
            rows["origin"].to_numpy(),
        )

    def write(self, commit: Commit) -> None:
        rows = pa.table(
            {
                "dimension": np.arange(self.dimensions),
                "origin": self.origin,
                "vector": list(self.basis),
            }
        )
        commit.write("basis", self.terms.table.sparkSession.createDataFrame(rows))
        commit.write("terms", self.terms.table)

    @property
    def dimensions(self) -> int:
        return len(self.basis)

    def embed(self, vectors: DataFrame) -> DataFrame:
        """Embed ``build_sparse_vectors`` output as ``docid, vector``. Articles with no known terms get a null vector."""
        return vectors.select(
            "docid",
            project_sparse_vector("entries", self.basis, self.origin).alias("vector"),
        )


@dataclass(frozen=True)
class Topics:
    """Topic model made up of a latent ``space``, the topic centroids (``centres``) and the training ``articles``.

    ``articles`` has the columns ``docid, vector, topic, angle``.
    """

    space: TermSpace
    centres: np.ndarray
    articles: DataFrame

    @classmethod
    def fit(
        cls,
        corpus: Corpus,
        num_topics: int,
        slots: int = NUM_SLOTS,
        tolerance: float = 0.02,
        max_passes: int = 30,
    ) -> "Topics":
        """Fit up to ``num_topics`` topics, refining the space and the centroids until each converges to ``tolerance``."""
        terms = assign_term_slots(corpus, slots)
        vectors = stage(build_sparse_vectors(corpus.documents, terms), "sparse")
        space = TermSpace.fit(terms, vectors, corpus.n_docs, tolerance, max_passes)
        embeddings = stage(space.embed(vectors), "vectors")
        centroids = np.zeros((1, space.dimensions))
        if terms.rows:
            centroids = fit_kmeans(
                embeddings.where("vector IS NOT NULL").select("vector"),
                num_topics,
                tolerance,
                max_passes,
            )
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-12)
        return cls(space, centroids, stage(with_topic(embeddings, centroids), "topics"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Topics":
        store = CommitStore(spark, path)
        centroids = np.array(store.facts()["centres"])
        return cls(
            TermSpace.read(store),
            centroids,
            store.read_latest("articles", _ARTICLES_SCHEMA),
        )

    @classmethod
    def load_or_fit(cls, corpus: Corpus, num_topics: int, path: str) -> "Topics":
        """Load the model at ``path`` if its articles and topic count match; otherwise fit a new one and save it there."""
        store = CommitStore(corpus.documents.sparkSession, path)
        fingerprint = [
            num_topics,
            corpus.documents.agg(
                F.bit_xor(F.xxhash64("docid", F.sort_array("counts.term")))
            ).first()[0],
        ]
        if not store.is_empty and store.facts()["source"] == fingerprint:
            return cls.load(store.spark, path)
        topics = cls.fit(corpus, num_topics)
        with store.commit() as commit:
            topics.space.write(commit)
            commit.write("articles", topics.articles)
            commit.facts = {"source": fingerprint, "centres": topics.centres.tolist()}
        return topics


def fit_kmeans(
    points: DataFrame, num_clusters: int, tolerance: float, max_passes: int
) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids to the ``vector`` column, until none moves by more than ``tolerance``.

    MLlib is used only for initialization. Each of its iterations would collect all pairwise centroid distances, using
    one task per centroid, whereas an iteration here collects one row per centroid.
    """
    initial_model = KMeans(k=num_clusters, maxIter=0, seed=SEED).fit(
        points.select(array_to_vector(F.col("vector")).alias("features"))
    )
    centroids = np.array(initial_model.clusterCenters())
    for _ in range(max_passes):
        partial_sums = points.mapInArrow(
            make_cluster_sum_mapper(centroids), "topic bigint, vector array<double>"
        )
        totals = (
            partial_sums.groupBy("topic")
            .agg(
                weighted_vector_sum("vector", "1", centroids.shape[1] + 1).alias(
                    "vector"
                )
            )
            .toArrow()
        )
        sums = as_matrix(totals["vector"])
        previous_centroids = centroids
        centroids = centroids.copy()
        centroids[totals["topic"].to_numpy()] = sums[:, :-1] / sums[:, -1:]
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= tolerance:
            break
    return centroids


def with_topic(embeddings: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest ``topic`` and the ``angle`` to its centroid. Null vectors get topic ``len(centroids)``."""
    return embeddings.withColumn("nearest", nearest("vector", centroids)).select(
        *embeddings.columns, "nearest.*"
    )


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
