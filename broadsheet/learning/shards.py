"""Topic-based sharding, which concentrates a query's top hits in a few shards (Kulkarni and Callan, 2015)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.analyzer import Analyzer
from broadsheet.learning.topics import (
    TermSpace,
    Topics,
    build_sparse_vectors,
    with_topic,
)
from broadsheet.operators.corpus import count_terms
from broadsheet.sources.commits import CommitStore

NUM_SHARDS = 16
TOPICS_PER_SHARD = 6
# Maximum planned shard size, as a multiple of the average.
_MAX_IMBALANCE = 2.8


@dataclass(frozen=True)
class ShardModel:
    """Maps articles to shards by topic. ``homes`` lists each topic's shards; only oversized topics have several."""

    analyzer: Analyzer
    space: TermSpace
    centres: np.ndarray
    homes: list[list[int]]

    @classmethod
    def fit(
        cls, topics: Topics, analyzer: Analyzer, num_shards: int = NUM_SHARDS
    ) -> "ShardModel":
        """Pack fine-grained topics into shards of bounded size, co-locating similar topics."""
        topic_counts = dict(topics.articles.groupBy("topic").count().collect())
        centroids = np.vstack([topics.centres, np.zeros(topics.space.dimensions)])
        sizes = np.array(
            [topic_counts.get(topic, 0) for topic in range(len(centroids))]
        )
        capacity = max(_MAX_IMBALANCE * sizes.sum() / num_shards, 1)
        num_splits = np.ceil(sizes / capacity).clip(1).astype(int)
        topic_ids = np.repeat(np.arange(len(centroids)), num_splits)
        shard_ids = _merge_similar_groups(
            centroids[topic_ids], (sizes / num_splits)[topic_ids], num_shards, capacity
        )
        shards_by_topic = [
            shard_ids[topic_ids == topic].tolist() for topic in range(len(centroids))
        ]
        return cls(analyzer, topics.space, topics.centres, shards_by_topic)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardModel":
        store = CommitStore(spark, path)
        metadata = store.facts()
        space = TermSpace.read(store)
        return cls(
            Analyzer.from_settings(metadata["analyzer"]),
            space,
            np.array(metadata["centres"]),
            metadata["homes"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        with CommitStore(spark, path).commit() as commit:
            self.space.write(commit)
            commit.facts = {
                "analyzer": self.analyzer.to_settings(),
                "centres": self.centres.tolist(),
                "homes": self.homes,
            }

    def assign(self, articles: DataFrame) -> DataFrame:
        """Return ``docid, shard`` for any articles, including those that arrive after training."""
        vectors = build_sparse_vectors(
            count_terms(articles, self.analyzer), self.space.terms
        )
        return self.assign_by_topic(with_topic(self.space.embed(vectors), self.centres))

    def assign_by_topic(self, articles: DataFrame) -> DataFrame:
        """Return ``docid, shard`` for articles with a ``topic``. Oversized topics are hash-partitioned by ``docid``."""
        shard_arrays_sql = ", ".join(
            f"array({', '.join(map(str, shards))})" for shards in self.homes
        )
        candidate_shards = articles.selectExpr(
            "docid", f"array({shard_arrays_sql})[topic] AS homes"
        )
        return candidate_shards.selectExpr(
            "docid", "homes[int(pmod(xxhash64(docid), size(homes)))] AS shard"
        )


def _merge_similar_groups(
    centroids: np.ndarray, sizes: np.ndarray, num_groups: int, capacity: float
) -> np.ndarray:
    """Greedily merge the most similar pair within ``capacity`` until ``num_groups`` remain; return each item's group."""
    group_ids = np.arange(len(sizes))
    means = centroids.copy()
    sizes = sizes.copy()
    for _ in range(len(sizes) - num_groups):
        active = np.unique(group_ids)
        similarity = np.where(
            sizes[active, None] + sizes[active] <= capacity,
            means[active] @ means[active].T,
            -2,
        )
        np.fill_diagonal(similarity, -3)
        a, b = active[list(np.unravel_index(similarity.argmax(), similarity.shape))]
        means[a] = (sizes[a] * means[a] + sizes[b] * means[b]) / max(
            sizes[a] + sizes[b], 1
        )
        sizes[a] += sizes[b]
        group_ids[group_ids == b] = a
    return np.unique(group_ids, return_inverse=True)[1]
