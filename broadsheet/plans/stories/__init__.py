"""Jobs that analyze relationships between articles in the archive."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import graphs
from broadsheet.operators.stories import StoryClusters
from broadsheet.sources.tables import Tables


def republished_title_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find article pairs with near-duplicate titles, published by the same author within a day of each other."""
    return StoryClusters(Tables(spark, folder).articles).pairs()


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each article to a story: its connected component in the graph of republished pairs."""
    return StoryClusters(Tables(spark, folder).articles).clusters()


def suppress_archive_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Report which articles remain after dropping near-duplicates of retained articles, in publication order."""
    return StoryClusters(Tables(spark, folder).articles).verdicts()


def link_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank over the links in article paragraphs, as a query-independent ranking prior."""
    return graphs.link_authority(Tables(spark, folder).articles)
